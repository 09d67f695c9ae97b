"""Recommendations and repurchase chances against plain versions, on sales made up for the tests."""

import datetime as dt
import math
import random

import pytest

from tillroll.operators.recommendations import product_recommendations
from tillroll.operators.repurchase import purchase_history, repurchase_forecast


@pytest.mark.parametrize(("cells", "together"), [(40, 7), (4_000_000, 20_000)])
def test_recommendations_equal_plain_ones(spark, cells, together):
    rng = random.Random(5)
    codes = [*(f"{n}" for n in range(10, 24)), "9a", "9A"]
    rows = [(c, rng.choice(codes) + rng.choice(["", " "])) for c in range(1, 41) for _ in range(rng.randint(1, 6))]
    rows += [(99, c) for c in codes] + [(98, "alone"), (1, "nan"), (2, None)]
    got = product_recommendations(spark.createDataFrame(rows, "customer_id long, stock_code string"), 4, cells, together)

    bought: dict[int, set[str]] = {}
    for customer, code in rows:
        if code and code != "nan":
            bought.setdefault(customer, set()).add(code.strip())
    buyers = {code: {c for c, own in bought.items() if code in own} for code in [*codes, "alone"]}
    want = []
    for customer, own in bought.items():
        scores = {}
        for code in buyers.keys() - own:
            score = sum(len(buyers[code] & buyers[x]) / math.sqrt(len(buyers[code]) * len(buyers[x])) for x in own)
            scores[code] = round(score, 6)
        best = sorted((-score, code) for code, score in scores.items() if score > 0)[:4]
        want += [(customer, rank, code, -score) for rank, (score, code) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == [(*r[:3], pytest.approx(r[3], abs=2e-6)) for r in sorted(want)]


def test_no_sales_give_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([], "customer_id long, stock_code string")).collect() == []


LAST = dt.datetime(2024, 12, 9)
SALES = "customer_id long, invoice string, invoice_ts timestamp_ntz, revenue double"


def _sales(customers=240, seed=2):
    """Even customers buy about every 20 days, odd ones about every 300."""
    rng, rows = random.Random(seed), [(0, "last", LAST, 1.0)]
    for customer in range(1, customers):
        ago = rng.random() * 400
        while ago > 0:
            invoice = rng.choice([f"{customer}-{ago}", None]) if customer % 9 == 0 else f"{customer}-{ago}"
            rows += [(customer, invoice, LAST - dt.timedelta(days=int(ago)), 2.5)] * rng.randint(1, 2)
            ago -= rng.expovariate(1 / (20 if customer % 2 == 0 else 300)) + 1
    return rows


def test_history_equals_plain_one(spark):
    rows = _sales(60)
    got = {(r.customer_id, r.back): r for r in purchase_history(spark.createDataFrame(rows, SALES), 2).collect()}
    seen = 0
    for back in range(3):
        as_of = LAST - dt.timedelta(days=30 * back)
        for customer in range(60):
            own = [r for r in rows if r[0] == customer]
            before = [r for r in own if r[2] <= as_of]
            if not before:
                assert (customer, back) not in got
                continue
            seen += 1
            row = got[customer, back]
            assert row.as_of == as_of.date()
            assert row.recency == (as_of - max(r[2] for r in before)).days
            assert row.frequency == len({r[1] for r in before} - {None})
            assert row.monetary == pytest.approx(sum(r[3] for r in before))
            later = any(as_of < r[2] <= as_of + dt.timedelta(days=30) for r in own)
            assert row.bought == (later if back else None)
    assert seen == len(got)


def test_chances_beat_the_constant_share_and_ignore_later_sales(spark):
    rows = _sales()
    run = repurchase_forecast(spark.createDataFrame(rows, SALES))
    losses = run.log_loss.first()
    assert losses.model < 0.9 * losses.constant_share
    earlier = (LAST - dt.timedelta(days=30)).date()

    def chances(table):
        return {r.customer_id: r.probability for r in table.where(f"as_of = date'{earlier}'").collect()}

    before = chances(run.table)
    assert all(0 <= p <= 1 for p in before.values())
    without = [r for r in rows if r[2].date() <= earlier or r[1] == "last"]
    after = chances(repurchase_forecast(spark.createDataFrame(without, SALES)).table)
    assert after == pytest.approx(before, abs=1e-9)


def test_chances_without_outcomes(spark):
    run = repurchase_forecast(spark.createDataFrame([(1, "a", LAST, 1.0)], SALES))
    assert [(r.customer_id, r.bought, r.probability) for r in run.table.collect()] == [(1, None, 0.5)]
    assert run.log_loss.collect() == []
    assert repurchase_forecast(spark.createDataFrame([], SALES)).table.collect() == []
