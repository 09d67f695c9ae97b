"""Customer-behaviour operators on small inputs made up for the tests."""

import datetime as dt
import random

import pytest

from tillroll.operators import behaviour
from tillroll.operators import clustering as K


def test_cohorts_keep_empty_months(spark):
    rows = [(1, dt.datetime(2024, 1, 5), 10.0), (1, dt.datetime(2024, 3, 1), 5.0), (2, dt.datetime(2024, 1, 9), 1.0), (3, dt.datetime(2024, 3, 2), 7.0)]
    clean = spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz, revenue double")
    got = [(r.cohort.month, r.month.month, r.customers, r.active, r.retention_pct, r.revenue) for r in behaviour.cohort_retention(clean).orderBy("cohort", "month").collect()]
    assert got == [(1, 1, 2, 2, 100.0, 11.0), (1, 2, 2, 0, 0.0, 0.0), (1, 3, 2, 1, 50.0, 5.0), (3, 3, 1, 1, 100.0, 7.0)]


def test_pairs_count_each_basket_once(spark):
    rows = [("i1", "b"), ("i1", "a"), ("i1", " a"), ("i2", "a"), ("i2", "b"), ("i3", "a"), ("i4", "c"), (None, "a"), (None, "c"), ("i4", "nan")]
    got = behaviour.products_bought_together(spark.createDataFrame(rows, "invoice string, stock_code string")).collect()
    assert len(got) == 1
    assert tuple(got[0])[:3] == ("a", "b", 2)
    assert tuple(got[0])[3:] == pytest.approx((0.5, 2 / 3, 1.0, 0.5 / (0.75 * 0.5)))


def test_cancelled_units_match_one_by_one(spark):
    rng = random.Random(3)
    rows = []
    for n in range(400):
        cancels = rng.random() < 0.4
        invoice = f"C{n}" if cancels else rng.choice([str(n), None])
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(60))
        rows.append((invoice, rng.choice(["a", "b "]), rng.randint(1, 6) * (-1 if cancels else 1), ts, rng.choice([1.0, 2.5]), rng.choice([1, 2, None])))
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, quantity long, invoice_ts timestamp_ntz, price double, customer_id long")
    got = {tuple(r)[:7]: r.quantity for r in behaviour.match_cancellations(lines).collect()}

    want: dict[tuple, int] = {}
    stacks: dict[tuple, list] = {}
    for invoice, code, quantity, ts, price, customer in sorted(rows, key=lambda r: (r[3], r[2] < 0, r[0] or "")):
        if customer is None:
            continue
        key = (customer, code.strip(), price)
        for _ in range(abs(quantity)):
            if quantity > 0:
                stacks.setdefault(key, []).append((invoice, ts))
            else:
                sale = stacks[key].pop() if stacks.get(key) else (None, None)
                row = (*key, invoice, ts, *sale)
                want[row] = want.get(row, 0) + 1
    assert got == want


def test_whole_numbers_on_an_edge_belong_to_the_upper_bin(spark):
    rfm = spark.createDataFrame([(i, 5, float(i)) for i in range(0, 121)], "recency long, frequency long, monetary double")
    rows = behaviour.rfm_histograms(rfm).collect()
    recency = {r.bin: r["count"] for r in rows if r.measure == "recency"}
    assert recency == {b: 3 + (b == 40) for b in range(1, 41)}
    assert [r["count"] for r in rows if r.measure == "frequency" and r["count"]] == [121]


def test_tiers_are_ranked_and_named(spark):
    table = spark.createDataFrame([("x", 0, 1.0, 2.0), ("y", 1, 9.0, 4.0), ("z", 1, 7.0, 6.0)], "id string, label int, monetary double, recency double")
    names = spark.createDataFrame([(2, "product", 1, "Other"), (1, "product", 1, "Core"), (3, "country", 2, "No")], "segment_id long, entity string, rank int, segment string")
    got = K.tier_profiles(table, "label", ["recency", "monetary"], "monetary", names, "product")
    assert [tuple(r) for r in got.orderBy("rank", "feature").collect()] == [
        ("product", 1, "monetary", 8.0, 2, 66.7, 1, "Core"),
        ("product", 1, "recency", 5.0, 2, 66.7, 1, "Core"),
        ("product", 0, "monetary", 1.0, 1, 33.3, 2, None),
        ("product", 0, "recency", 2.0, 1, 33.3, 2, None),
    ]
