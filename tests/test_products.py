"""Products, revenue changes, extracts and late lines on small inputs made up for the tests."""

import datetime as dt
import random

import pytest

from tillroll.operators import extracts, products
from tillroll.streaming.merge import late_line_report, merge_sources

RAW = "invoice string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, price double, customer_id long, country string"


def _day(n):
    return dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=n)


def test_products_take_the_name_most_sold(spark):
    rows = [
        ("1", "10a", "RED  CUP ", 1, _day(1), 1.0),
        ("2", " 10A", "RED CUP", 2, _day(2), 1.0),
        ("3", "10A", "red cup", 2, _day(9), 1.0),
        ("C4", "10A", "gone", -2, _day(20), 1.0),
        ("5", "11", "OLD", 1, _day(3), 1.0),
        ("6", "11", "RED\tCUP", 1, _day(4), 1.0),
        ("7", "12", " ", 1, _day(5), 1.0),
        ("8", "13", "damaged", -1, _day(6), 0.0),
        ("9", "nan", "RED CUP", 1, _day(7), 1.0),
        ("10", "14", "B", 1, _day(7), 1.0),
        ("11", "14", "A", 1, _day(7), 1.0),
    ]
    lines = spark.createDataFrame([(*r, 1, "x") for r in rows], RAW)
    got = {r.product_code: tuple(r)[1:] for r in products.product_master(lines).collect()}
    day = {n: _day(n).date() for n in range(10)}
    assert got == {
        "10A": ("RED CUP", 2, 2, 1, day[1], day[9]),
        "11": ("RED CUP", 1, 2, 1, day[3], day[4]),
        "12": (None, 1, 0, 0, day[5], day[5]),
        "13": (None, 1, 0, 0, None, None),
        "14": ("A", 1, 2, 0, day[7], day[7]),
    }
    assert {tuple(r) for r in products.code_spellings(lines).collect()} == {("10a", "10A"), ("10A", "10A"), ("11", "11"), ("12", "12"), ("13", "13"), ("14", "14")}


def test_changes_in_revenue_add_up(spark):
    months = [dt.datetime(2024, m, 15) for m in (1, 2, 4)]  # nothing is sold in March
    rows = [("a", 10, months[0], 20.0), ("a ", 6, months[1], 18.0), ("b", 1, months[0], 5.0), (None, 2, months[1], 4.0), ("a", 1, months[2], 3.0)]
    clean = spark.createDataFrame(rows, "stock_code string, quantity long, invoice_ts timestamp_ntz, revenue double")
    got = {(r.month.month, r.stock_code): tuple(r)[2:] for r in products.revenue_bridge(clean).collect()}
    assert got == {
        (2, "a"): (20.0, 18.0, -8.0, 6.0, 0.0),
        (2, "b"): (5.0, 0.0, 0.0, 0.0, -5.0),
        (2, None): (0.0, 4.0, 0.0, 0.0, 4.0),
        (3, "a"): (18.0, 0.0, 0.0, 0.0, -18.0),
        (3, None): (4.0, 0.0, 0.0, 0.0, -4.0),
        (4, "a"): (0.0, 3.0, 0.0, 0.0, 3.0),
    }
    assert products.revenue_bridge(clean.limit(0)).collect() == []


def test_extracts_that_disagree(spark):
    def line(invoice, code, quantity=1, day=5, price=1.0, country="x", name="cup"):
        return (invoice, code, name, quantity, _day(day), price, None, country)

    legacy = [line("1", "a"), line("1", "a"), line("2", "a"), line("3", "a", 2), line("4", "a"), line("0", "z", day=1), line(None, "n", name=None)]
    current = [line("1", "a"), line("2", "a"), line("3", "a", 3, country="y"), line("5", "b", day=4), line("9", "z", day=8), line(None, "n")]
    sides = [spark.createDataFrame(rows, RAW).selectExpr("*", f"'{source}' as source") for rows, source in ((legacy, "invoice_lines_legacy"), (current, "invoice_lines"))]
    lines = extracts.shared_days(*sides)
    got = {(r.invoice, r.quantity, r.description): tuple(r)[8:] for r in extracts.compare_extracts(lines).collect()}
    assert got == {
        ("1", 1, "cup"): (2, 1, None),
        ("3", 2, "cup"): (1, 0, "quantity,country"),
        ("3", 3, "cup"): (0, 1, "quantity,country"),
        ("4", 1, "cup"): (1, 0, None),
        ("5", 1, "cup"): (0, 1, None),
        (None, 1, None): (1, 0, "description"),
        (None, 1, "cup"): (0, 1, "description"),
    }
    totals = {(r.day, r.source): tuple(r)[2:] for r in extracts.daily_totals(lines).collect()}
    assert totals[_day(5).date(), "invoice_lines_legacy"] == (6, 7, 7.0)
    assert sum(t[0] for t in totals.values()) == 6 + 5


def test_late_lines_complete_their_day(spark):
    rng = random.Random(1)
    sources = ["invoice_lines", "invoice_lines_legacy", *(f"exports/2024-01-{d:02}/shard-{n}.csv" for d in (4, 5, 9) for n in (1, 2))]
    rows = [(_day(rng.randrange(3)), rng.choice(sources)) for _ in range(60)]
    got = late_line_report(spark.createDataFrame(rows, "invoice_ts timestamp_ntz, first_source string")).collect()
    arrived = [(ts.date(), dt.date.fromisoformat(s.split("/")[1]) if "/" in s else dt.date.min) for ts, s in rows]
    want = []
    for day, arrival in sorted(set(arrived)):
        if arrival > dt.date.min:
            own = [a for d, a in arrived if d == day]
            want.append((day, arrival, (arrival - day).days, own.count(arrival), pytest.approx(100 * sum(a <= arrival for a in own) / len(own))))
    assert sorted(tuple(r) for r in got) == want


def test_merges_write_only_their_months(spark, tmp_path):
    def lines(source, *days):
        return spark.createDataFrame([("1", "a", "cup", 1, _day(n), 1.0, 1, "x", source) for n in days], f"{RAW}, source string")

    store = str(tmp_path / "store")
    merge_sources(spark, lines("invoice_lines", 1, 1, 40), store)
    merged = merge_sources(spark, lines("exports/2024-03-02/shard-1.csv", 40, 61), store)
    assert {(r.invoice_ts, r.copies, r.first_source[:13]) for r in merged.collect()} == {(_day(1), 2, "invoice_lines"), (_day(40), 2, "invoice_lines"), (_day(61), 1, "exports/2024-")}
    assert sorted(p.name for p in (tmp_path / "store" / "v1").glob("month=*")) == ["month=2024-02", "month=2024-03"]
