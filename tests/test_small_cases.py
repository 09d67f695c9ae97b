"""Operators on small hand-made inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_identifier
from tillroll.operators import cleaning, sales, stats
from tillroll.operators import clustering as K
from tillroll.operators import timeseries as ts


def test_fences_and_describe(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 5, 8, 13, 40]], "quantity double")
    row = cleaning.fence_row(df, "quantity").collect()[0]
    assert (row.q1, row.q3) == (2.0, 9.25)
    assert (row.lo, row.hi) == (-8.875, 20.125)
    d = stats.describe_stats(df.withColumn("price", F.col("quantity")).withColumn("revenue", F.col("quantity")))
    q = d.where("column = 'quantity'").collect()[0]
    assert q.sd == pytest.approx(13.046620, abs=1e-6)
    assert (q.skew, q.kurtosis) == (2.357, 5.825)


def test_sequential_fences(spark):
    qty = [1, 1, 1, 1, 1, 1, 100, 100]
    price = [1, 2, 2, 2, 3, 6, 50, 60]
    df = spark.createDataFrame(list(zip(qty, [float(p) for p in price])), "quantity long, price double")
    assert cleaning.iqr_filter(df).count() == 5


def test_cancellations_and_identifiers(spark):
    df = spark.createDataFrame([("C1",), ("c2",), ("3",), (None,)], "invoice string")
    assert sorted(r.invoice or "" for r in cleaning.drop_cancellations(df).collect()) == ["", "3", "c2"]
    ids = spark.createDataFrame([(" A1 ",), ("",), ("NaN",), ("none",), ("\t85123a",)], "s string")
    out = [r.n for r in ids.select(normalize_identifier(F.col("s")).alias("n")).collect()]
    assert out == ["A1", None, None, None, "85123a"]


def test_price_bands_edges(spark):
    df = spark.createDataFrame([(p, 1.0) for p in [0.0, 1.0, 3.0, 50.0, 50.01]], "price double, revenue double")
    lines = {r.band: r.lines for r in sales.price_bands(df).collect()}
    assert lines == {"<£1": 1, "£1-3": 1, "£3-5": 0, "£5-10": 0, "£10+": 1}


def test_recency_counts_whole_days(spark):
    rows = [
        (1, "i1", dt.datetime(2011, 12, 8, 20, 0), 1.0),
        (2, "i2", dt.datetime(2011, 12, 9, 8, 0), 1.0),
    ]
    df = spark.createDataFrame(rows, "customer_id long, invoice string, invoice_ts timestamp_ntz, revenue double")
    plus0 = {r.customer_id: r.recency for r in sales.rfm(df, "customer_id", 0).collect()}
    plus1 = {r.customer_id: r.recency for r in sales.rfm(df, "customer_id", 1).collect()}
    assert plus0[1] == 0 and plus1[1] == 1


def test_trend_and_pareto(spark):
    months = [(dt.datetime(2024, m, 1, 10), "i%d" % m, 1, v) for m, v in [(1, 10.0), (2, 20.0), (3, 60.0)]]
    df = spark.createDataFrame(months, "invoice_ts timestamp_ntz, invoice string, customer_id long, revenue double")
    trend = [r.trend_3m for r in sales.monthly_revenue_trend(df).collect()]
    assert trend == [None, None, 30.0]
    cust = spark.createDataFrame([(i, float(v)) for i, v in enumerate([50, 30, 15, 5])], "customer_id long, revenue double")
    point = sales.pareto_point(sales.pareto_curve(cust)).collect()[0]
    assert (point.customer_pct, point.customers_needed) == (50.0, 2)


def test_kmeans_silhouette_ward_ari(spark):
    pts = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 1, 5, 7])], "id long, x double")
    km = K.kmeans_assign(pts, ["x"], 2)
    labels = {r.id: r.label for r in km.collect()}
    assert labels[0] == labels[1] != labels[2] == labels[3]
    assert K.wcss(km, ["x"]).collect()[0].wcss == pytest.approx(2.5)
    assert K.silhouette(km, ["x"], "id").collect()[0].score == pytest.approx(0.720299, abs=1e-6)
    merges = K.ward_merges(pts, ["x"], "id").collect()
    assert [round(m.height, 6) for m in merges] == [1.0, 2.0, 7.778175]
    assert merges[-1].size == 4
    ari = spark.createDataFrame(list(zip([0, 0, 1, 1], [0, 0, 1, 2])), "a int, b int")
    assert K.adjusted_rand_index(ari, "a", "b").collect()[0].ari == pytest.approx(0.571429, abs=1e-6)


def test_ward_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    xs = rng.normal(size=(30, 2))
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(xs)], "id long, a double, b double")
    merges = [K.ward_merges(pts, ["a", "b"], "id", finish).collect() for finish in (8, 100)]
    got = sorted(round(r.height, 9) for r in merges[0])
    # Rounds over all clusters and one task for the last ones give the same tree.
    assert [(r.step, r.left, r.right, r.size) for r in merges[0]] == [(r.step, r.left, r.right, r.size) for r in merges[1]]
    # Brute force: merge the closest pair by Ward distance one at a time.
    clusters = {i: (1, xs[i].copy()) for i in range(len(xs))}
    want = []
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for i in keys:
            for j in keys:
                if i < j:
                    (na, ca), (nb, cb) = clusters[i], clusters[j]
                    d = math.sqrt(2 * na * nb / (na + nb)) * float(np.linalg.norm(ca - cb))
                    if best is None or d < best[0]:
                        best = (d, i, j)
        d, i, j = best
        (na, ca), (nb, cb) = clusters.pop(i), clusters.pop(j)
        clusters[i] = (na + nb, (ca * na + cb * nb) / (na + nb))
        want.append(round(d, 9))
    assert got == sorted(want)


def test_seasonal_naive_and_metrics(spark):
    hist = spark.createDataFrame(
        [("t", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(10)],
        "target string, date date, value double",
    )
    fc = ts.seasonal_naive(hist, horizon=9).orderBy("step").collect()
    assert [r.forecast for r in fc] == [4, 5, 6, 7, 8, 9, 10, 4, 5]
    actual = spark.createDataFrame(
        [("t", dt.date(2024, 1, d), v) for d, v in [(1, 10.0), (2, 0.0), (3, 20.0)]], "target string, date date, value double"
    )
    pred = spark.createDataFrame(
        [("t", "m", dt.date(2024, 1, d), v) for d, v in [(1, 12.0), (2, 1.0), (3, 17.0)]],
        "target string, model string, date date, forecast double",
    )
    m = ts.forecast_metrics(actual, pred).collect()[0]
    assert (m.mae, m.rmse, m.wape) == (2.0, 2.16, 20.0)
    zeros = spark.createDataFrame([("t", dt.date(2024, 1, d), 0.0) for d in (1, 2)], "target string, date date, value double")
    p0 = spark.createDataFrame([("t", "m", dt.date(2024, 1, d), v) for d, v in [(1, 0.0), (2, 1.0)]],
                               "target string, model string, date date, forecast double")
    assert math.isinf(ts.forecast_metrics(zeros, p0).collect()[0].wape)


def test_select_best_model_prefers_baseline_on_rounded_tie(spark):
    metrics = spark.createDataFrame(
        [("t", ts.MODEL_BOOSTING, 1.0, 5.001), ("t", ts.MODEL_BASELINE, 1.0, 5.004)],
        "target string, model string, mae double, rmse double",
    )
    assert ts.select_best_model(metrics).collect()[0].selected_model == ts.MODEL_BASELINE


def test_rolling_and_lags(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(29)]
    df = spark.createDataFrame(rows, "date date, v double")
    last = dt.date(2024, 1, 29)
    roll = {r.window: r.value for r in ts.rolling_features(df, columns=["v"]).where(F.col("date") == last).collect()}
    assert roll == {7: 25.0, 28: 14.5}
    lags = {r.lag: r.value for r in ts.lag_features(df, columns=["v"]).where(F.col("date") == last).collect()}
    assert lags == {1: 28.0, 7: 22.0, 14: 15.0, 28: 1.0}


def test_fixed_sample_exact_and_repeatable(spark):
    df = spark.range(1000).withColumn("v", F.col("id") * 3)
    a = sorted(r.id for r in stats.fixed_sample(df, 100, 42).collect())
    b = sorted(r.id for r in stats.fixed_sample(df.repartition(7), 100, 42).collect())
    c = sorted(r.id for r in stats.fixed_sample(df, 100, 43).collect())
    assert len(a) == 100 and a == b and a != c


def test_fences_of_repeated_values_count_each_line(spark):
    import numpy as np

    rng = np.random.default_rng(8)
    q, p = rng.integers(1, 12, 400), np.round(rng.lognormal(1, 1, 400), 1)
    q[:3] = 500
    rows = spark.createDataFrame([(int(a), float(b)) for a, b in zip(q, p)], "quantity long, price double").repartition(5)
    found = {r.column: r for r in cleaning.iqr_bounds(rows).collect()}
    for column, x in (("quantity", q), ("price", p[(q >= found["quantity"].lo) & (q <= found["quantity"].hi)])):
        q1, q3 = np.quantile(x, [0.25, 0.75])
        assert (found[column].q1, found[column].q3) == pytest.approx((q1, q3))
        assert (found[column].lo, found[column].hi) == pytest.approx((q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))


def test_density_of_equal_prices_is_null(spark):
    rows = spark.createDataFrame([(2.5,)] * 4, "price double")
    assert {(r.x, r.density) for r in stats.kde_curve(rows, points=3).collect()} == {(2.5, None)}
