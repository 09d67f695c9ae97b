"""Descriptive statistics of invoice lines: summaries, distributions,
correlation, anomalies and samples.  Each is one or two aggregate passes;
nothing is collected to the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.stats import money_sum

DESCRIBE_COLUMNS = ["quantity", "price", "revenue"]
CORRELATION_COLUMNS = ["quantity", "price", "revenue", "month", "hour"]


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row: size, distinct invoices, customers, products and countries,
    revenue, date range and revenue per invoice."""
    out = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
        money_sum(F.col("revenue")).alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return out.select(
        "rows",
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        "invoices",
        "customers",
        "products",
        "countries",
        "revenue",
        "first_ts",
        "last_ts",
        F.try_divide(F.col("revenue"), F.col("invoices")).alias("revenue_per_invoice"),
    )


def describe_stats(df: DataFrame, columns=DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample sd, min, quartiles, max, CV%, bias-corrected skew
    and excess kurtosis per column, in one aggregate pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.skewness(x).alias(f"{c}__g1"),
            F.kurtosis(x).alias(f"{c}__g2"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        n = F.col(f"{c}__n").cast("double")
        g1, g2 = F.col(f"{c}__g1"), F.col(f"{c}__g2")
        skew = F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
        rows.append(
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(c).alias("column"),
                F.col(f"{c}__n").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("sd"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("q1"),
                F.col(f"{c}__q")[1].alias("median"),
                F.col(f"{c}__q")[2].alias("q3"),
                F.col(f"{c}__max").alias("max"),
                F.round(F.try_divide(100.0 * F.col(f"{c}__sd"), F.col(f"{c}__mean")), 2).alias("cv_pct"),
                F.round(skew, 3).alias("skew"),
                F.round(kurt, 3).alias("kurtosis"),
            )
        )
    return one.select(F.inline(F.array(*rows))).orderBy("_i").drop("_i")


def histogram(df: DataFrame, column: str = "revenue", bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed), empty bins kept."""
    x = F.col(column).cast("double")
    stats = df.agg(F.min(x).alias("_min"), F.max(x).alias("_max"), F.avg(x).alias("mean"))
    edges = stats.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        "mean",
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # Multiplied before it is divided, so that whole numbers on an edge go to the upper bin.
    bin_no = F.least(F.greatest(F.floor((x - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1, F.lit(1)), F.lit(bins))
    counts = (
        df.where(x.isNotNull())
        .crossJoin(F.broadcast(edges.select("_lo", "_hi")))
        .groupBy(bin_no.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = edges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lo = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    hi = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    return (
        grid.join(counts, "bin", "left")
        .where(F.col("_lo").isNotNull())
        .select(
            F.col("bin").cast("int").alias("bin"),
            lo.alias("lo"),
            hi.alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
        )
        .orderBy("bin")
    )


def _long_values(stages: dict[str, DataFrame], columns) -> DataFrame:
    parts = []
    for stage, frame in stages.items():
        parts.append(
            frame.select(
                F.lit(stage).alias("stage"),
                F.inline(
                    F.array(
                        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
                    )
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def boxplot_stats(stages: dict[str, DataFrame], columns=("quantity", "price")) -> DataFrame:
    """Quartiles, whiskers and outlier counts per stage and column."""
    values = _long_values(stages, columns)
    quarts = values.groupBy("stage", "column").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    quarts = quarts.select(
        "stage",
        "column",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per stage and column: the build side is tiny by construction.
    joined = values.join(F.broadcast(quarts), ["stage", "column"])
    v = F.col("value")
    whiskers = joined.groupBy("stage", "column", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("_lo")).alias("_below"),
        F.count_if(v > F.col("_hi")).alias("_above"),
    )
    # Values outside the whiskers are exactly the values outside the fences:
    # the whiskers are the extreme values inside them.
    return whiskers.select(
        "stage",
        "column",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        (F.col("_below") + F.col("_above")).cast("bigint").alias("outliers"),
    ).orderBy("stage", "column")


def kde_curve(df: DataFrame, column: str = "price", points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth,
    over all rows.  Equal values are counted once with their weight, so
    the work is (distinct values x grid points).  Without spread (all values
    equal, or one value) the density is null."""
    x = F.col(column).cast("double")
    vals = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    stats = df.agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("mn"), F.max(x).alias("mx")
    ).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    grid = stats.select(
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "n",
        "h",
        (F.col("mn") - 3 * F.col("h")).alias("start"),
        ((F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1)).alias("step"),
    ).withColumn("x", F.col("start") + F.col("point") * F.col("step"))
    # The grid has a fixed number of rows, so broadcasting it is bounded.
    pairs = vals.crossJoin(F.broadcast(grid.select("point", "x", "h")))
    kernel = F.col("w") * F.exp(-0.5 * F.pow(F.try_divide(F.col("x") - F.col("v"), F.col("h")), 2))
    sums = pairs.groupBy("point").agg(F.sum(kernel).alias("_s"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return (
        grid.join(sums, "point", "left")
        .select(
            F.col("point").cast("int").alias("point"),
            "x",
            F.try_divide(F.coalesce(F.col("_s"), F.lit(0.0)), norm).alias("density"),
        )
        .orderBy("point")
    )


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are present;
    null when a column is constant there or fewer than two rows remain."""
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.covar_samp(xa, xb).alias(f"{a}__{b}__cov"),
                F.stddev_samp(xa).alias(f"{a}__{b}__sa"),
                F.stddev_samp(xb).alias(f"{a}__{b}__sb"),
            ]
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = (a, b) if i <= j else (b, a)
            sa, sb = F.col(f"{lo}__{hi}__sa"), F.col(f"{lo}__{hi}__sb")
            raw = F.try_divide(F.col(f"{lo}__{hi}__cov"), sa * sb)
            r = F.when((sa > 0) & (sb > 0), F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
            rows.append(F.struct(F.lit(i * len(columns) + j).alias("_i"), F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return one.select(F.inline(F.array(*rows))).orderBy("_i").drop("_i")


def sigma_threshold(df: DataFrame, column: str = "revenue", n_std: float = 3.0) -> DataFrame:
    """One row: mean + n_std sample standard deviations of ``column``."""
    x = F.col(column)
    return df.agg((F.avg(x) + F.lit(n_std) * F.stddev_samp(x)).alias("threshold"))


def sigma_anomalies(df: DataFrame, column: str = "revenue", n_std: float = 3.0) -> DataFrame:
    """Rows whose ``column`` lies strictly above mean + n_std sample sd."""
    t = F.broadcast(sigma_threshold(df, column, n_std))
    return df.crossJoin(t).where(F.col(column) > F.col("threshold"))


def anomaly_summary(df: DataFrame, column: str = "revenue", n_std: float = 3.0) -> DataFrame:
    """Count and percent of anomalous rows and of the rest."""
    t = F.broadcast(sigma_threshold(df, column, n_std))
    flagged = df.crossJoin(t).select(F.coalesce(F.col(column) > F.col("threshold"), F.lit(False)).alias("a"))
    c = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("a").alias("k"))
    return c.select(
        F.inline(
            F.array(
                F.struct(F.lit("anomalous").alias("group"), F.col("k").alias("lines")),
                F.struct(F.lit("normal").alias("group"), (F.col("n") - F.col("k")).alias("lines")),
            )
        ),
        "n",
    ).select("group", "lines", F.coalesce(F.round(F.try_divide(100.0 * F.col("lines"), F.col("n")), 2), F.lit(0.0)).alias("pct"))


def top_anomalies(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """The n largest anomalies by revenue; ties by invoice, stock code, time."""
    top = anomalies.orderBy(
        F.desc("revenue"), F.asc_nulls_first("invoice"), F.asc_nulls_first("stock_code"), F.asc("invoice_ts")
    ).limit(n)
    w = _top_order(["revenue"], ["invoice", "stock_code", "invoice_ts"])
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "invoice",
        "invoice_ts",
        "description",
        "quantity",
        "price",
        "revenue",
    ).orderBy("rank")


def _top_order(desc_cols, asc_cols):
    """Window ordering for ranking an already-limited (small) top-n set."""
    return Window.orderBy(*[F.desc(c) for c in desc_cols], *[F.asc_nulls_first(c) for c in asc_cols])


def fixed_sample(df: DataFrame, n: int = 5000, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, without replacement, repeatable.

    Each row gets a pseudo-random key from a seeded hash of its own values,
    so the sample does not depend on partitioning; the n smallest keys are
    kept with a distributed top-n (each task keeps n, then one merge).
    """
    cols = columns or df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (
        df.withColumn("_key", key)
        .orderBy("_key", *[F.asc_nulls_first(c) for c in cols])
        .limit(n)
        .drop("_key")
    )

