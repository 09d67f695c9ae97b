"""Data-quality reports over raw and clean invoice lines.

Every report is one aggregate (or one grouping by the line columns followed
by a weighted aggregate), so a report is a single pass over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.stats import money_sum
from tillroll.functions.text import is_cancellation
from tillroll.operators.cleaning import (
    COPIES,
    STEP_CANCELLATIONS,
    STEP_DUPLICATES,
    STEP_GUESTS,
    STEP_INVALID,
    line_copies,
)

SEVERE_MISSING_PCT = 10.0


def null_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column; columns above 10 percent are severe."""
    cols = columns or S.LINE_COLUMNS
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.select(
        "_rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column"), F.col(c).alias("missing_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )
    pct = F.coalesce(F.round(F.try_divide(F.col("missing_count") * 100.0, F.col("_rows")), 2), F.lit(0.0))
    return long.orderBy("_i").select(
        "column",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        pct.alias("missing_pct"),
        (pct > SEVERE_MISSING_PCT).alias("severe"),
    )


def _weighted_counts(df: DataFrame) -> DataFrame:
    """One row of raw-line rule violations, from a single grouping."""
    groups = line_copies(df)
    w = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, w).otherwise(0))

    return groups.agg(
        F.sum(w).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(is_cancellation(F.col("invoice"))).alias("cancellations"),
        weighted(F.col("quantity") < 0).alias("negative_quantity"),
        weighted(F.col("quantity") == 0).alias("zero_quantity"),
        weighted(F.col("price") <= 0).alias("nonpositive_price"),
        weighted(F.col("customer_id").isNull()).alias("null_customers"),
        weighted((F.col("quantity") <= 0) | (F.col("price") <= 0)).alias("invalid_lines"),
    )


def consistency_audit(raw: DataFrame) -> DataFrame:
    """Counts of cancellations, bad quantities and prices, and exact repeats."""
    c = _weighted_counts(raw)
    return c.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("cancellations"), F.lit(0)).cast("bigint").alias("cancellations"),
        F.coalesce(F.col("negative_quantity"), F.lit(0)).cast("bigint").alias("negative_quantity"),
        F.coalesce(F.col("zero_quantity"), F.lit(0)).cast("bigint").alias("zero_quantity"),
        F.coalesce(F.col("nonpositive_price"), F.lit(0)).cast("bigint").alias("nonpositive_price"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def post_load_validation(clean: DataFrame) -> DataFrame:
    """Size, nulls, bad revenue, distinct counts, date range and a pass flag
    of a written clean table read back.  It reports and never fails."""
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in clean.columns), F.lit(0))
    out = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        null_cells.cast("bigint").alias("null_cells"),
        F.count_if(F.col("revenue") <= 0).alias("nonpositive_revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    return out.select(
        "rows",
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        "null_cells",
        "nonpositive_revenue",
        "customers",
        "products",
        "first_ts",
        "last_ts",
        "revenue",
        ((F.col("null_cells") == 0) & (F.col("nonpositive_revenue") == 0)).alias("passed"),
    )


# Quality dimensions, the rule each one scores and the cleaning step that
# removes its failing lines.
SCORECARD_DIMENSIONS = [
    ("completeness", "null_customers", STEP_GUESTS),
    ("validity", "invalid_lines", STEP_INVALID),
    ("uniqueness", "duplicates", STEP_DUPLICATES),
    ("consistency", "cancellations", STEP_CANCELLATIONS),
]


def _counted_if_distinct(df: DataFrame) -> DataFrame:
    """``df`` with one copy of each line, if no two lines have the same hash; otherwise as it is.

    Only hashes are shuffled for this, far less than lines.
    """
    lines, hashes = df.agg(F.count(F.lit(1)), F.count_distinct(F.xxhash64(*S.LINE_COLUMNS))).first()
    return df.withColumn(COPIES, F.lit(1)) if lines == hashes else df


def _dimension_failures(df: DataFrame, prefix: str) -> DataFrame:
    c = _weighted_counts(df)
    return c.select(
        F.coalesce(F.col("rows"), F.lit(0)).alias(f"{prefix}rows"),
        *[
            F.coalesce(
                (F.col("rows") - F.col("distinct_rows")) if key == "duplicates" else F.col(key), F.lit(0)
            ).alias(f"{prefix}{key}")
            for _, key, _ in SCORECARD_DIMENSIONS
        ],
    )


def quality_scorecard(raw: DataFrame, clean: DataFrame, funnel: DataFrame) -> DataFrame:
    """Completeness, validity, uniqueness and consistency before and after
    cleaning, with the lines the matching cleaning step removed."""
    before = _dimension_failures(raw, "b_")
    after = _dimension_failures(_counted_if_distinct(clean.select(*S.LINE_COLUMNS)), "a_")
    removed = funnel.groupBy().pivot("step", [s for _, _, s in SCORECARD_DIMENSIONS]).agg(F.first("removed"))
    removed = removed.toDF(*[f"r_{k}" for _, k, _ in SCORECARD_DIMENSIONS])
    joined = before.crossJoin(after).crossJoin(removed)

    def score(failing, rows):
        return F.coalesce(F.round(100.0 * (1.0 - F.try_divide(failing.cast("double"), rows)), 2), F.lit(100.0))

    rows = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(name).alias("dimension"),
            F.col(f"b_{key}").cast("bigint").alias("failing_before"),
            score(F.col(f"b_{key}"), F.col("b_rows")).alias("before_pct"),
            score(F.col(f"a_{key}"), F.col("a_rows")).alias("after_pct"),
            F.col(f"r_{key}").cast("bigint").alias("rows_removed"),
        )
        for i, (name, key, _) in enumerate(SCORECARD_DIMENSIONS)
    ]
    return joined.select(F.inline(F.array(*rows))).orderBy("_i").drop("_i")
