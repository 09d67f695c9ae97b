"""Row-level cleaning of raw invoice lines and the Tukey outlier fences.

The cleaning ETL runs these steps in order:

3.1 drop cancellations (invoice starting with upper-case C)
3.2 keep one copy of each exact repeat over the eight line columns
3.3 drop guest lines (no customer)
3.4 keep lines with quantity > 0 and price > 0
3.5 sequential inclusive Tukey fences: quantity first, then price with its
    quartiles taken on the quantity survivors
3.6 add calendar fields and revenue

Steps 3.1-3.4 are filters and one distinct; Catalyst pushes the filters below
the distinct's shuffle, which moves whole baskets.  The fences are one-row
aggregates joined back to the lines; the build side of that join is a single
row by construction.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.calendar import day_name, iso_week
from tillroll.functions.text import is_cancellation, normalize_identifier
from tillroll.session import cut_lineage

STEP_CANCELLATIONS = "3.1 Remove Cancellation Invoices"
STEP_DUPLICATES = "3.2 Remove Exact Duplicates"
STEP_GUESTS = "3.3 Drop Null Customer ID"
STEP_INVALID = "3.4 Filter Invalid Qty/Price"
STEP_OUTLIERS = "3.5 IQR Outlier Removal"
STEP_FEATURES = "3.6 Feature Engineering (no rows removed)"

CLEANING_STEPS = [
    STEP_CANCELLATIONS,
    STEP_DUPLICATES,
    STEP_GUESTS,
    STEP_INVALID,
    STEP_OUTLIERS,
    STEP_FEATURES,
]

FENCE_COLUMNS = ["quantity", "price"]
# What the lines of one basket have in common.
BASKET_COLUMNS = ["invoice", "invoice_ts", "customer_id"]
# So many lines fit in the memory of one task, even while equal ones are sought and the result is sorted for writing.
LINES_PER_TASK = 300_000
# Marks a table of distinct lines (``line_copies``), which all steps take in place of raw lines.
COPIES = "copies"
TUKEY_K = 1.5
# Relative rank error of the approximate quartiles (1 / accuracy).
APPROX_ACCURACY = 10_000


def drop_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Step 3.1: remove lines whose invoice starts with ``prefix``."""
    return df.where(~is_cancellation(F.col("invoice"), prefix))


def with_equal_lines_together(lines: DataFrame) -> DataFrame:
    """Shuffles lines so that equal ones share a partition.

    Few lines repeat, so looking for repeats before the shuffle would fill memory
    and spill. Lines of one basket stay side by side, and so they compress well.
    Many lines are dealt to more tasks, whose number Spark's settings don't follow, so that none of these spills.
    """
    columns = [c for c in BASKET_COLUMNS if c in lines.columns] or lines.columns
    tasks = math.ceil(lines.count() / LINES_PER_TASK)
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*columns)
    return lines.repartition(tasks, *columns)


def month_slice(spark: SparkSession, months: int) -> Column:
    """Number of the slice of its month that a line belongs to; equal lines have the same.

    Each of so many months gets enough slices to keep all tasks busy.
    """
    slices = math.ceil(4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / months)
    return F.pmod(F.xxhash64(*BASKET_COLUMNS), F.lit(slices))


def drop_exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Step 3.2: one row per distinct combination of the line columns."""
    cols = columns or S.LINE_COLUMNS
    if columns is None and COPIES in df.columns:
        return df.select(*cols)
    return with_equal_lines_together(df.select(*cols)).dropDuplicates()


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Step 3.3: remove guest-checkout lines."""
    return df.where(F.col("customer_id").isNotNull())


def valid_line(quantity: Column | None = None, price: Column | None = None) -> Column:
    q = F.col("quantity") if quantity is None else quantity
    p = F.col("price") if price is None else price
    return (q > 0) & (p > 0)


def drop_invalid_lines(df: DataFrame) -> DataFrame:
    """Step 3.4: keep sale lines with positive quantity and price."""
    return df.where(valid_line())


def normalize_identifiers(df: DataFrame, columns=("invoice", "stock_code")) -> DataFrame:
    """Trim identifiers and turn blank or null-like text into null."""
    return df.withColumns({c: normalize_identifier(F.col(c)) for c in columns})


def line_features(df: DataFrame, with_iso_week: bool = False) -> DataFrame:
    """Step 3.6: calendar fields of ``invoice_ts`` and unrounded revenue."""
    ts = F.col("invoice_ts")
    cols = {
        "year": F.year(ts),
        "month": F.month(ts),
        "day_name": day_name(ts),
        "hour": F.hour(ts),
    }
    if with_iso_week:
        cols["iso_week"] = iso_week(ts)
    cols["revenue"] = (F.col("quantity") * F.col("price")).cast("double")
    return df.withColumns(cols)


def _quartile_pair(c: Column, approximate: bool, weight: Column) -> Column:
    probs = F.array(F.lit(0.25), F.lit(0.75))
    if approximate:
        return F.percentile_approx(c.cast("double"), probs, APPROX_ACCURACY)
    return F.percentile(c, probs, weight)


def fence_row(df: DataFrame, column: str, k: float = TUKEY_K, approximate: bool = False, lines: str | None = None) -> DataFrame:
    """One row: column, q1, q3, iqr, lo, hi of ``column`` over ``df``.

    lines: a column that says how many lines a row stands for (one if not given); approximate quartiles ignore it.
    """
    q = df.agg(_quartile_pair(F.col(column), approximate, F.col(lines) if lines else F.lit(1)).alias("q"))
    q1 = F.col("q")[0].cast("double")
    q3 = F.col("q")[1].cast("double")
    return (
        q.select(q1.alias("q1"), q3.alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .select(
            F.lit(column).alias("column"),
            "q1",
            "q3",
            "iqr",
            (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lo"),
            (F.col("q3") + F.lit(k) * F.col("iqr")).alias("hi"),
        )
    )


def _with_bounds(df: DataFrame, fence: DataFrame, column: str, flag: str) -> DataFrame:
    """``df`` with ``flag`` = ``column`` lies in the fence row, ends inclusive."""
    bounds = F.broadcast(fence.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi")))
    inside = F.coalesce(F.col(column).between(F.col("_lo"), F.col("_hi")), F.lit(False))
    return df.crossJoin(bounds).withColumn(flag, inside).drop("_lo", "_hi")


def fence_flags(
    df: DataFrame,
    columns=FENCE_COLUMNS,
    k: float = TUKEY_K,
    approximate: bool = False,
    flag: str = "within_fences",
    lines: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Flag the rows inside sequential Tukey fences, column after column.

    Returns (``df`` with a boolean ``flag`` column, bounds).  Each column's
    quartiles are taken on the rows still inside the previous columns'
    fences, as the ETL does.  Exact quartiles come from the number of lines
    for each combination of values, a far smaller table than the lines.
    lines: a column that says how many lines a row stands for (one if not given).
    """
    table = df
    if not approximate:
        table, lines = df.groupBy(*columns).agg(F.sum(lines or F.lit(1)).alias("_lines")), "_lines"
    fences = []
    for column in columns:
        fences.append(fence_row(table, column, k, approximate, lines))
        table = _with_bounds(table, fences[-1], column, "_inside").where("_inside").drop("_inside")
    flagged = df.withColumn(flag, F.lit(True))
    for column, fence in zip(columns, fences, strict=True):
        flagged = _with_bounds(flagged, fence, column, "_inside")
        flagged = flagged.withColumn(flag, F.col(flag) & F.col("_inside")).drop("_inside")
    return flagged, reduce(DataFrame.unionByName, fences)


def sequential_fences(
    df: DataFrame,
    columns=FENCE_COLUMNS,
    k: float = TUKEY_K,
    approximate: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Rows inside the sequential fences, and the bounds (one row per column)."""
    flagged, bounds = fence_flags(df, columns, k, approximate, flag="_kept")
    return flagged.where(F.col("_kept")).drop("_kept"), bounds


def iqr_bounds(df: DataFrame, columns=FENCE_COLUMNS, k: float = TUKEY_K) -> DataFrame:
    """Exact sequential fences: one row per column."""
    return sequential_fences(df, columns, k)[1]


def approx_iqr_bounds(df: DataFrame, columns=FENCE_COLUMNS, k: float = TUKEY_K) -> DataFrame:
    """Sequential fences from approximate quartiles (bounded memory)."""
    return sequential_fences(df, columns, k, approximate=True)[1]


def iqr_filter(df: DataFrame, columns=FENCE_COLUMNS, k: float = TUKEY_K) -> DataFrame:
    """Step 3.5: lines inside the sequential fences."""
    return sequential_fences(df, columns, k)[0]


def lines_before_fences(raw: DataFrame) -> DataFrame:
    """Steps 3.1-3.4 over raw lines: the input of the outlier fences."""
    return drop_invalid_lines(drop_null_customers(drop_exact_duplicates(drop_cancellations(raw))))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Steps 3.1-3.6: the clean invoice lines."""
    return line_features(iqr_filter(lines_before_fences(raw))).select(*S.CLEAN_COLUMNS)


def line_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct line with the number of raw rows equal to it; a table of such rows stays as it is."""
    if COPIES in raw.columns:
        return raw
    return with_equal_lines_together(raw.select(*S.LINE_COLUMNS)).groupBy(*S.LINE_COLUMNS).agg(F.count(F.lit(1)).alias(COPIES))


def removed_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that the ETL removes, tagged with the first step that did.

    Lines have no key, so rows are handled as a multiset: of k equal rows
    that pass step 3.1, k - 1 are removed at 3.2 and the one kept goes on.
    """
    counted = line_copies(raw)
    cancelled = counted.where(is_cancellation(F.col("invoice"))).select(
        *S.LINE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    ).select(*S.LINE_COLUMNS, F.lit(STEP_CANCELLATIONS).alias("step"))
    groups = drop_cancellations(counted)
    repeats = groups.where(F.col("copies") > 1).select(
        *S.LINE_COLUMNS,
        F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("_copy"),
    ).select(*S.LINE_COLUMNS, F.lit(STEP_DUPLICATES).alias("step"))
    kept = groups.drop("copies")
    guests = kept.where(F.col("customer_id").isNull()).withColumn("step", F.lit(STEP_GUESTS))
    with_customer = kept.where(F.col("customer_id").isNotNull())
    invalid = with_customer.where(~F.coalesce(valid_line(), F.lit(False))).withColumn(
        "step", F.lit(STEP_INVALID)
    )
    flagged, _ = fence_flags(drop_invalid_lines(with_customer), flag="_kept")
    outliers = flagged.where(~F.col("_kept")).drop("_kept").withColumn("step", F.lit(STEP_OUTLIERS))
    return reduce(DataFrame.unionByName, [cancelled, repeats, guests, invalid, outliers])


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each cleaning step, with removal shares.

    Raw lines are shuffled once, to find the distinct ones.  All steps are
    then counted in a small table of what decides them.
    """
    cancelled = is_cancellation(F.col("invoice"))
    sale = ~cancelled & F.col("customer_id").isNotNull() & F.coalesce(valid_line(), F.lit(False))
    small = line_copies(raw).groupBy(
        cancelled.alias("cancelled"),
        F.col("customer_id").isNull().alias("guest"),
        sale.alias("sale"),
        *[F.when(sale, F.col(c)).alias(c) for c in FENCE_COLUMNS],
    )
    small = cut_lineage(small.agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("copies")), "funnel")

    def total(column: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    kept = ~F.col("cancelled")
    step_counts = small.agg(
        total("copies", F.lit(True)).alias("raw_rows"),
        total("copies", F.col("cancelled")).alias("cancelled"),
        total("lines", kept).alias("after_dupes"),
        total("lines", kept & ~F.col("guest")).alias("after_guests"),
        total("lines", F.col("sale")).alias("after_invalid"),
    )
    flagged, _ = fence_flags(small.where("sale"), flag="inside", lines="lines")
    counts = step_counts.crossJoin(flagged.agg(total("lines", F.col("inside")).alias("after_outliers")))
    after_cancel = F.col("raw_rows") - F.col("cancelled")
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(name).alias("step"), b.alias("before"), a.alias("after"))
            for i, (name, b, a) in enumerate(
                [
                    (STEP_CANCELLATIONS, F.col("raw_rows"), after_cancel),
                    (STEP_DUPLICATES, after_cancel, F.col("after_dupes")),
                    (STEP_GUESTS, F.col("after_dupes"), F.col("after_guests")),
                    (STEP_INVALID, F.col("after_guests"), F.col("after_invalid")),
                    (STEP_OUTLIERS, F.col("after_invalid"), F.col("after_outliers")),
                    (STEP_FEATURES, F.col("after_outliers"), F.col("after_outliers")),
                ]
            )
        ]
    )
    rows = counts.select("raw_rows", F.inline(steps))
    removed = F.col("before") - F.col("after")
    return rows.orderBy("i").select(
        "step",
        F.col("before").cast("bigint").alias("before"),
        F.col("after").cast("bigint").alias("after"),
        removed.cast("bigint").alias("removed"),
        F.coalesce(F.round(F.try_divide(removed * 100.0, F.col("before")), 2), F.lit(0.0)).alias("pct_removed"),
        F.coalesce(F.round(F.try_divide(removed * 100.0, F.col("raw_rows")), 2), F.lit(0.0)).alias("pct_of_raw"),
    )
