"""Keep a deduplicated store of raw invoice lines current as late CSV
exports arrive.

The store holds one row per distinct line (all eight line columns equal,
nulls equal) with ``first_source`` and ``copies``.  A ledger lists every
source already merged.  A run merges every pending source in one pass: the
pending lines are grouped by line (copies summed, earliest source kept) and
combined with the stored lines of the same invoice months by a null-safe full
outer join on the line columns.  Only these months are written, as a new store
version, which the ledger then records together with its months; other months
stay in the version that wrote them last.  A run stopped at any point leaves
either the old version current (the rerun redoes the work) or the new one
recorded (the rerun skips it), so reruns and resumes give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.cleaning import month_slice
from tillroll.session import read_or_empty
from tillroll.sources import raw as R

LEDGER_SCHEMA = "source string, version int, months array<string>"


def _arrival(source: Column) -> Column:
    """The arrival date in a drop file's path as text; empty for the extracts."""
    return F.regexp_extract(source, r"(\d{4}-\d{2}-\d{2})", 1)


def source_order(source: str = "source") -> F.Column:
    """Sort key of a source: legacy extract, current extract, then drop files
    by arrival date (from the path) and file name."""
    src = F.col(source)
    rank = F.when(src == S.LEGACY_TABLE, 0).when(src == S.CURRENT_TABLE, 1).otherwise(2)
    return F.struct(rank.alias("r"), _arrival(src).alias("d"), src.alias("f"))


def _null_safe_on(cols):
    cond = None
    for c in cols:
        e = F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = e if cond is None else cond & e
    return cond


def _read_months(spark: SparkSession, store: str, versions: dict[str, int]) -> DataFrame:
    """The stored lines of these months, each from the version that wrote it last."""
    schema = _empty_store(spark).schema
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/v{version}/month={month}" for month, version in sorted(versions.items())])


def merge_sources(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Merge every raw line whose source is not yet in the ledger into the
    store at ``store``; returns the current store."""
    ledger = read_or_empty(spark, f"{store}/ledger", LEDGER_SCHEMA)
    done = [r["source"] for r in ledger.select("source").distinct().collect()]
    written = ledger.select(F.explode("months").alias("month"), "version").groupBy("month").agg(F.max("version").alias("version"))
    versions = {r["month"]: r["version"] for r in written.collect()}
    pending = raw.where(~F.col("source").isin(done)) if done else raw
    month = F.coalesce(F.date_format("invoice_ts", "yyyy-MM"), F.lit("none")).alias("month")
    found = pending.select("source", month).distinct().collect()
    if not found:
        return _read_months(spark, store, versions)
    months = sorted({r["month"] for r in found})
    # One shuffle brings equal lines together and deals each month to several tasks, which also write it.
    placed = pending.select(*S.LINE_COLUMNS, "source", month, month_slice(spark, len(months)).alias("_slice")).repartition("month", "_slice")
    batch = placed.groupBy("month", "_slice", *S.LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(source_order()).alias("_first")
    ).select(*S.LINE_COLUMNS, "copies", F.col("_first.f").alias("first_source"), "month")
    touched = {m: v for m, v in versions.items() if m in months}
    merged = batch
    if touched:
        current = _read_months(spark, store, touched)
        j = current.alias("s").join(batch.alias("b"), _null_safe_on(S.LINE_COLUMNS), "full_outer")
        in_store = F.col("s.copies").isNotNull()
        merged = j.select(
            *[F.when(in_store, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in S.LINE_COLUMNS],
            (F.coalesce(F.col("s.copies"), F.lit(0)) + F.coalesce(F.col("b.copies"), F.lit(0))).alias("copies"),
            F.when(F.col("b.copies").isNull(), F.col("s.first_source"))
            .when(in_store, F.least(source_order("s.first_source"), source_order("b.first_source"))["f"])
            .otherwise(F.col("b.first_source"))
            .alias("first_source"),
        )
        # Few files for each month, and several tasks for a large one.
        merged = merged.select("*", month).hint("rebalance", "month")
    new_version = max(versions.values(), default=-1) + 1
    merged.write.mode("overwrite").partitionBy("month").parquet(f"{store}/v{new_version}")
    # One file, so that a stop records all of these sources or none.
    entries = spark.createDataFrame([(s, new_version, months) for s in sorted({r["source"] for r in found})], LEDGER_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{store}/ledger")
    return _read_months(spark, store, versions | dict.fromkeys(months, new_version))


def _empty_store(spark: SparkSession) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_LINE_SCHEMA.fields if f.name != "source")
    return spark.createDataFrame([], f"{fields}, copies bigint, first_source string")


def merge_late_drops(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the store up to date with every export in ``root``: first the
    extracts, then each pending drop file, in one merge."""
    out = merge_sources(spark, R.read_raw_lines(spark, root), store)
    return out.select(*S.LINE_COLUMNS, "first_source", "copies")


def late_line_report(merged: DataFrame) -> DataFrame:
    """How complete each day's lines were after every late delivery.

    merged: the store's lines. One row for each day and each date on which some of its
    lines first arrived in a drop file; lines of the extracts count as known before.
    """
    day, arrival = F.to_date("invoice_ts").alias("invoice_date"), F.to_date(F.nullif(_arrival(F.col("first_source")), F.lit(""))).alias("arrival_date")
    counts = merged.groupBy(day, arrival).agg(F.count(F.lit(1)).alias("late_lines"))
    # A day has at most one row for each arrival date here.
    days = Window.partitionBy("invoice_date")
    known = F.sum("late_lines").over(days.orderBy(F.asc_nulls_first("arrival_date")).rowsBetween(Window.unboundedPreceding, 0))
    complete = 100.0 * known / F.sum("late_lines").over(days)
    delay = F.datediff("arrival_date", "invoice_date").alias("delay_days")
    return counts.withColumn("complete_pct", complete).where("arrival_date is not null").select("invoice_date", "arrival_date", delay, "late_lines", "complete_pct")
