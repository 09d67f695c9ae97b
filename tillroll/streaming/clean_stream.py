"""Structured Streaming versions of the row-level cleaning and the daily
metrics.

Each source table is read as a stream of its Parquet files, legacy extract
first, late CSV exports last.  ``start_clean_stream`` applies steps 3.1, 3.3
and 3.4 and the 3.6 columns to each micro-batch, then appends only lines
not yet in the clean table: the batch is grouped by line together with the
stored lines of its months, as the table is partitioned by month.  No watermark
drops late lines, and a batch that is re-run after a stop appends nothing
twice.  The outlier fences need the whole table and are not applied.

``start_daily_stream`` reads the clean table as a stream and, for each
batch, recomputes the seven metrics of every date the batch touches from
the clean table and replaces those dates in the daily table, so a late line
updates its own date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema as S
from tillroll.operators import cleaning
from tillroll.operators import timeseries as ts
from tillroll.session import read_or_empty
from tillroll.sources import raw


def _sale_lines(batch: DataFrame) -> DataFrame:
    rows = cleaning.drop_invalid_lines(cleaning.drop_null_customers(cleaning.drop_cancellations(batch)))
    return rows.select(*S.LINE_COLUMNS, F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month"))


def _append_new_lines(table: str, to_lines: Callable[[DataFrame], DataFrame]):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = _sale_lines(to_lines(batch))
        months = lines.select("year", "month").distinct().collect()
        if not months:
            return
        stored = _in_months(read_or_empty(spark, table, S.CLEAN_SCHEMA), months).select(*lines.columns, F.lit(True).alias("stored"))
        # One shuffle brings equal lines together and deals each month to several tasks, which also write it.
        place = cleaning.month_slice(spark, len(months)).alias("slice")
        placed = lines.withColumn("stored", F.lit(False)).unionByName(stored).select("*", place).repartition("year", "month", "slice")
        found = placed.groupBy("year", "month", "slice", *S.LINE_COLUMNS).agg(F.max("stored").alias("stored"))
        fresh = cleaning.line_features(found.where("not stored").select(*S.LINE_COLUMNS)).select(*S.CLEAN_COLUMNS)
        fresh.write.mode("append").partitionBy("year", "month").parquet(table)

    return write_batch


def _in_months(lines: DataFrame, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Reads just the partitions of these months."""
    return lines.where(reduce(or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in months], F.lit(False)))


def start_clean_stream(spark: SparkSession, root: str, source: str, table: str, checkpoint: str, files: int | None = None) -> StreamingQuery:
    """Cleans what is new in one source table of ``root`` and then stops.

    All new files make one batch, or ``files`` of them. Each batch is compared with
    the clean lines of its months, so a backlog in many batches reads the clean table many times.
    Started again with the same checkpoint folder it goes on where it stopped.
    """
    schema, to_lines = {
        S.LEGACY_TABLE: (S.LEGACY_EXTRACT_SCHEMA, raw.legacy_lines),
        S.CURRENT_TABLE: (S.CURRENT_EXTRACT_SCHEMA, raw.current_lines),
        S.CSV_DROPS_TABLE: (S.CSV_DROPS_SCHEMA, lambda lines: raw.csv_lines(lines, raw.read_csv_drops(spark, root))),
    }[source]
    # A stream takes a table that is one file only by a pattern.
    path = raw.table_path(root, source)
    reader = spark.readStream.schema(schema)
    if files is not None:
        reader = reader.option("maxFilesPerTrigger", files)
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    writer = stream.writeStream.foreachBatch(_append_new_lines(table, to_lines))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _upsert_days(clean_table: str, daily_table: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = [r["d"] for r in batch.select(F.to_date("invoice_ts").alias("d")).distinct().collect()]
        if not dates:
            return
        clean = _in_months(spark.read.schema(S.CLEAN_SCHEMA).parquet(clean_table), {(d.year, d.month) for d in dates})
        touched = ts.daily_metrics(clean.where(F.to_date("invoice_ts").isin(dates)))
        # Only the touched dates are replaced; a stopped batch replaces them again.
        writer = touched.write.partitionBy("date").option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(daily_table)

    return write_batch


def start_daily_stream(spark: SparkSession, clean_table: str, daily_table: str, checkpoint: str):
    stream = spark.readStream.schema(S.CLEAN_SCHEMA).parquet(clean_table)
    return (
        stream.writeStream.foreachBatch(_upsert_days(clean_table, daily_table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_clean_lines(spark: SparkSession, root: str, work: str, files: int | None = None) -> DataFrame:
    """Runs the cleaning streams of all sources until nothing is new, and returns the clean table."""
    for source in (S.LEGACY_TABLE, S.CURRENT_TABLE, S.CSV_DROPS_TABLE):
        start_clean_stream(spark, root, source, f"{work}/clean", f"{work}/checkpoint-{source}", files).awaitTermination()
    return read_or_empty(spark, f"{work}/clean", S.CLEAN_SCHEMA).select(*S.CLEAN_COLUMNS)


def streaming_daily_metrics(spark: SparkSession, root: str, work: str) -> DataFrame:
    streaming_clean_lines(spark, root, work)
    daily = f"{work}/daily"
    q = start_daily_stream(spark, f"{work}/clean", daily, f"{work}/daily-checkpoint")
    q.awaitTermination()
    schema = ts.daily_metrics(spark.createDataFrame([], S.CLEAN_SCHEMA)).schema
    return read_or_empty(spark, daily, schema).select(schema.names)
