"""Incremental jobs over a data folder; their stores live in the shared
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import scratch_path
from tillroll.streaming import clean_stream, merge


def merge_late_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_late_drops(spark, root, scratch_path(spark, "line-store"))


def late_line_report_job(spark: SparkSession, root: str) -> DataFrame:
    return merge.late_line_report(merge_late_drops_job(spark, root))


def streaming_clean_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_stream.streaming_clean_lines(spark, root, scratch_path(spark, "stream"))


def streaming_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_stream.streaming_daily_metrics(spark, root, scratch_path(spark, "stream"))
