"""Shared inputs of the jobs: raw lines and clean lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import cleaning
from tillroll.session import cut_lineage
from tillroll.sources import raw as raw_sources


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """All raw invoice lines of the folder, typed, repeats kept."""
    return raw_sources.read_raw_lines(spark, root)


def lines_before_fences(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines after cleaning steps 3.1-3.4, written once.

    The fences and most jobs read these lines several times, each time with
    other columns and filters, and would shuffle all raw lines for each.
    """
    return cut_lineage(cleaning.lines_before_fences(raw_lines(spark, root)), "sale-lines")


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean invoice lines (cleaning steps 3.1-3.6)."""
    return cleaning.line_features(cleaning.iqr_filter(lines_before_fences(spark, root))).select(*S.CLEAN_COLUMNS)
