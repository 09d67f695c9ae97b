"""Jobs over raw lines: reading, checking, cleaning and auditing.

``clean_invoice_lines`` is the batch ETL.  It reads the three exports with
declared schemas, audits them, cleans them (steps 3.1-3.6), overwrites the
clean table, reads it back to validate it and returns the clean lines; the
audit, funnel and validation tables are returned beside it by
``run_clean_etl``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import cleaning, extracts, quality
from tillroll.plans.inputs import clean_lines, lines_before_fences, raw_lines
from tillroll.session import cut_lineage, scratch_path, write_tables
from tillroll.sources import clean_store
from tillroll.sources import raw as raw_sources
from tillroll.sources.checks import require_schema


def unify_raw_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_lines(spark, root)


def read_raw_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_sources.parse_csv_drops(raw_sources.read_csv_drops(spark, root))


# Logical columns the forecasting input needs, with the source names that
# may hold each, and the type its values must parse as.
FORECAST_INPUT_COLUMNS = {
    "invoice": (["invoice", "invoice_no"], "text"),
    "invoice_ts": (["invoice_ts", "invoice_date"], "timestamp"),
    "quantity": (["quantity"], "whole"),
    "price": (["price"], "decimal"),
    "customer_id": (["customer_id", "customer_no"], "whole"),
    "stock_code": (["stock_code"], "text"),
}


def require_schema_job(spark: SparkSession, root: str) -> DataFrame:
    legacy = spark.read.parquet(raw_sources.table_path(root, S.LEGACY_TABLE))
    return require_schema(legacy, FORECAST_INPUT_COLUMNS, raw_sources.TEXT_TS_FORMAT)


def normalize_identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_identifiers(raw_lines(spark, root))


def drop_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_cancellations(raw_lines(spark, root))


def drop_exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_exact_duplicates(raw_lines(spark, root))


def drop_null_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_null_customers(raw_lines(spark, root))


def drop_invalid_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_invalid_lines(raw_lines(spark, root))


def line_features_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.line_features(raw_lines(spark, root), with_iso_week=True)


def iqr_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.iqr_bounds(lines_before_fences(spark, root))


def approx_iqr_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.approx_iqr_bounds(lines_before_fences(spark, root))


def iqr_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.iqr_filter(lines_before_fences(spark, root))


def _counted_lines(raw: DataFrame) -> DataFrame:
    """The distinct raw lines with their number of copies, written once for all steps that read them."""
    return cut_lineage(cleaning.line_copies(raw), "counted-lines")


def removed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """The removed lines, written to a quarantine table."""
    return cut_lineage(cleaning.removed_lines(_counted_lines(raw_lines(spark, root))), "removed-lines")


def cleaning_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(raw_lines(spark, root))


def null_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_report(raw_lines(spark, root))


def consistency_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.consistency_audit(raw_lines(spark, root))


def quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    lines = _counted_lines(raw_lines(spark, root))
    return quality.quality_scorecard(lines, cleaning.clean_lines(lines), cleaning.cleaning_funnel(lines))


@dataclass
class CleanRun:
    """Outputs of one run of the cleaning ETL."""

    clean: DataFrame
    audit: DataFrame
    nulls: DataFrame
    funnel: DataFrame
    validation: DataFrame
    removed: DataFrame | None
    clean_path: str


def run_clean_etl(
    spark: SparkSession,
    root: str,
    clean_path: str,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> CleanRun:
    """Read, audit, clean, write, re-read and validate.

    The clean table is overwritten at ``clean_path`` (and the removed lines
    at ``quarantine_path`` when given); the returned clean frame is the
    table read back from storage, so downstream work starts from the
    written data rather than recomputing the cleaning.  The raw lines are
    shuffled once, to count equal ones; every step starts from these counts.  Audit, null report,
    funnel and validation are written under the checkpoint folder.
    """
    raw = raw_lines(spark, root)
    lines = _counted_lines(raw)
    audit = cut_lineage(quality.consistency_audit(lines), "audit")
    nulls = cut_lineage(quality.null_report(raw), "nulls")
    clean_store.write_clean(cleaning.clean_lines(lines), clean_path, fmt)
    reread = clean_store.read_clean(spark, clean_path, fmt)
    removed = None
    if quarantine_path is not None:
        removed = cleaning.removed_lines(lines)
        removed.write.mode("overwrite").parquet(quarantine_path)
        removed = spark.read.parquet(quarantine_path)
    funnel = cut_lineage(cleaning.cleaning_funnel(lines).coalesce(1), "funnel")
    return CleanRun(
        clean=reread,
        audit=audit,
        nulls=nulls,
        funnel=funnel,
        validation=cut_lineage(quality.post_load_validation(reread), "validation"),
        removed=removed,
        clean_path=clean_path,
    )


def clean_invoice_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch ETL writing its clean table under the checkpoint folder."""
    run = run_clean_etl(spark, root, scratch_path(spark, "clean-lines"))
    return run.clean


def post_load_validation_job(spark: SparkSession, root: str) -> DataFrame:
    run = run_clean_etl(spark, root, scratch_path(spark, "clean-lines"))
    return run.validation


def clean_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_lines(spark, root)


def compare_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines on which the two extracts disagree; both extracts' totals of each day are written beside them."""
    legacy, current = raw_sources.read_legacy(spark, root), raw_sources.read_current(spark, root)
    lines = extracts.shared_days(raw_sources.legacy_lines(legacy), raw_sources.current_lines(current))
    write_tables({"days": extracts.daily_totals(lines)}, "extracts")
    return extracts.compare_extracts(lines)
