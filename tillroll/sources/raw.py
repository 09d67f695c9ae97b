"""Read the three raw exports into one typed table of invoice lines.

Each export is read with a declared schema (never inferred), renamed to the
common column names once, and typed:

* ``invoice_lines``        current extract; customer numbers are floats with
  the odd NaN, which becomes null.
* ``invoice_lines_legacy`` older extract; other column names, month-first
  text dates and whole-number customers.
* ``csv_drops``            late CSV exports stored one physical line per row
  (file name, line number, ISO-8859-1 bytes).  Line 1 of each file is its
  header and decides which field is which.

All parsing runs as column expressions on the executors; a malformed CSV
line, number or date fails the job (ANSI mode).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.text import missing_to_null

# Month-first text timestamps without seconds, e.g. 12/1/2023 8:26.
TEXT_TS_FORMAT = "M/d/yyyy H:mm"

# CSV header spellings that differ from the common column names; any other
# header name is trimmed and lower-cased.
CSV_HEADER_ALIASES = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "InvoiceDate": "invoice_ts",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
}

_CSV_WIDTH = len(S.LINE_COLUMNS)
_CSV_FIELDS = [f"f{i}" for i in range(_CSV_WIDTH)]
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "FAILFAST"}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Read one source table with its declared schema; a missing table fails."""
    return spark.read.schema(schema).parquet(table_path(root, table))


def parse_text_ts(c: Column) -> Column:
    return F.to_timestamp_ntz(c, F.lit(TEXT_TS_FORMAT))


def float_id_to_long(c: Column) -> Column:
    """Customer number held as a float (NaN for missing) as a whole number."""
    return F.when(~F.isnan(c), c).cast("bigint")


def current_lines(df: DataFrame) -> DataFrame:
    """Current extract in the common raw-line layout."""
    return df.select(
        F.col("invoice"),
        F.col("stock_code"),
        F.col("description"),
        F.col("quantity"),
        F.col("invoice_date").alias("invoice_ts"),
        F.col("price"),
        float_id_to_long(F.col("customer_id")).alias("customer_id"),
        F.col("country"),
        F.lit(S.CURRENT_TABLE).alias("source"),
    )


def legacy_lines(df: DataFrame) -> DataFrame:
    """Legacy extract in the common raw-line layout."""
    return df.select(
        F.col("invoice_no").alias("invoice"),
        F.col("stock_code"),
        F.col("description"),
        F.col("quantity"),
        parse_text_ts(F.col("invoice_date")).alias("invoice_ts"),
        F.col("price"),
        F.col("customer_no").alias("customer_id"),
        F.col("country"),
        F.lit(S.LEGACY_TABLE).alias("source"),
    )


def _decoded_line() -> Column:
    """The line as text, ISO-8859-1 decoded, trailing carriage return dropped."""
    return F.regexp_replace(F.decode(F.col("raw"), "ISO-8859-1"), "\r$", "")


def typed_fields(field: Callable[[str], Column]) -> list[Column]:
    """The columns of an invoice line from its text fields; field: gives a field by its common name."""
    return [
        field("invoice").alias("invoice"),
        field("stock_code").alias("stock_code"),
        field("description").alias("description"),
        field("quantity").cast("bigint").alias("quantity"),
        parse_text_ts(field("invoice_ts")).alias("invoice_ts"),
        field("price").cast("double").alias("price"),
        field("customer_id").cast("double").cast("bigint").alias("customer_id"),
        field("country").alias("country"),
    ]


def split_fields(text: Column) -> Column:
    """CSV fields of one line as an array of strings (quotes removed)."""
    ddl = ", ".join(f"{f} STRING" for f in _CSV_FIELDS)
    parsed = F.from_csv(text, ddl, _CSV_OPTIONS)
    return F.array(*[parsed[f] for f in _CSV_FIELDS])


def canonical_header(name: Column) -> Column:
    trimmed = F.trim(name)
    mapped = F.lower(trimmed)
    for raw_name, common in CSV_HEADER_ALIASES.items():
        mapped = F.when(trimmed == raw_name, F.lit(common)).otherwise(mapped)
    return mapped


def csv_headers(drops: DataFrame) -> DataFrame:
    """One row per file: the 1-based position of each common column."""
    names = F.transform(split_fields(_decoded_line()), canonical_header)
    headers = drops.where(F.col("line_no") == 1).select("file_name", names.alias("names"))
    return headers.select(
        "file_name",
        *[F.array_position("names", c).cast("int").alias(f"pos_{c}") for c in S.LINE_COLUMNS],
    )


def parse_csv_drops(drops: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed invoice lines of the CSV export lines, keyed by file and line.

    Each data line is matched to its file's header (one small row per file;
    adaptive execution broadcasts it when it is small and shuffles otherwise)
    and its fields are picked by header position.  Missing-value tokens
    become null; an unparseable number or date fails the job, and so does a
    file without a header line.

    headers: the table that holds the header lines, if ``drops`` is a part of it.
    """
    data = drops.where(F.col("line_no") > 1).select(
        "file_name", "line_no", split_fields(_decoded_line()).alias("fields")
    )
    joined = data.join(csv_headers(headers or drops).withColumn("has_header", F.lit(True)), "file_name", "left")
    no_header = F.raise_error(F.concat(F.lit("no header line in "), F.col("file_name")))

    def field(name: str) -> Column:
        place = F.when(F.col("has_header"), F.col(f"pos_{name}")).otherwise(no_header.cast("int"))
        return missing_to_null(F.element_at("fields", place))

    return joined.select("file_name", "line_no", *typed_fields(field))


def csv_lines(drops: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """CSV export lines in the common raw-line layout; source is the file."""
    parsed = parse_csv_drops(drops, headers)
    return parsed.select(*S.LINE_COLUMNS, F.col("file_name").alias("source"))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.CURRENT_TABLE, S.CURRENT_EXTRACT_SCHEMA)


def read_legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.LEGACY_TABLE, S.LEGACY_EXTRACT_SCHEMA)


def read_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.CSV_DROPS_TABLE, S.CSV_DROPS_SCHEMA)


def read_segment_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.SEGMENT_NAMES_TABLE, S.SEGMENT_NAMES_SCHEMA)


def unify_raw_sources(current: DataFrame, legacy: DataFrame, drops: DataFrame) -> DataFrame:
    """All raw lines of the three exports in one layout, repeats kept."""
    return current_lines(current).unionByName(legacy_lines(legacy)).unionByName(csv_lines(drops))


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice lines of every export found in ``root``."""
    return unify_raw_sources(
        read_current(spark, root), read_legacy(spark, root), read_csv_drops(spark, root)
    )
