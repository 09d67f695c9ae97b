"""Column names and declared schemas of the raw exports and the clean table."""

from pyspark.sql import types as T

# The eight columns that make up one invoice line.  Lines have no key: two
# lines are the same line when all eight values are equal.
LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Current extract, as its exporter writes it.
CURRENT_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Older extract: other names, text dates and whole-number customers.
LEGACY_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_no", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

# Late CSV exports, one row per physical line of a file.
CSV_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

SEGMENT_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Columns added to a line by the feature step of the cleaning ETL.
FEATURE_COLUMNS = ["year", "month", "day_name", "hour", "revenue"]

CLEAN_COLUMNS = LINE_COLUMNS + FEATURE_COLUMNS

CLEAN_SCHEMA = T.StructType(
    [f for f in RAW_LINE_SCHEMA.fields if f.name != "source"]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

# Source table names inside a data folder.
CURRENT_TABLE = "invoice_lines"
LEGACY_TABLE = "invoice_lines_legacy"
CSV_DROPS_TABLE = "csv_drops"
SEGMENT_NAMES_TABLE = "segment_names"

HOME_MARKET = "United Kingdom"
