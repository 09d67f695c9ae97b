"""Write and read the clean invoice-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S


def write_clean(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the clean table.  Parquet by default; CSV (UTF-8, header)
    on request.  The table is written by all tasks in parallel."""
    writer = df.select(*S.CLEAN_COLUMNS).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    else:
        writer.parquet(path)


def read_clean(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the clean table back with its declared schema."""
    reader = spark.read.schema(S.CLEAN_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    return reader.parquet(path)
