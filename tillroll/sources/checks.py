"""Up-front checks of an input table before any work starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bad_values(c: Column, dtype: T.DataType, kind: str, ts_format: str) -> Column:
    """Condition: a non-null value that does not parse as ``kind``."""
    if kind == "text":
        return F.lit(False)
    if isinstance(dtype, T.StringType):
        if kind == "timestamp":
            return c.isNotNull() & F.try_to_timestamp(c, F.lit(ts_format)).isNull()
        if kind == "whole":
            return c.isNotNull() & c.try_cast("bigint").isNull()
        return c.isNotNull() & c.try_cast("double").isNull()
    if kind == "timestamp":
        return F.lit(not isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))) & c.isNotNull()
    if kind == "whole":
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return F.lit(False)
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            return c.isNotNull() & (F.isnan(c) | (c != F.floor(c)))
        return c.isNotNull()
    if isinstance(dtype, T.NumericType):
        return F.lit(False)
    return c.isNotNull()


def require_schema(df: DataFrame, required: dict, ts_format: str) -> DataFrame:
    """Check that ``df`` holds every required logical column and that its
    values parse; return one row per column with the counts.

    ``required`` maps a logical name to (accepted source names, kind), kind
    being text, timestamp, whole or decimal.  Fails on empty input, on
    missing columns (named in sorted order) and on any unparseable value.
    """
    found = {}
    for logical, (names, _) in required.items():
        found[logical] = next((n for n in names if n in df.columns), None)
    missing = sorted(k for k, v in found.items() if v is None)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for logical, (_, kind) in required.items():
        src = found[logical]
        c = F.col(f"`{src}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{logical}__nulls"))
        aggs.append(F.count_if(_bad_values(c, types[src], kind, ts_format)).alias(f"{logical}__bad"))
    counts = df.agg(*aggs).collect()[0]
    rows = counts["_rows"]
    if rows == 0:
        raise ValueError("input is empty")
    bad = sorted(k for k in required if counts[f"{k}__bad"] > 0)
    if bad:
        raise ValueError(f"unparseable values in columns: {', '.join(bad)}")
    report = [
        (k, found[k], rows, counts[f"{k}__nulls"], counts[f"{k}__bad"], counts[f"{k}__bad"] == 0)
        for k in required
    ]
    return df.sparkSession.createDataFrame(
        report,
        "column string, found_as string, rows bigint, null_values bigint, bad_values bigint, passed boolean",
    )
