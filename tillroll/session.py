"""Session helpers: where durable intermediate tables go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Small row groups take less memory in writers, and more tasks can share a file.
ROW_GROUP_BYTES = 16 << 20
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a written table.

    On one machine an unset folder is replaced by a temporary one. A cluster has
    to name a folder that every executor can reach.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    The written table survives the loss of executors. Unlike a checkpoint, the
    frame that is read back has the size of its files as its size estimate, so
    estimates don't grow over the rounds of an iterative job.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """Writes the tables of one run side by side in a new folder under the shared checkpoint folder, and reads them back."""
    spark = next(iter(tables.values())).sparkSession
    folder = scratch_path(spark, name)
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}")
    return {table: spark.read.schema(df.schema).parquet(f"{folder}/{table}") for table, df in tables.items()}


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one if the path does not exist. Any other error fails the job."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
