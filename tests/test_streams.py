"""The cleaning streams against the batch jobs, over source tables of several files."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import cleaning
from tillroll.operators import timeseries as ts
from tillroll.plans.inputs import raw_lines
from tillroll.session import checkpoint_dir
from tillroll.streaming import clean_stream


@pytest.fixture(scope="module")
def split_root(spark, data_root, tmp_path_factory):
    """The source tables, in three files each."""
    folder = tmp_path_factory.mktemp("sources")
    for table in (S.LEGACY_TABLE, S.CURRENT_TABLE, S.CSV_DROPS_TABLE):
        spark.read.parquet(f"{data_root}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def assert_same(found, wanted):
    assert found.columns == wanted.columns
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).count() == 0


def test_streams_equal_the_batch_jobs(spark, data_root, split_root, tmp_path):
    wanted = cleaning.line_features(cleaning.lines_before_fences(raw_lines(spark, data_root))).select(*S.CLEAN_COLUMNS).cache()
    assert_same(clean_stream.streaming_clean_lines(spark, data_root, str(tmp_path / "whole")), wanted)
    # A stop after the first source, then smaller batches.
    work = str(tmp_path / "parts")
    clean_stream.start_clean_stream(spark, split_root, S.LEGACY_TABLE, f"{work}/clean", f"{work}/checkpoint-{S.LEGACY_TABLE}", 2).awaitTermination()
    assert_same(clean_stream.streaming_clean_lines(spark, split_root, work, files=1), wanted)
    days = clean_stream.streaming_daily_metrics(spark, split_root, work)
    rounded = [F.col("date"), *[F.round(c, 6).alias(c) for c in days.columns[1:]]]  # sums may end in other digits
    assert_same(days.select(rounded), ts.daily_metrics(wanted).select(rounded))


def test_a_backlog_of_many_files_is_one_batch(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/{S.LEGACY_TABLE}.parquet").limit(90).repartition(9).write.parquet(f"{tmp_path}/{S.LEGACY_TABLE}.parquet")
    clean_stream.start_clean_stream(spark, str(tmp_path), S.LEGACY_TABLE, f"{tmp_path}/clean", f"{tmp_path}/progress").awaitTermination()
    assert [p.name for p in (tmp_path / "progress" / "commits").iterdir() if p.name.isdigit()] == ["0"]


def test_a_batch_is_written_to_the_clean_table_only(spark, data_root, tmp_path):
    before = os.listdir(checkpoint_dir(spark))
    clean_stream.start_clean_stream(spark, data_root, S.LEGACY_TABLE, f"{tmp_path}/clean", f"{tmp_path}/progress").awaitTermination()
    assert os.listdir(checkpoint_dir(spark)) == before
