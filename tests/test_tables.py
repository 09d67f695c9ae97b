"""Laws of the jobs over the smallest test tables."""

import threading

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import cleaning, quality
from tillroll.plans import daily, eda, etl
from tillroll.plans.inputs import clean_lines, raw_lines
from tillroll.session import read_or_empty
from tillroll.sources.checks import require_schema
from tillroll.sources.raw import parse_csv_drops
from tillroll.streaming import merge


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_lines(spark, data_root).cache()


def test_raw_sources_are_typed(raw):
    assert [f.name for f in raw.schema.fields] == [f.name for f in S.RAW_LINE_SCHEMA.fields]
    assert raw.where(F.col("invoice_ts").isNull()).count() == 0


def test_funnel_adds_up(spark, raw, data_root):
    funnel = cleaning.cleaning_funnel(raw).collect()
    assert funnel[0].before == raw.count()
    for a, b in zip(funnel, funnel[1:]):
        assert b.before == a.after
    clean = clean_lines(spark, data_root)
    assert funnel[-1].after == clean.count()
    removed = cleaning.removed_lines(raw)
    assert clean.count() + removed.count() == raw.count()
    per_step = {r.step: r["count"] for r in removed.groupBy("step").count().collect()}
    for row in funnel[:-1]:
        assert per_step.get(row.step, 0) == row.removed


def test_clean_lines_do_not_go_back_to_the_exports(spark, raw, data_root):
    clean = clean_lines(spark, data_root)
    assert not [f for f in clean.inputFiles() if data_root in f]
    wanted = cleaning.clean_lines(raw)
    assert clean.exceptAll(wanted).count() == wanted.exceptAll(clean).count() == 0


def test_repeats_are_sought_after_the_shuffle(raw):
    plan = cleaning.drop_exact_duplicates(raw)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle = next(i for i, step in enumerate(plan) if "Exchange" in step)
    assert "Aggregate" in plan[shuffle - 1] and "Aggregate" not in plan[shuffle + 1]


def test_steps_take_counted_lines(raw):
    counted = cleaning.line_copies(raw).cache()
    assert cleaning.cleaning_funnel(counted).collect() == cleaning.cleaning_funnel(raw).collect()
    assert quality.consistency_audit(counted).collect() == quality.consistency_audit(raw).collect()
    for step in (cleaning.clean_lines, cleaning.removed_lines):
        assert step(counted).exceptAll(step(raw)).count() == step(raw).exceptAll(step(counted)).count() == 0


def test_scorecard_finds_repeats_in_clean_lines(raw):
    clean = cleaning.clean_lines(raw)
    funnel = cleaning.cleaning_funnel(raw)
    once = {r.dimension: r.after_pct for r in quality.quality_scorecard(raw, clean, funnel).collect()}
    twice = {r.dimension: r.after_pct for r in quality.quality_scorecard(raw, clean.unionAll(clean), funnel).collect()}
    assert once["uniqueness"] == 100 and twice["uniqueness"] == 50


@pytest.mark.parametrize("job", [etl.clean_invoice_lines_job, etl.quality_scorecard_job])
def test_raw_lines_are_shuffled_once(spark, data_root, monkeypatch, job):
    calls, shuffle = [], cleaning.with_equal_lines_together
    monkeypatch.setattr(cleaning, "with_equal_lines_together", lambda lines: calls.append(1) or shuffle(lines))
    job(spark, data_root)
    assert len(calls) == 1


def test_clean_laws(spark, data_root):
    clean = clean_lines(spark, data_root)
    assert clean.columns == S.CLEAN_COLUMNS
    assert clean.count() == clean.distinct().count()
    assert clean.where("quantity <= 0 or price <= 0 or customer_id is null").count() == 0


def test_merge_store_matches_distinct_lines(spark, raw, data_root, tmp_path):
    store = str(tmp_path / "store")
    first = merge.merge_late_drops(spark, data_root, store)
    assert first.agg(F.sum("copies")).collect()[0][0] == raw.count()
    assert first.count() == raw.select(*S.LINE_COLUMNS).distinct().count()
    again = merge.merge_late_drops(spark, data_root, store)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_merge_order_does_not_matter(spark, raw, tmp_path):
    sources = [r.source for r in raw.select("source").distinct().orderBy(F.desc("source")).limit(4).collect()]
    some = raw.where(F.col("source").isin(sources))
    for name in sources:  # the latest file first
        one_by_one = merge.merge_sources(spark, some.where(F.col("source") == name), str(tmp_path / "steps"))
    at_once = merge.merge_sources(spark, some, str(tmp_path / "once"))
    assert one_by_one.exceptAll(at_once).count() == 0 and at_once.exceptAll(one_by_one).count() == 0


def test_first_merge_writes_without_another_shuffle(raw, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(raw), "hint", lambda *_: pytest.fail("lines are shuffled again"))
    few = raw.limit(50).cache()
    assert merge.merge_sources(spark, few, str(tmp_path / "store")).agg(F.sum("copies")).first()[0] == 50


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "x.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_or_empty(spark, str(tmp_path / "broken"), "a int").count()


def test_a_file_without_header_fails(spark):
    # Made-up export lines.
    rows = [("exports/2024-01-01/a.csv", 2, b"1,2,x,1,1/1/2024 8:00,2.5,17850.0,France")]
    drops = spark.createDataFrame(rows, "file_name string, line_no long, raw binary")
    with pytest.raises(Exception, match="no header line in exports/2024-01-01/a.csv"):
        parse_csv_drops(drops).collect()


def test_require_schema_reads_text_numbers(spark):
    wanted = {"price": (("price",), "decimal"), "units": (("units",), "whole")}
    good = spark.createDataFrame([("2.5", "3"), (None, "4")], "price string, units string")
    assert all(r.passed for r in require_schema(good, wanted, "M/d/yyyy H:mm").collect())
    with pytest.raises(ValueError, match="units"):
        require_schema(good.selectExpr("price", "'3x' as units"), wanted, "M/d/yyyy H:mm")


def test_partitioning_does_not_change_results(spark, data_root):
    clean = clean_lines(spark, data_root)
    a = eda.top_customers_job(spark, data_root).collect()
    from tillroll.operators import sales

    b = sales.top_customers(clean.repartition(3), 20).collect()
    assert a == b


def test_fill_calendar_is_gap_free(spark, data_root):
    filled = daily.fill_calendar_job(spark, data_root)
    r = filled.agg(F.min("date").alias("a"), F.max("date").alias("b"), F.count("*").alias("n")).collect()[0]
    assert (r.b - r.a).days + 1 == r.n


def test_require_schema_passes_on_legacy(spark, data_root):
    rows = etl.require_schema_job(spark, data_root).collect()
    assert len(rows) == 6 and all(r.passed for r in rows)


def test_headline_facts_read_the_raw_lines_once(spark, data_root):
    sources = eda.insight_summary_job(spark, data_root).inputFiles()
    assert sources and not [f for f in sources if "invoice_lines" in f or "csv_drops" in f]


def test_report_writes_several_tables_at_a_time(spark, data_root, monkeypatch):
    both, write = threading.Barrier(2, timeout=60), eda.cut_lineage
    monkeypatch.setattr(eda, "eda_report", lambda clean: {"lines": clean, "customers": clean.select("customer_id").distinct()})
    monkeypatch.setattr(eda, "cut_lineage", lambda df, name: both.wait() is not None and write(df, name))
    assert [r.table for r in eda.eda_report_job(spark, data_root).collect()] == ["lines", "customers"]
