"""Demand forecasting jobs: for each target (daily revenue and orders) hold
out the last 30 days, score the seasonal-naive baseline and recursive
boosting on them, pick the winner per target, refit it on all days and
forecast the next 30 days.  With ``keys`` every series set (for example
each country) is handled at once and boosting is pooled over them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import forecasting as gb
from tillroll.operators import timeseries as ts
from tillroll.plans.daily import daily_series
from tillroll.plans.inputs import clean_lines
from tillroll.session import cut_lineage, write_tables


@dataclass
class ForecastRun:
    forecast: DataFrame
    metrics: DataFrame
    selection: DataFrame
    comparison: DataFrame
    summary: DataFrame
    preview: DataFrame
    skipped: DataFrame


def _long_boosting(fc: DataFrame, keys) -> DataFrame:
    return fc.where(F.col("series").isin(ts.TARGETS)).select(
        *keys, F.col("series").alias("target"), F.lit(ts.MODEL_BOOSTING).alias("model"), "date", "forecast"
    )


def _baseline(history: DataFrame, keys) -> DataFrame:
    return ts.seasonal_naive(history, keys).select(*keys, "target", "model", "date", "forecast")


@dataclass
class HoldoutRun:
    series: DataFrame
    forecasts: DataFrame
    metrics: DataFrame
    selection: DataFrame
    skipped: DataFrame


def holdout_run(clean: DataFrame, keys=(), gbt_params: dict | None = None) -> HoldoutRun:
    """Both models fitted without the last 30 days and scored on them."""
    keys = list(keys)
    series = cut_lineage(daily_series(clean, keys))
    days = ts.series_days(series, keys)
    if not keys:
        ts.require_history(series)
    kept = days.where(F.col("days") > ts.MIN_SPLIT_DAYS).select(*keys) if keys else None
    skipped = days.where(F.col("days") <= ts.MIN_SPLIT_DAYS) if keys else days.limit(0)
    if keys:
        series = cut_lineage(series.join(kept, keys))
    train_series = _with_last(series, keys).where(F.col("date") <= F.date_sub("_last", ts.HOLDOUT_DAYS)).drop("_last")
    split = ts.holdout_split(series, keys)
    baseline = _baseline(split.where(F.col("split") == "train"), keys)
    models = gb.gbt_fit(gb.training_frame(train_series, keys), params=gbt_params)
    boosting = _long_boosting(gb.recursive_forecast(train_series, models, keys), keys)
    forecasts = cut_lineage(baseline.unionByName(boosting))
    metrics = cut_lineage(ts.forecast_metrics(split.where(F.col("split") == "test"), forecasts, keys))
    return HoldoutRun(series, forecasts, metrics, cut_lineage(ts.select_best_model(metrics, keys)), skipped)


def _with_last(rows: DataFrame, keys) -> DataFrame:
    last = rows.groupBy(*keys).agg(F.max("date").alias("_last"))
    return rows.join(last, keys) if keys else rows.crossJoin(last)


def demand_forecast(clean: DataFrame, keys=(), gbt_params: dict | None = None, both: bool = True) -> ForecastRun:
    """The whole forecast. Unless ``both`` future forecasts are wanted for
    comparison, boosting is refitted only if it was chosen for a target."""
    keys = list(keys)
    hold = holdout_run(clean, keys, gbt_params)
    series, holdout_fc, metrics, selection, skipped = hold.series, hold.forecasts, hold.metrics, hold.selection, hold.skipped

    # Future: models refitted on all days.
    future_fc = _baseline(ts.targets_long(series, keys), keys)
    if both or not selection.where(F.col("selected_model") == ts.MODEL_BOOSTING).isEmpty():
        full_models = gb.gbt_fit(gb.training_frame(series, keys), params=gbt_params)
        future_fc = future_fc.unionByName(_long_boosting(gb.recursive_forecast(series, full_models, keys), keys))
    future_fc = cut_lineage(future_fc)

    chosen = future_fc.join(
        selection.select(*keys, "target", F.col("selected_model").alias("model")), keys + ["target", "model"]
    )
    forecast = chosen.select(
        *keys, "target", "date", F.col("model").alias("selected_model"), F.round("forecast", 2).alias("forecast")
    )
    forecast = cut_lineage(forecast)
    summary = forecast_summary(forecast, keys)
    preview = forecast_preview(forecast, keys)

    actual = _with_last(ts.targets_long(series, keys), keys)
    period = (
        F.when(F.col("date") > F.date_sub("_last", ts.HOLDOUT_DAYS), "holdout")
        .when(F.col("date") > F.date_sub("_last", ts.HOLDOUT_DAYS + 60), "history")
    )
    past = actual.select(*keys, "target", "date", period.alias("period"), F.col("value").alias("actual")).where(
        F.col("period").isNotNull()
    )
    pivot_hold = holdout_fc.groupBy(*keys, "target", "date").pivot("model", [ts.MODEL_BASELINE, ts.MODEL_BOOSTING]).agg(
        F.first("forecast")
    )
    pivot_future = future_fc.groupBy(*keys, "target", "date").pivot("model", [ts.MODEL_BASELINE, ts.MODEL_BOOSTING]).agg(
        F.first("forecast")
    )
    past = past.join(pivot_hold, keys + ["target", "date"], "left")
    fut = pivot_future.select(*keys, "target", "date", F.lit("future").alias("period"), F.lit(None).cast("double").alias("actual"),
                              ts.MODEL_BASELINE, ts.MODEL_BOOSTING)
    comparison = past.unionByName(fut).select(
        *keys,
        "target",
        "date",
        "period",
        "actual",
        F.when(F.col("period") != "history", F.col(f"`{ts.MODEL_BASELINE}`")).alias("seasonal_naive"),
        F.when(F.col("period") != "history", F.col(f"`{ts.MODEL_BOOSTING}`")).alias("gradient_boosting"),
    )
    return ForecastRun(forecast, metrics, selection, comparison, summary, preview, skipped)


def forecast_summary(forecast: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    return forecast.groupBy(*keys, "target").agg(
        F.first("selected_model").alias("selected_model"),
        F.round(F.sum("forecast"), 2).alias("total_forecast"),
        F.round(F.sum("forecast") / ts.HORIZON, 2).alias("average_daily_forecast"),
        F.max("forecast").alias("peak_day_forecast"),
    )


def forecast_preview(forecast: DataFrame, keys=(), days: int = 7) -> DataFrame:
    keys = list(keys)
    w = Window.partitionBy(*keys, "target").orderBy("date")
    return (
        forecast.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= days)
        .select(*keys, "target", "date", "selected_model", "forecast")
    )


def forecast_highlights(preview: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    return preview.groupBy(*keys, "target").agg(
        F.min_by("date", F.struct(-F.col("forecast"), F.col("date"))).alias("peak_date"),
        F.max("forecast").alias("peak_forecast"),
        F.array_sort(F.collect_list(F.when(F.col("forecast") == 0, F.col("date")))).alias("zero_dates"),
    )


def write_side_tables(run: ForecastRun) -> dict[str, DataFrame]:
    """Writes what a forecast is judged by: errors, chosen models, actuals beside forecasts, summary, preview and skipped keys."""
    names = ("metrics", "selection", "comparison", "summary", "preview", "skipped")
    return write_tables({name: getattr(run, name) for name in names}, "forecast")


def _run(spark: SparkSession, root: str) -> ForecastRun:
    return demand_forecast(clean_lines(spark, root), both=False)


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The chosen forecasts; errors, holdout comparison, summary and preview are written beside them."""
    run = _run(spark, root)
    write_side_tables(run)
    return run.forecast


def forecast_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_run(clean_lines(spark, root)).metrics


def select_best_model_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_run(clean_lines(spark, root)).selection


def forecast_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).summary


def forecast_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(clean_lines(spark, root)).comparison


def forecast_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).preview


def forecast_highlights_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_highlights(_run(spark, root).preview)


def country_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The chosen forecasts of every country; errors and skipped countries are written beside them."""
    run = demand_forecast(clean_lines(spark, root), keys=["country"], both=False)
    write_side_tables(run)
    return run.forecast.select("country", "target", "date", "selected_model", "forecast")


def _train_series(spark: SparkSession, root: str) -> DataFrame:
    series = daily_series(clean_lines(spark, root))
    ts.require_history(series)
    last = series.agg(F.max("date").alias("_last"))
    return series.crossJoin(last).where(F.col("date") <= F.date_sub("_last", ts.HOLDOUT_DAYS)).drop("_last")


def gbt_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return gb.model_summary(gb.gbt_fit(gb.training_frame(_train_series(spark, root))), spark)


def gbt_recursive_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    train = cut_lineage(_train_series(spark, root))
    models = gb.gbt_fit(gb.training_frame(train))
    return gb.recursive_forecast(train, models).select("date", "series", "forecast")


def training_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return gb.training_frame(daily_series(clean_lines(spark, root)))


def gbt_feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return gb.feature_importances(gb.gbt_fit(training_frame_job(spark, root)), spark)
