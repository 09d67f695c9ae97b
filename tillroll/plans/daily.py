"""Daily-series jobs: metrics, calendar, features, profiles and the
seasonal-naive baseline, for the whole business or per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_identifier
from tillroll.operators import daily_mix
from tillroll.operators import timeseries as ts
from tillroll.plans.inputs import clean_lines


def daily_series(clean: DataFrame, keys=()) -> DataFrame:
    """Gap-free daily metrics with the derived average order value."""
    return ts.with_avg_order_value(ts.fill_calendar(ts.daily_metrics(clean, keys), keys))


def daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.daily_metrics(clean_lines(spark, root))


def fill_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root)))


def avg_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    series = daily_series(clean_lines(spark, root))
    return series.select("date", "daily_revenue", "daily_order_volume", "avg_order_value")


def calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.calendar_features(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))


def extended_calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    cal = ts.calendar_features(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))
    return daily_mix.extended_calendar_features(cal)


def lag_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.lag_features(daily_series(clean_lines(spark, root)))


def rolling_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.rolling_features(daily_series(clean_lines(spark, root)))


def rolling_sd_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.rolling_sd_features(daily_series(clean_lines(spark, root)))


def moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.moving_average(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))


def smoothed_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    ma = ts.moving_average(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))
    return ts.smoothed_correlation(ma)


def weekday_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return ts.weekday_profile(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))


def holdout_split(filled: DataFrame) -> DataFrame:
    """Split the single business series; fails with 58 days or fewer."""
    ts.require_history(filled)
    return ts.holdout_split(filled)


def holdout_split_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))


def seasonal_naive_job(spark: SparkSession, root: str) -> DataFrame:
    split = holdout_split(ts.fill_calendar(ts.daily_metrics(clean_lines(spark, root))))
    return ts.seasonal_naive(split.where(F.col("split") == "train"))


def _sku_lines(clean: DataFrame) -> DataFrame:
    return clean.withColumn("stock_code", normalize_identifier(F.col("stock_code"))).where(
        F.col("stock_code").isNotNull()
    )


def stock_code_series(clean: DataFrame) -> DataFrame:
    """Per normalized stock code: the gap-free daily series from the code's
    first date to the global last date."""
    keys = ["stock_code"]
    return ts.fill_calendar(ts.daily_metrics(_sku_lines(clean), keys), keys)


def stock_code_seasonal_forecast(clean: DataFrame) -> DataFrame:
    keys = ["stock_code"]
    history = ts.targets_long(stock_code_series(clean), keys)
    fc = ts.seasonal_naive(history, keys)
    return fc.select("stock_code", "target", "step", "date", F.round("forecast", 2).alias("forecast"))


def stock_code_seasonal_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_code_seasonal_forecast(clean_lines(spark, root))


def stock_code_baseline_metrics(clean: DataFrame) -> DataFrame:
    keys = ["stock_code"]
    filled = stock_code_series(clean)
    split = ts.holdout_split(filled, keys)
    fc = ts.seasonal_naive(split.where(F.col("split") == "train"), keys)
    metrics = ts.forecast_metrics(split.where(F.col("split") == "test"), fc, keys)
    days = ts.series_days(filled, keys)
    return metrics.join(days, keys).select("stock_code", "target", "days", "mae", "rmse", "wape")


def stock_code_baseline_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_code_baseline_metrics(clean_lines(spark, root))


def daily_basket_features_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mix.daily_basket_features(clean_lines(spark, root))


def daily_product_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mix.daily_product_mix(clean_lines(spark, root))


def daily_geo_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mix.daily_geo_mix(clean_lines(spark, root))


def daily_customer_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mix.daily_customer_mix(clean_lines(spark, root))


def daily_intraday_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mix.daily_intraday_mix(clean_lines(spark, root))
