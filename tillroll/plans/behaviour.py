"""Customer-behaviour jobs: retention, baskets, reversed purchases, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import behaviour, cleaning, recommendations, repurchase, sales
from tillroll.plans.inputs import clean_lines, raw_lines
from tillroll.session import write_tables


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.cohort_retention(clean_lines(spark, root))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.products_bought_together(clean_lines(spark, root))


def match_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.match_cancellations(cleaning.drop_exact_duplicates(raw_lines(spark, root)))


def rfm_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.rfm_histograms(sales.customer_rfm(clean_lines(spark, root), anchor_offset_days=1))


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_recommendations(clean_lines(spark, root))


def repurchase_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Chances of another purchase; how well known outcomes were foretold is written beside them."""
    run = repurchase.repurchase_forecast(clean_lines(spark, root))
    write_tables({"log_loss": run.log_loss}, "repurchase")
    return run.table
