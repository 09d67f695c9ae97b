"""Exploratory-analysis jobs over the clean lines.

``eda_report`` runs every descriptive table in one session over one clean
table written once; the other jobs each return one table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import sales, stats
from tillroll.plans.inputs import clean_lines, lines_before_fences
from tillroll.session import cut_lineage, scratch_path

TABLES_AT_ONCE = 4


def dataset_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.dataset_overview(clean_lines(spark, root))


def describe_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_stats(clean_lines(spark, root))


def histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(clean_lines(spark, root), "revenue", 50)


def boxplot_stats_job(spark: SparkSession, root: str) -> DataFrame:
    before = lines_before_fences(spark, root)
    after = clean_lines(spark, root)
    return stats.boxplot_stats({"before_fences": before, "after_fences": after})


def kde_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.kde_curve(clean_lines(spark, root), "price", 200)


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(clean_lines(spark, root))


def sigma_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_lines(spark, root)
    return stats.sigma_anomalies(clean).select(
        "invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
        "customer_id", "country", "revenue", "threshold",
    )


def anomaly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.anomaly_summary(clean_lines(spark, root))


def top_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_anomalies(stats.sigma_anomalies(clean_lines(spark, root)), 10)


def fixed_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.fixed_sample(clean_lines(spark, root), 5000, 42)


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.value_counts(clean_lines(spark, root))


def revenue_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_weekday(clean_lines(spark, root))


def revenue_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_hour(clean_lines(spark, root))


def monthly_orders_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_orders_revenue(clean_lines(spark, root))


def monthly_revenue_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_trend(clean_lines(spark, root))


def price_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_bands(clean_lines(spark, root))


def purchase_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.purchase_frequency(clean_lines(spark, root))


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_rfm(clean_lines(spark, root), anchor_offset_days=1)


def product_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_rfm(clean_lines(spark, root))


def country_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.country_revenue(clean_lines(spark, root))


def domestic_share_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.domestic_share(clean_lines(spark, root))


def country_service_features_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.country_service_features(clean_lines(spark, root))


def market_share_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.market_share(clean_lines(spark, root))


def pareto_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.pareto_curve(clean_lines(spark, root))


def pareto_point_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.pareto_point(sales.pareto_curve(clean_lines(spark, root)))


def top_products_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_revenue(clean_lines(spark, root), 10)


def top_products_quantity_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_quantity(clean_lines(spark, root), 10)


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_customers(clean_lines(spark, root), 20)


def top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_countries(clean_lines(spark, root), 10)


def peak_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.peak_periods(clean_lines(spark, root))


def insight_summary(clean: DataFrame) -> DataFrame:
    """One row of headline facts, each following its own table's rules.

    Every part is reduced to a one-row aggregate (null when its table is
    empty), so the parts combine with single-row cross joins."""

    def one(df: DataFrame, **cols) -> DataFrame:
        return df.agg(*[F.first(src).alias(name) for name, src in cols.items()])

    parts = [
        one(sales.top_products_revenue(clean, 1), top_product="description"),
        clean.agg(F.count_distinct("customer_id").alias("customers")),
        one(sales.top_customers(clean, 20), top20_share_pct="top_share_pct"),
        one(sales.pareto_point(sales.pareto_curve(clean)), pareto_pct="customer_pct"),
        one(sales.peak_periods(clean), peak_month="best_month", peak_day="best_weekday", peak_hour="best_hour"),
        one(sales.domestic_share(clean), home_share_pct="home_share_pct", top_foreign_country="top_foreign_country"),
        stats.sigma_anomalies(clean).agg(F.count(F.lit(1)).alias("anomalies")),
        one(
            stats.correlation_matrix(clean, ["quantity", "revenue"]).where(
                (F.col("a") == "quantity") & (F.col("b") == "revenue")
            ),
            corr_quantity_revenue="r",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.select(
        "top_product", "customers", "top20_share_pct", "pareto_pct", "peak_month", "peak_day",
        "peak_hour", "home_share_pct", "top_foreign_country", "anomalies", "corr_quantity_revenue",
    )


def insight_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean lines are written once, as each fact reads them again."""
    return insight_summary(cut_lineage(clean_lines(spark, root), "clean-lines"))


def eda_report(clean: DataFrame) -> dict[str, DataFrame]:
    """Every descriptive table behind the report and dashboard."""
    return {
        "dataset_overview": stats.dataset_overview(clean),
        "describe_stats": stats.describe_stats(clean),
        "histogram": stats.histogram(clean, "revenue", 50),
        "kde_curve": stats.kde_curve(clean, "price", 200),
        "correlation_matrix": stats.correlation_matrix(clean),
        "sigma_anomalies": stats.sigma_anomalies(clean),
        "anomaly_summary": stats.anomaly_summary(clean),
        "top_anomalies": stats.top_anomalies(stats.sigma_anomalies(clean)),
        "value_counts": sales.value_counts(clean),
        "revenue_by_weekday": sales.revenue_by_weekday(clean),
        "revenue_by_hour": sales.revenue_by_hour(clean),
        "monthly_orders_revenue": sales.monthly_orders_revenue(clean),
        "monthly_revenue_trend": sales.monthly_revenue_trend(clean),
        "price_bands": sales.price_bands(clean),
        "purchase_frequency": sales.purchase_frequency(clean),
        "customer_rfm": sales.customer_rfm(clean),
        "country_revenue": sales.country_revenue(clean),
        "domestic_share": sales.domestic_share(clean),
        "market_share": sales.market_share(clean),
        "top_products_revenue": sales.top_products_revenue(clean),
        "top_products_quantity": sales.top_products_quantity(clean),
        "top_customers": sales.top_customers(clean),
        "top_countries": sales.top_countries(clean),
        "peak_periods": sales.peak_periods(clean),
        "pareto_curve": sales.pareto_curve(clean),
        "product_rfm": sales.product_rfm(clean),
        "country_service_features": sales.country_service_features(clean),
        "boxplot_stats": stats.boxplot_stats({"after_fences": clean}),
        "insight_summary": insight_summary(clean),
    }


def eda_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every table of the exploratory report, from one clean table, and
    return an index of its tables with their row counts.

    Several tables are written at a time, as most have steps that leave cores idle."""
    from tillroll.plans.etl import run_clean_etl

    clean = run_clean_etl(spark, root, scratch_path(spark, "clean-lines")).clean
    tables = eda_report(clean)
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        counts = list(pool.map(lambda name: (name, cut_lineage(tables[name], name).count()), tables))
    return spark.createDataFrame(counts, "table string, rows bigint")
