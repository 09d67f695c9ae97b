"""Extra daily features described in the forecasting method notes: basket,
product, geographic, customer and intraday mix, and periodic calendar
encodings.  Each is an aggregate by (date, entity) then by date, joined to
the gap-free calendar; a date without lines has 0 in every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.stats import money_sum, safe_ratio
from tillroll.functions.text import normalize_identifier

LARGE_ORDER_VALUE = 200.0


def _dated(clean: DataFrame) -> DataFrame:
    return clean.withColumn("date", F.to_date("invoice_ts"))


def _on_calendar(per_day: DataFrame, clean: DataFrame, columns: list[str]) -> DataFrame:
    """Spread per-day values over every date from first to last, 0-filled."""
    span = clean.agg(F.min(F.to_date("invoice_ts")).alias("first"), F.max(F.to_date("invoice_ts")).alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return (
        dates.join(per_day, "date", "left")
        .select("date", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
        .orderBy("date")
    )


def daily_basket_features(clean: DataFrame) -> DataFrame:
    """Revenue per line, units per order, median and largest order value and
    orders above 200 per day.  An order is an invoice."""
    lines = _dated(clean)
    day = lines.groupBy("date").agg(
        F.sum("revenue").alias("_rev"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"),
        F.count_distinct("invoice").alias("_orders"),
    )
    orders = lines.where(F.col("invoice").isNotNull()).groupBy("date", "invoice").agg(money_sum(F.col("revenue")).alias("_value"))
    per_order = orders.groupBy("date").agg(
        F.percentile("_value", 0.5).alias("median_order_value"),
        F.max("_value").alias("max_order_value"),
        F.count_if(F.col("_value") > LARGE_ORDER_VALUE).alias("large_order_count"),
    )
    per_day = day.join(per_order, "date", "left").select(
        "date",
        safe_ratio(F.col("_rev"), F.col("_lines")).alias("revenue_per_line"),
        safe_ratio(F.col("_qty").cast("double"), F.col("_orders")).alias("quantity_per_order"),
        "median_order_value",
        "max_order_value",
        "large_order_count",
    )
    cols = ["revenue_per_line", "quantity_per_order", "median_order_value", "max_order_value", "large_order_count"]
    return _on_calendar(per_day, clean, cols)


def daily_product_mix(clean: DataFrame, top: int = 5) -> DataFrame:
    """Top-5 stock-code revenue share and Herfindahl index per day.  The
    per-day window holds one row per product sold that day, a number set by
    the catalogue, not by the number of lines."""
    lines = _dated(clean).withColumn("_sku", normalize_identifier(F.col("stock_code")))
    day = lines.groupBy("date").agg(F.sum("revenue").alias("_rev"))
    per_sku = lines.where(F.col("_sku").isNotNull()).groupBy("date", "_sku").agg(F.sum("revenue").alias("_r"))
    w = Window.partitionBy("date").orderBy(F.desc("_r"), F.asc("_sku"))
    ranked = per_sku.withColumn("_k", F.row_number().over(w))
    mix = ranked.join(day, "date").groupBy("date").agg(
        safe_ratio(F.sum(F.when(F.col("_k") <= top, F.col("_r"))), F.first("_rev")).alias("top5_product_revenue_share"),
        F.sum(F.pow(safe_ratio(F.col("_r"), F.col("_rev")), 2)).alias("product_herfindahl"),
    )
    return _on_calendar(mix, clean, ["top5_product_revenue_share", "product_herfindahl"])


def daily_geo_mix(clean: DataFrame, home: str = S.HOME_MARKET) -> DataFrame:
    """Home revenue share, foreign countries and top-country share per day."""
    lines = _dated(clean)
    per_country = lines.groupBy("date", "country").agg(F.sum("revenue").alias("_r"))
    is_home = F.coalesce(F.col("country") == home, F.lit(False))
    mix = per_country.groupBy("date").agg(
        F.sum("_r").alias("_rev"),
        F.sum(F.when(is_home, F.col("_r")).otherwise(0.0)).alias("_home"),
        F.count_if(~is_home & F.col("country").isNotNull()).alias("international_country_count"),
        F.max("_r").alias("_top"),
    ).select(
        "date",
        safe_ratio(F.col("_home"), F.col("_rev")).alias("uk_revenue_share"),
        "international_country_count",
        safe_ratio(F.col("_top"), F.col("_rev")).alias("top_country_concentration"),
    )
    return _on_calendar(mix, clean, ["uk_revenue_share", "international_country_count", "top_country_concentration"])


def daily_customer_mix(clean: DataFrame) -> DataFrame:
    """Guest-line ratio, first-seen customers and returning share per day."""
    lines = _dated(clean)
    first_seen = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("date").alias("_first"))
    new = first_seen.groupBy(F.col("_first").alias("date")).agg(F.count(F.lit(1)).alias("new_customer_count"))
    day_customers = lines.where(F.col("customer_id").isNotNull()).select("date", "customer_id").distinct()
    returning = day_customers.join(first_seen, "customer_id").groupBy("date").agg(
        safe_ratio(F.count_if(F.col("_first") < F.col("date")).cast("double"), F.count(F.lit(1))).alias(
            "returning_customer_ratio"
        )
    )
    guests = lines.groupBy("date").agg(
        safe_ratio(F.count_if(F.col("customer_id").isNull()).cast("double"), F.count(F.lit(1))).alias(
            "guest_checkout_ratio"
        )
    )
    mix = guests.join(new, "date", "left").join(returning, "date", "left")
    return _on_calendar(mix, clean, ["guest_checkout_ratio", "new_customer_count", "returning_customer_ratio"])


def daily_intraday_mix(clean: DataFrame) -> DataFrame:
    """Active hours and morning (06-11) and afternoon (12-17) revenue shares."""
    lines = _dated(clean).withColumn("_h", F.hour("invoice_ts"))
    mix = lines.groupBy("date").agg(
        F.count_distinct("_h").alias("active_hours_count"),
        F.sum("revenue").alias("_rev"),
        F.sum(F.when(F.col("_h").between(6, 11), F.col("revenue")).otherwise(0.0)).alias("_am"),
        F.sum(F.when(F.col("_h").between(12, 17), F.col("revenue")).otherwise(0.0)).alias("_pm"),
    ).select(
        "date",
        "active_hours_count",
        safe_ratio(F.col("_am"), F.col("_rev")).alias("morning_revenue_share"),
        safe_ratio(F.col("_pm"), F.col("_rev")).alias("afternoon_revenue_share"),
    )
    return _on_calendar(mix, clean, ["active_hours_count", "morning_revenue_share", "afternoon_revenue_share"])


def extended_calendar_features(calendar: DataFrame) -> DataFrame:
    """Day of year, ISO week and periodic encodings of weekday and month."""
    d = F.col("date")
    wd_angle = F.weekday(d) * (2 * math.pi / 7)
    mo_angle = (F.month(d) - 1) * (2 * math.pi / 12)
    return calendar.select(
        "date",
        F.dayofyear(d).cast("double").alias("day_of_year"),
        F.weekofyear(d).cast("double").alias("iso_week"),
        F.sin(wd_angle).alias("weekday_sin"),
        F.cos(wd_angle).alias("weekday_cos"),
        F.sin(mo_angle).alias("month_sin"),
        F.cos(mo_angle).alias("month_cos"),
    ).orderBy("date")
