"""Sales by time, product, customer and country.

Group-bys are hash aggregates with partial (map-side) aggregation, so a hot
key such as the home market or the most common product is combined inside
each task before the shuffle.  Top-n lists use a distributed top-n
(``orderBy().limit()``); rank numbers are assigned afterwards on the n rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.ranking import global_rank
from tillroll.functions.calendar import WEEKDAY_NAMES, month_start, weekday, weekday_names_table
from tillroll.functions.stats import money_sum, safe_ratio
from tillroll.functions.text import is_cancellation


def _ranked(top: DataFrame, order: list[Column], rank_type: str = "int") -> DataFrame:
    """Number the rows of an already-limited top-n frame 1..n."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return _ranked(df.orderBy(*order).limit(n), order)


# -- time ---------------------------------------------------------------------


def revenue_by_weekday(clean: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday; a weekday without lines has null revenue."""
    sums = clean.groupBy(weekday(F.col("invoice_ts")).alias("weekday")).agg(
        money_sum(F.col("revenue")).alias("revenue")
    )
    days = weekday_names_table(clean.sparkSession)
    return days.join(sums, "weekday", "left").select("weekday", "day_name", "revenue").orderBy("weekday")


def revenue_by_hour(clean: DataFrame) -> DataFrame:
    """Revenue and lines per observed hour of day."""
    return (
        clean.groupBy(F.hour("invoice_ts").alias("hour"))
        .agg(money_sum(F.col("revenue")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .orderBy("hour")
    )


def monthly_orders_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per calendar month with lines."""
    return (
        clean.groupBy(month_start(F.col("invoice_ts")).alias("month_start"))
        .agg(money_sum(F.col("revenue")).alias("revenue"), F.count_distinct("invoice").alias("orders"))
        .orderBy("month_start")
    )


def monthly_revenue_trend(clean: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue with a trailing mean over the last ``months`` observed
    months, null until that many months exist.  The window runs over one row
    per month, a table whose size is set by the time span, not the data."""
    monthly = clean.groupBy(month_start(F.col("invoice_ts")).alias("month_start")).agg(
        money_sum(F.col("revenue")).alias("revenue")
    )
    w = Window.orderBy("month_start").rowsBetween(-(months - 1), 0)
    return monthly.select(
        "month_start",
        "revenue",
        F.when(F.count("revenue").over(w) == months, F.avg("revenue").over(w)).alias("trend_3m"),
    ).orderBy("month_start")


def value_counts(clean: DataFrame, top_countries: int = 10, top_hours: int = 5) -> DataFrame:
    """Lines for the top countries, every weekday with lines, the top hours."""
    countries = clean.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    countries = _top(countries, [F.desc("lines"), F.asc_nulls_first("country")], top_countries).select(
        F.lit("country").alias("dimension"), F.col("country").alias("value"), "lines", "rank"
    )
    days = (
        clean.groupBy(weekday(F.col("invoice_ts")).alias("wd"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            F.lit("weekday").alias("dimension"),
            F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("wd") + 1).alias("value"),
            "lines",
            (F.col("wd") + 1).cast("int").alias("rank"),
        )
    )
    hours = clean.groupBy(F.hour("invoice_ts").alias("hour")).agg(F.count(F.lit(1)).alias("lines"))
    hours = _top(hours, [F.desc("lines"), F.asc("hour")], top_hours).select(
        F.lit("hour").alias("dimension"), F.col("hour").cast("string").alias("value"), "lines", "rank"
    )
    return countries.unionByName(days).unionByName(hours)


# -- price bands --------------------------------------------------------------

# Unit-price bands, closed on the right: (lower, upper] and their labels.
PRICE_BANDS = [
    (1, "<£1", 0.0, 1.0),
    (2, "£1-3", 1.0, 3.0),
    (3, "£3-5", 3.0, 5.0),
    (4, "£5-10", 5.0, 10.0),
    (5, "£10+", 10.0, 50.0),
]


def price_bands(clean: DataFrame) -> DataFrame:
    """Lines and revenue per price band; prices outside (0, 50] are left out."""
    p = F.col("price")
    band = F.lit(None).cast("int")
    for order, _, lo, hi in reversed(PRICE_BANDS):
        band = F.when((p > lo) & (p <= hi), F.lit(order)).otherwise(band)
    sums = (
        clean.select(band.alias("band_order"), "revenue")
        .where(F.col("band_order").isNotNull())
        .groupBy("band_order")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("revenue")).alias("revenue"))
    )
    bands = clean.sparkSession.createDataFrame(
        [(o, label) for o, label, _, _ in PRICE_BANDS], "band_order int, band string"
    )
    return (
        bands.join(sums, "band_order", "left")
        .select("band_order", "band", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "revenue")
        .orderBy("band_order")
    )


# -- products -----------------------------------------------------------------


def top_products_revenue(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n descriptions with the highest revenue; null descriptions skipped."""
    sums = clean.where(F.col("description").isNotNull()).groupBy("description").agg(
        money_sum(F.col("revenue")).alias("revenue")
    )
    return _top(sums, [F.desc("revenue"), F.asc("description")], n).select("rank", "description", "revenue")


def top_products_quantity(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n descriptions with the most units sold."""
    sums = clean.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.sum("quantity").alias("units")
    )
    return _top(sums, [F.desc("units"), F.asc("description")], n).select("rank", "description", "units")


# -- customers ----------------------------------------------------------------


def customer_revenue(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        money_sum(F.col("revenue")).alias("revenue")
    )


def top_customers(clean: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest revenue and their joint share."""
    top = _top(customer_revenue(clean), [F.desc("revenue"), F.asc("customer_id")], n)
    total = clean.agg(money_sum(F.col("revenue")).alias("_total"))
    share = top.agg(F.sum(F.col("revenue").cast("decimal(38,6)")).cast("double").alias("_top")).crossJoin(total)
    share = share.select((100.0 * F.try_divide(F.col("_top"), F.col("_total"))).alias("top_share_pct"))
    return top.crossJoin(share).select("rank", "customer_id", "revenue", "top_share_pct").orderBy("rank")


def rfm(
    lines: DataFrame,
    key: str = "customer_id",
    anchor_offset_days: int = 1,
) -> DataFrame:
    """Recency, frequency and monetary value per key.

    anchor = latest ``invoice_ts`` of all lines (null keys included) plus
    ``anchor_offset_days``; recency = whole 24-hour periods from the key's
    last line to the anchor; frequency = distinct invoices; monetary =
    revenue.  Null keys form no row.
    """
    anchor = lines.agg(
        (F.max("invoice_ts") + F.make_dt_interval(F.lit(anchor_offset_days))).alias("_anchor")
    )
    per_key = lines.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("invoice_ts").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary"),
    )
    return per_key.crossJoin(F.broadcast(anchor)).select(
        key,
        F.timestamp_diff("DAY", F.col("_last"), F.col("_anchor")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def customer_rfm(clean: DataFrame, anchor_offset_days: int = 1) -> DataFrame:
    """RFM per customer, anchored one day after the latest sale by default."""
    return rfm(clean, "customer_id", anchor_offset_days)


def product_rfm(clean: DataFrame) -> DataFrame:
    """RFM per product description, anchored at the latest sale."""
    return rfm(clean, "description", 0)


# Order-count bands of customers: band_order, label, lowest and highest orders.
FREQUENCY_BANDS = [(1, "1", 1, 1), (2, "2-5", 2, 5), (3, "6-10", 6, 10), (4, "11+", 11, None)]


def purchase_frequency(clean: DataFrame) -> DataFrame:
    """Customers per order-count band with shares, plus population figures."""
    orders = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("orders")
    )
    o = F.col("orders")
    band = F.lit(None).cast("int")
    for order, _, lo, hi in reversed(FREQUENCY_BANDS):
        cond = (o >= lo) if hi is None else o.between(lo, hi)
        band = F.when(cond, F.lit(order)).otherwise(band)
    per_band = orders.groupBy(band.alias("band_order")).agg(F.count(F.lit(1)).alias("customers"))
    pop = orders.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("orders").alias("mean_orders"),
        F.percentile("orders", 0.5).alias("median_orders"),
        F.max("orders").cast("bigint").alias("max_orders"),
        F.count_if(o == 1).alias("_one"),
    )
    bands = clean.sparkSession.createDataFrame(
        [(b, label) for b, label, _, _ in FREQUENCY_BANDS], "band_order int, band string"
    )
    out = bands.join(per_band, "band_order", "left").crossJoin(pop)
    return out.select(
        "band_order",
        "band",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.round(F.try_divide(100.0 * F.coalesce("customers", F.lit(0)), F.col("_n")), 2), F.lit(0.0)).alias(
            "share_pct"
        ),
        "mean_orders",
        "median_orders",
        "max_orders",
        F.coalesce(F.round(F.try_divide(100.0 * F.col("_one"), F.col("_n")), 2), F.lit(0.0)).alias("one_time_pct"),
    ).orderBy("band_order")


def pareto_curve(clean: DataFrame) -> DataFrame:
    """Cumulative revenue share against cumulative customer share.

    The running sum is global, so it is computed with ``global_rank``
    (range partitions plus per-partition offsets) rather than a window
    that would put every customer in one task."""
    rev = customer_revenue(clean)
    ranked = global_rank(
        rev,
        [F.desc("revenue"), F.asc("customer_id")],
        running={"_cum": F.col("revenue").cast("decimal(38,6)")},
    )
    totals = rev.agg(
        F.sum(F.col("revenue").cast("decimal(38,6)")).cast("double").alias("_tm"), F.count(F.lit(1)).alias("_tn")
    )
    return ranked.crossJoin(F.broadcast(totals)).select(
        "customer_id",
        "rank",
        "revenue",
        (100.0 * F.try_divide(F.col("_cum").cast("double"), F.col("_tm"))).alias("cum_revenue_pct"),
        (100.0 * F.col("rank") / F.col("_tn")).alias("cum_customer_pct"),
    )


def pareto_point(curve: DataFrame, share: float = 80.0) -> DataFrame:
    """Customer share at the first rank whose cumulative revenue reaches ``share``."""
    first = curve.where(F.col("cum_revenue_pct") >= share).agg(F.min("rank").alias("rank"))
    return curve.join(first, "rank").select(
        F.col("cum_customer_pct").alias("customer_pct"), F.col("rank").alias("customers_needed")
    )


# -- countries ----------------------------------------------------------------


def country_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, lines with revenue and distinct customers per country."""
    return clean.groupBy("country").agg(
        money_sum(F.col("revenue")).alias("revenue"),
        F.count("revenue").alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _country_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country").agg(money_sum(F.col("revenue")).alias("revenue"))


def top_countries(clean: DataFrame, n: int = 10, home: str = S.HOME_MARKET) -> DataFrame:
    """Top n countries by revenue, with ('all') and without ('foreign') home."""
    totals = _country_totals(clean)
    order = [F.desc("revenue"), F.asc_nulls_first("country")]
    every = _top(totals, order, n).select(F.lit("all").alias("scope"), "rank", "country", "revenue")
    foreign = totals.where(~F.coalesce(F.col("country") == home, F.lit(False)))
    abroad = _top(foreign, order, n).select(F.lit("foreign").alias("scope"), "rank", "country", "revenue")
    return every.unionByName(abroad)


def market_share(clean: DataFrame, n: int = 5, others: str = "All Others") -> DataFrame:
    """Revenue share of the top n countries plus one row for the rest."""
    totals = _country_totals(clean).withColumn("_m", F.col("revenue").cast("decimal(38,6)"))
    order = [F.desc("revenue"), F.asc_nulls_first("country")]
    top = _top(totals, order, n)
    grand = totals.agg(F.sum("_m").alias("_tm"))
    rest = grand.crossJoin(top.agg(F.sum("_m").alias("_topm"))).select(
        F.lit(others).alias("country"),
        (F.col("_tm") - F.coalesce(F.col("_topm"), F.lit(0))).cast("double").alias("revenue"),
        F.lit(n + 1).alias("rank"),
    )
    rows = top.select("country", "revenue", "rank").unionByName(rest)
    return (
        rows.crossJoin(grand)
        .select(
            "country",
            "revenue",
            (100.0 * F.try_divide(F.col("revenue"), F.col("_tm").cast("double"))).alias("share_pct"),
            "rank",
        )
        .orderBy("rank")
        .drop("rank")
    )


def domestic_share(clean: DataFrame, home: str = S.HOME_MARKET) -> DataFrame:
    """Home-market share of revenue and the largest foreign market."""
    totals = _country_totals(clean)
    is_home = F.coalesce(F.col("country") == home, F.lit(False))
    sums = totals.agg(
        F.coalesce(F.sum(F.when(is_home, F.col("revenue").cast("decimal(38,6)"))), F.lit(0)).cast("double").alias("home_revenue"),
        F.sum(F.col("revenue").cast("decimal(38,6)")).cast("double").alias("total_revenue"),
    )
    best = (
        totals.where(~is_home)
        .orderBy(F.desc("revenue"), F.asc_nulls_first("country"))
        .limit(1)
        .select(F.col("country").alias("top_foreign_country"), F.col("revenue").alias("top_foreign_revenue"))
    )
    out = sums.join(best, how="left")
    return out.select(
        F.lit(home).alias("home"),
        "home_revenue",
        "total_revenue",
        (100.0 * F.try_divide(F.col("home_revenue"), F.col("total_revenue"))).alias("home_share_pct"),
        "top_foreign_country",
        "top_foreign_revenue",
        (100.0 * F.try_divide(F.col("top_foreign_revenue"), F.col("total_revenue"))).alias("top_foreign_share_pct"),
    )


def country_service_features(lines: DataFrame) -> DataFrame:
    """Per-country revenue, orders, customers, cancellations, lines, product
    range, cancellation rate (4 dp) and basket value (2 dp)."""
    agg = lines.groupBy("country").agg(
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.count_distinct("invoice").alias("num_orders"),
        F.count_distinct("customer_id").alias("num_customers"),
        F.count_if(is_cancellation(F.col("invoice"))).alias("num_cancellations"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("stock_code").alias("product_diversity"),
    )
    return agg.select(
        "country",
        "total_revenue",
        F.col("num_orders").cast("bigint").alias("num_orders"),
        F.col("num_customers").cast("bigint").alias("num_customers"),
        F.col("num_cancellations").cast("bigint").alias("num_cancellations"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("product_diversity").cast("bigint").alias("product_diversity"),
        F.round(safe_ratio(F.col("num_cancellations").cast("double"), F.col("total_rows")), 4).alias("cancellation_rate"),
        F.round(safe_ratio(F.col("total_revenue"), F.col("num_orders")), 2).alias("avg_basket_value"),
    )


# -- headline periods -----------------------------------------------------------


def peak_periods(clean: DataFrame) -> DataFrame:
    """Best and worst month and weekday by revenue, and the best hour; on a
    tie the earliest wins."""
    months = monthly_orders_revenue(clean)
    days = revenue_by_weekday(clean).where(F.col("revenue").isNotNull())
    hours = revenue_by_hour(clean)

    def pick(df, value, key, best):
        order = [F.desc(value) if best else F.asc(value), F.asc(key)]
        return df.orderBy(*order).limit(1).select(key)

    out = (
        pick(months, "revenue", "month_start", True).withColumnRenamed("month_start", "best_month")
        .crossJoin(pick(months, "revenue", "month_start", False).withColumnRenamed("month_start", "worst_month"))
        .crossJoin(pick(days, "revenue", "weekday", True).withColumnRenamed("weekday", "_bw"))
        .crossJoin(pick(days, "revenue", "weekday", False).withColumnRenamed("weekday", "_ww"))
        .crossJoin(pick(hours, "revenue", "hour", True).withColumnRenamed("hour", "best_hour"))
    )
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    return out.select(
        "best_month",
        "worst_month",
        F.element_at(names, F.col("_bw") + 1).alias("best_weekday"),
        F.element_at(names, F.col("_ww") + 1).alias("worst_weekday"),
        F.col("best_hour").cast("int").alias("best_hour"),
    )
