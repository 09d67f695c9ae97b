"""Daily series of clean invoice lines and the features and baselines built
on them.

Every operator takes ``keys``: the columns that identify one series set
(``[]`` for the whole business, ``["country"]`` for one set per country,
``["stock_code"]`` per product).  Windows are partitioned by the keys and
ordered by date, so each window holds one gap-free calendar of one series,
whose length is set by the time span, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import WEEKDAY_NAMES
from tillroll.functions.stats import money_sum, safe_ratio
from tillroll.functions.text import normalize_identifier

# The seven daily metrics, in model order.
METRICS = [
    "daily_revenue",
    "daily_order_volume",
    "line_count",
    "daily_quantity",
    "unique_customers",
    "unique_stockcodes",
    "avg_unit_price",
]
# The eighth, derived input series.
DERIVED = "avg_order_value"
SERIES = METRICS + [DERIVED]
TARGETS = ["daily_revenue", "daily_order_volume"]
LAGS = [1, 7, 14, 28]
ROLLING_WINDOWS = [7, 28]
CALENDAR_FEATURES = [
    "day_of_week",
    "day_of_month",
    "month",
    "quarter",
    "is_weekend",
    "is_month_start",
    "is_month_end",
]
HOLDOUT_DAYS = 30
HORIZON = 30
SEASON = 7
MIN_HISTORY_DAYS = 28
# A holdout split needs more than this many days.
MIN_SPLIT_DAYS = HOLDOUT_DAYS + MIN_HISTORY_DAYS

MODEL_BASELINE = "Seasonal Naive"
MODEL_BOOSTING = "Gradient Boosting"
# Model preference on a full tie: the baseline first.
MODEL_ORDER = {MODEL_BASELINE: 0, MODEL_BOOSTING: 1}


def _by_key(keys) -> list[Column]:
    return [F.col(k) for k in keys]


def _series_window(keys) -> Window:
    w = Window.partitionBy(*_by_key(keys)) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy("date")


def daily_metrics(clean: DataFrame, keys=()) -> DataFrame:
    """Seven metrics per key and calendar date with lines (all doubles).

    Identifiers are normalized first; distinct counts ignore nulls."""
    keys = list(keys)
    lines = clean.select(
        *keys,
        F.to_date("invoice_ts").alias("date"),
        normalize_identifier(F.col("invoice")).alias("_inv"),
        normalize_identifier(F.col("customer_id").cast("string")).alias("_cust"),
        normalize_identifier(F.col("stock_code")).alias("_sku"),
        "revenue",
        "quantity",
        "price",
    )
    out = lines.groupBy(*keys, "date").agg(
        money_sum(F.col("revenue")).alias("daily_revenue"),
        F.count_distinct("_inv").cast("double").alias("daily_order_volume"),
        F.count(F.lit(1)).cast("double").alias("line_count"),
        F.sum("quantity").cast("double").alias("daily_quantity"),
        F.count_distinct("_cust").cast("double").alias("unique_customers"),
        F.count_distinct("_sku").cast("double").alias("unique_stockcodes"),
        F.avg("price").alias("avg_unit_price"),
    )
    return out


def calendar_span(daily: DataFrame, keys=(), to_global_last: bool = True) -> DataFrame:
    """Per key: first date and last date of its calendar.  With keys, each
    series runs to the global last date so that holdouts line up."""
    keys = list(keys)
    spans = daily.groupBy(*keys).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    if keys and to_global_last:
        last = daily.agg(F.max("date").alias("_glast"))
        spans = spans.crossJoin(F.broadcast(last)).select(*keys, "first", F.col("_glast").alias("last"))
    return spans


def fill_calendar(daily: DataFrame, keys=(), columns=METRICS) -> DataFrame:
    """Every date from first to last per key; dates without lines get 0."""
    keys = list(keys)
    dates = calendar_span(daily, keys).select(*keys, F.explode(F.sequence("first", "last")).alias("date"))
    filled = dates.join(daily, keys + ["date"], "left")
    return filled.select(*keys, "date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns])


def avg_order_value_expr() -> Column:
    return safe_ratio(F.col("daily_revenue"), F.col("daily_order_volume"))


def with_avg_order_value(filled: DataFrame) -> DataFrame:
    """Add the derived series: revenue / orders, 0 without orders."""
    return filled.withColumn(DERIVED, avg_order_value_expr())


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar features of a date, as doubles; one definition for training
    and prediction."""
    dow = F.weekday(d)
    return {
        "day_of_week": dow.cast("double"),
        "day_of_month": F.dayofmonth(d).cast("double"),
        "month": F.month(d).cast("double"),
        "quarter": F.quarter(d).cast("double"),
        "is_weekend": F.when(dow >= 5, 1.0).otherwise(0.0),
        "is_month_start": F.when(F.dayofmonth(d) == 1, 1.0).otherwise(0.0),
        "is_month_end": F.when(d == F.last_day(d), 1.0).otherwise(0.0),
    }


def calendar_features(filled: DataFrame, keys=(), horizon: int = HORIZON) -> DataFrame:
    """Calendar features for each history date and the next ``horizon`` dates."""
    keys = list(keys)
    spans = filled.groupBy(*keys).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = spans.select(
        *keys,
        "last",
        F.explode(F.sequence("first", F.date_add("last", horizon))).alias("date"),
    )
    return dates.select(*keys, "date", *[v.alias(k) for k, v in calendar_columns(F.col("date")).items()],
                        (F.col("date") > F.col("last")).alias("future"))


def _long(df: DataFrame, keys, name_col: str, entries: list[tuple[str, object, Column]], value_type="int") -> DataFrame:
    """Stack (series, parameter, value) entries into long form.  Window
    values are computed as wide columns first, then stacked."""
    wide = df.select(*keys, "date", *[v.cast("double").alias(f"_v{i}") for i, (_, _, v) in enumerate(entries)])
    arr = F.array(
        *[
            F.struct(F.lit(s).alias("series"), F.lit(p).cast(value_type).alias(name_col), F.col(f"_v{i}").alias("value"))
            for i, (s, p, _) in enumerate(entries)
        ]
    )
    return wide.select(*keys, "date", F.inline(arr))


def lag_features(series: DataFrame, keys=(), lags=LAGS, columns=SERIES) -> DataFrame:
    """value of each series ``lag`` dates earlier in the gap-free calendar."""
    keys = list(keys)
    w = _series_window(keys)
    entries = [(c, lag, F.lag(c, lag).over(w)) for c in columns for lag in lags]
    return _long(series, keys, "lag", entries)


def trailing(c: str, w: Window, size: int, fn) -> Column:
    """``fn`` over the ``size`` dates before each date, null until full."""
    frame = w.rowsBetween(-size, -1)
    return F.when(F.count(c).over(frame) == size, fn(c).over(frame))


def rolling_features(series: DataFrame, keys=(), windows=ROLLING_WINDOWS, columns=SERIES) -> DataFrame:
    """Means of the previous 7 and 28 dates, today excluded."""
    keys = list(keys)
    w = _series_window(keys)
    entries = [(c, n, trailing(c, w, n, F.avg)) for c in columns for n in windows]
    return _long(series, keys, "window", entries)


def rolling_sd_features(series: DataFrame, keys=(), windows=ROLLING_WINDOWS, columns=SERIES) -> DataFrame:
    """Sample standard deviations of the previous 7 and 28 dates."""
    keys = list(keys)
    w = _series_window(keys)
    entries = [(c, n, trailing(c, w, n, F.stddev_samp)) for c in columns for n in windows]
    return _long(series, keys, "window", entries)


def moving_average(filled: DataFrame, keys=(), days: int = 7) -> DataFrame:
    """Trailing means including today, partial at the start."""
    keys = list(keys)
    frame = _series_window(keys).rowsBetween(-(days - 1), 0)
    return filled.select(
        *keys,
        "date",
        F.avg("daily_revenue").over(frame).alias("revenue_ma7"),
        F.avg("daily_order_volume").over(frame).alias("orders_ma7"),
        (F.col("daily_order_volume") == 0).alias("zero_activity"),
    )


def smoothed_correlation(ma: DataFrame, keys=()) -> DataFrame:
    """Pearson r of the smoothed revenue against smoothed orders."""
    a, b = F.col("revenue_ma7"), F.col("orders_ma7")
    r = F.when(
        (F.stddev_samp(a) > 0) & (F.stddev_samp(b) > 0),
        F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)),
    )
    return ma.groupBy(*keys).agg(r.alias("r"))


def weekday_profile(filled: DataFrame, keys=()) -> DataFrame:
    """Mean revenue and orders per weekday over the zero-filled calendar."""
    keys = list(keys)
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    return (
        filled.groupBy(*keys, F.weekday("date").alias("weekday"))
        .agg(
            F.avg("daily_revenue").alias("mean_revenue"),
            F.avg("daily_order_volume").alias("mean_orders"),
            F.count(F.lit(1)).alias("days"),
        )
        .select(*keys, F.col("weekday").cast("int"), F.element_at(names, F.col("weekday") + 1).alias("day_name"),
                "mean_revenue", "mean_orders", "days")
        .orderBy(*keys, "weekday")
    )


def series_days(filled: DataFrame, keys=()) -> DataFrame:
    return filled.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"))


def require_history(filled: DataFrame, min_days: int = MIN_SPLIT_DAYS) -> None:
    """Fail when the (single) series has ``min_days`` days or fewer."""
    days = filled.count()
    if days <= min_days:
        raise ValueError(f"need more than {min_days} days of history for a holdout split, got {days}")


def targets_long(filled: DataFrame, keys=(), targets=TARGETS) -> DataFrame:
    """(keys, target, date, value) rows for the target series."""
    keys = list(keys)
    arr = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in targets])
    return filled.select(*keys, "date", F.inline(arr)).select(*keys, "target", "date", "value")


def holdout_split(
    filled: DataFrame,
    keys=(),
    targets=TARGETS,
    holdout: int = HOLDOUT_DAYS,
    min_days: int = MIN_SPLIT_DAYS,
) -> DataFrame:
    """Label the last ``holdout`` dates of each series 'test', the rest
    'train'.  Series with ``min_days`` days or fewer are left out."""
    keys = list(keys)
    spans = filled.groupBy(*keys).agg(F.max("date").alias("_last"), F.count(F.lit(1)).alias("_days"))
    long = targets_long(filled, keys, targets).join(spans, keys) if keys else targets_long(filled, keys, targets).crossJoin(spans)
    return long.where(F.col("_days") > min_days).select(
        *keys,
        "target",
        "date",
        "value",
        F.when(F.col("date") > F.date_sub("_last", holdout), "test").otherwise("train").alias("split"),
    )


def seasonal_naive(history: DataFrame, keys=(), horizon: int = HORIZON, season: int = SEASON) -> DataFrame:
    """Repeat the last ``season`` values of each (keys, target) history.

    Step i forecasts item (i - 1) mod m of the last m = min(season, n)
    values in date order, clipped at 0, dated last date + i."""
    keys = list(keys) + ["target"]
    w = Window.partitionBy(*keys).orderBy(F.desc("date"))
    tail = history.select(*keys, "date", "value", F.row_number().over(w).alias("_r")).where(F.col("_r") <= season)
    groups = tail.groupBy(*keys).agg(F.max("date").alias("_last"), F.count(F.lit(1)).alias("_m"))
    steps = groups.select(*keys, "_last", "_m", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("_r", F.col("_m") - F.pmod(F.col("step") - 1, F.col("_m")))
    out = steps.join(tail.select(*keys, "_r", "value"), keys + ["_r"])
    return out.select(
        *keys,
        F.lit(MODEL_BASELINE).alias("model"),
        F.col("step").cast("int").alias("step"),
        F.date_add("_last", F.col("step")).alias("date"),
        F.greatest(F.col("value"), F.lit(0.0)).alias("forecast"),
    )


def forecast_metrics(actual: DataFrame, forecasts: DataFrame, keys=()) -> DataFrame:
    """MAE, RMSE and WAPE per (keys, target, model) over matching dates.

    ``actual`` has (keys, target, date, value); ``forecasts`` has (keys,
    target, model, date, forecast).  WAPE is 0 when every actual is 0 and
    there is no error, infinity when there is."""
    keys = list(keys) + ["target"]
    j = forecasts.join(actual.select(*keys, "date", "value"), keys + ["date"])
    err = F.col("value") - F.col("forecast")
    agg = j.groupBy(*keys, "model").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(F.abs(err)).alias("_se"),
        F.sum(F.abs(F.col("value"))).alias("_sa"),
    )
    wape = (
        F.when(F.col("_sa") != 0, 100.0 * F.col("_se") / F.col("_sa"))
        .when(F.col("_se") == 0, 0.0)
        .otherwise(F.lit(float("inf")))
    )
    return agg.select(
        *keys, "model", F.round("mae", 2).alias("mae"), F.round("rmse", 2).alias("rmse"), F.round(wape, 2).alias("wape")
    )


def select_best_model(metrics: DataFrame, keys=()) -> DataFrame:
    """Per (keys, target): lowest rounded RMSE, then MAE, then the baseline."""
    keys = list(keys) + ["target"]
    order = F.when(F.col("model") == MODEL_BASELINE, 0).otherwise(1)
    w = Window.partitionBy(*keys).orderBy(F.round("rmse", 2), F.round("mae", 2), order, "model")
    return (
        metrics.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*keys, F.col("model").alias("selected_model"), "rmse", "mae")
    )
