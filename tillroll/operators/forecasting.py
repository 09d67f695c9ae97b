"""Gradient-boosted demand forecasts, recursive over a 30-day horizon.

The training frame has one row per (keys, date): 7 calendar features, lags
1/7/14/28 and trailing 7/28-day means of the eight daily series (55
features) and the seven metrics as labels.  One model per metric is fitted
on the rows of every key together (pooled).  A frame of some 100,000 rows
fits in a task, so the metrics are fitted side by side, one task each;
larger frames stay spread out and go to MLlib.

Forecasting is recursive: each key's state row holds the last 28 values of
every series.  A task takes its keys through all steps at once: it builds
the next date's feature rows exactly as the training frame defines them,
scores them, clips at 0, appends the predictions and recomputes the average
order value.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import timeseries as ts
from tillroll.operators.boosted_trees import Trees, fit_trees, from_mllib
from tillroll.session import cut_lineage

# Boosting hyperparameters: squared loss, learning rate 0.05, depth 4, 400
# trees, at least 10 rows per leaf, seed 0.
GBT_PARAMS = {
    "stepSize": 0.05,
    "maxDepth": 4,
    "maxIter": 400,
    "minInstancesPerNode": 10,
    "maxBins": 255,
    "seed": 0,
}
HISTORY = max(ts.LAGS + ts.ROLLING_WINDOWS)
#: Training rows that one task can take; they need about 1 KB each.
TASK_ROWS = 200_000


def lag_name(series: str, lag: int) -> str:
    return f"{series}_lag_{lag}"


def rolling_name(series: str, window: int) -> str:
    return f"{series}_rolling_mean_{window}"


FEATURES = (
    list(ts.CALENDAR_FEATURES)
    + [lag_name(s, n) for s in ts.SERIES for n in ts.LAGS]
    + [rolling_name(s, w) for s in ts.SERIES for w in ts.ROLLING_WINDOWS]
)


def training_frame(series: DataFrame, keys=()) -> DataFrame:
    """55 features and 7 labels per (keys, date); rows whose history is not
    yet complete (the first 28 dates of a series) are dropped."""
    keys = list(keys)
    w = ts._series_window(keys)
    cols = {k: v for k, v in ts.calendar_columns(F.col("date")).items()}
    for s in ts.SERIES:
        for n in ts.LAGS:
            cols[lag_name(s, n)] = F.lag(s, n).over(w)
    for s in ts.SERIES:
        for n in ts.ROLLING_WINDOWS:
            cols[rolling_name(s, n)] = ts.trailing(s, w, n, F.avg)
    frame = series.select(*keys, "date", *ts.METRICS, *[v.alias(k) for k, v in cols.items()])
    return frame.dropna(subset=FEATURES)


def gbt_fit(frame: DataFrame, metrics=ts.METRICS, params: dict | None = None, task_rows: int = TASK_ROWS) -> dict[str, Trees]:
    """One boosted-tree model per metric, fitted concurrently."""
    params = {**GBT_PARAMS, **(params or {})}
    frame = cut_lineage(frame, "training-frame")
    rows = frame.count()
    return _fit_in_tasks(frame, metrics, params) if rows <= task_rows else _fit_spread_out(frame, metrics, params, rows)


def _fit_in_tasks(frame: DataFrame, metrics, params: dict) -> dict[str, Trees]:
    labels = [F.struct(F.lit(k).alias("metric"), F.col(m).cast("double").alias("label")) for k, m in enumerate(metrics)]
    order = [c for c in frame.columns if c not in {*FEATURES, *ts.METRICS}]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        metric, label = (np.concatenate([b.column(k).to_numpy() for b in parts] or [np.empty(0)]) for k in (0, 1))
        x = np.concatenate([b.column(2).flatten().to_numpy() for b in parts] or [np.empty(0)]).reshape(-1, len(FEATURES))
        for k in np.unique(metric).tolist():
            own = metric == k
            model = fit_trees(x[own], label[own], params["maxIter"], params["maxDepth"], params["stepSize"], params["minInstancesPerNode"], params["maxBins"])
            columns = [[v] for v in (k, model.start, model.feature.ravel(), model.bound.ravel(), model.value.ravel(), model.importance, model.rows)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    numbers = pa.list_(pa.float64())
    names, types = ["metric", "start", "feature", "bound", "value", "importance", "rows"], [pa.int32(), pa.float64(), pa.list_(pa.int64()), numbers, numbers, numbers, pa.int64()]
    long = frame.select(*order, F.array(*FEATURES).alias("features"), F.inline(F.array(*labels)))
    # In a fixed order, sums of labels have the same last digits in every run.
    long = long.repartitionById(len(metrics), "metric").sortWithinPartitions("metric", *order).select("metric", "label", "features")
    schema = "metric int, start double, feature array<long>, bound array<double>, value array<double>, importance array<double>, rows long"
    fitted = {}
    for r in long.mapInArrow(fit, schema).collect():
        feature, bound, value = (np.array(v).reshape(params["maxIter"], -1) for v in (r.feature, r.bound, r.value))
        fitted[metrics[r.metric]] = Trees(r.start, feature, bound, value, np.array(r.importance), r.rows)
    return {m: fitted[m] for m in metrics if m in fitted}


def _fit_spread_out(frame: DataFrame, metrics, params: dict, rows: int) -> dict[str, Trees]:
    parts = -(-rows // TASK_ROWS)
    data = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frame).repartition(parts), "training-vectors")

    def fit(metric: str) -> Trees:
        model = GBTRegressor(featuresCol="features", labelCol=metric, lossType="squared", **params).fit(data)
        return from_mllib(model, params["maxDepth"], rows)

    with ThreadPoolExecutor(max_workers=len(metrics)) as pool:
        return dict(zip(metrics, pool.map(fit, metrics), strict=True))


def model_summary(models: dict[str, Trees], spark: SparkSession) -> DataFrame:
    """One row per fitted model: trees, nodes, features and training rows."""
    data = [(m, len(t.feature), int(len(t.feature) + 2 * (t.feature >= 0).sum()), len(t.importance), t.rows) for m, t in models.items()]
    return spark.createDataFrame(data, "metric string, trees int, nodes int, features int, training_rows bigint")


def feature_importances(models: dict[str, Trees], spark: SparkSession) -> DataFrame:
    """Each feature's share of what the splits of a model's trees gain."""
    rows = []
    for metric, model in models.items():
        shares = dict(zip(FEATURES, model.importance.tolist(), strict=True))
        ranked = sorted(FEATURES, key=lambda f: (-shares[f], f))
        rows += [(metric, f, shares[f], rank) for rank, f in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "series string, feature string, importance double, rank int")


def _initial_state(series: DataFrame, keys) -> DataFrame:
    """Per key: the last 28 values of each series (oldest first) and the
    last date.  Each key's group holds 28 rows."""
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max("date").alias("_last"))
    recent = (series.join(last, keys) if keys else series.crossJoin(last)).where(
        F.col("date") > F.date_sub("_last", HISTORY)
    )
    agg = recent.groupBy(*keys, "_last").agg(
        F.array_sort(F.collect_list(F.struct("date", *ts.SERIES))).alias("_hist"), F.count(F.lit(1)).alias("_n")
    )
    return agg.where(F.col("_n") == HISTORY).select(
        *keys,
        F.col("_last").alias("last_date"),
        *[F.col("_hist").getField(s).alias(f"h_{s}") for s in ts.SERIES],
    )


def forecast_steps(history: np.ndarray, calendar: np.ndarray, models: dict[str, Trees]) -> np.ndarray:
    """Predictions of the metrics: (key, step, metric).

    history: (key, series, last 28 values); calendar: (key, step, calendar feature).
    Each step's features stand in the order of FEATURES.
    """
    out = np.empty((*calendar.shape[:2], len(ts.METRICS)))
    revenue, orders = ts.METRICS.index("daily_revenue"), ts.METRICS.index("daily_order_volume")
    for step in range(calendar.shape[1]):
        lags = history[:, :, [-n for n in ts.LAGS]]
        means = np.stack([history[:, :, -w:].mean(axis=2) for w in ts.ROLLING_WINDOWS], axis=2)
        x = np.concatenate([calendar[:, step], lags.reshape(len(history), -1), means.reshape(len(history), -1)], axis=1)
        found = np.stack([np.maximum(models[m].predict(x), 0.0) for m in ts.METRICS], axis=1)
        out[:, step] = found
        average = np.divide(found[:, revenue], found[:, orders], out=np.zeros(len(found)), where=found[:, orders] != 0)
        history = np.concatenate([history[:, :, 1:], np.column_stack([found, average])[:, :, None]], axis=2)
    return out


def forecast_state(series: DataFrame, keys=(), horizon: int = ts.HORIZON) -> DataFrame:
    """Per key: the last date, the last values of all series, and the calendar features of the next ``horizon`` dates."""
    dates = F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))
    calendar = F.flatten(F.transform(dates, lambda d: F.array(*ts.calendar_columns(d).values())))
    history = F.concat(*[F.col(f"h_{s}").cast("array<double>") for s in ts.SERIES])
    return _initial_state(series, keys).select(*keys, "last_date", calendar.alias("calendar"), history.alias("history"))


def recursive_forecast(series: DataFrame, models: dict[str, Trees], keys=(), horizon: int = ts.HORIZON) -> DataFrame:
    """(keys, date, series, forecast) for the ``horizon`` dates after each
    key's last date; predictions are clipped at 0 and fed back unrounded."""
    keys = list(keys)
    state = forecast_state(series, keys, horizon)
    shared = series.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                n = len(part)
                known, future = (part.column(k).flatten().to_numpy() for k in ("history", "calendar"))
                found = forecast_steps(known.reshape(n, len(ts.SERIES), HISTORY), future.reshape(n, horizon, -1), shared.value)
                forecasts = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), horizon * len(ts.METRICS)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in [*keys, "last_date"]), forecasts], names=[*keys, "last_date", "forecasts"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in state.select(*keys, "last_date").schema), "forecasts array<double>"])
    steps = state.mapInArrow(run, schema).select(*keys, "last_date", F.posexplode("forecasts").alias("place", "forecast"))
    names = F.array(*map(F.lit, ts.METRICS))
    step = F.floor(F.col("place") / len(ts.METRICS)).cast("int")
    return steps.select(*keys, F.date_add("last_date", step + 1).alias("date"), names[F.col("place") % len(ts.METRICS)].alias("series"), "forecast")
