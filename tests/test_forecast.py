"""Boosted trees, and the demand forecast with few trees: what is held out stays unseen, and results are complete."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tillroll.operators import forecasting
from tillroll.operators.boosted_trees import fit_trees, from_mllib
from tillroll.operators import timeseries as ts
from tillroll.plans import forecast
from tillroll.plans.inputs import clean_lines

FEW_TREES = {"maxIter": 2}


def test_forecast_covers_the_horizon_and_ignores_held_out_days(spark, data_root):
    clean = clean_lines(spark, data_root).cache()
    run = forecast.demand_forecast(clean, gbt_params=FEW_TREES, both=False)
    assert {(r.target, r["count"]) for r in run.forecast.groupBy("target").count().collect()} == {(t, ts.HORIZON) for t in ts.TARGETS}
    last = clean.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    # Other prices on the held-out days change the errors, but no prediction.
    changed = clean.withColumn("revenue", F.when(F.to_date("invoice_ts") > F.date_sub(F.lit(last), ts.HOLDOUT_DAYS), F.col("revenue") * 2).otherwise(F.col("revenue")))
    plain, other = (forecast.holdout_run(c, gbt_params=FEW_TREES) for c in (clean, changed))
    assert sorted(plain.forecasts.collect()) == sorted(other.forecasts.collect())
    assert sorted(plain.metrics.collect()) != sorted(other.metrics.collect())


def test_importances_add_up(spark, data_root):
    frame = forecast.training_frame_job(spark, data_root).cache()
    first, again = (forecasting.feature_importances(forecasting.gbt_fit(frame.repartition(n), params=FEW_TREES), spark).collect() for n in (2, 5))
    assert len(first) == len(ts.METRICS) * len(forecasting.FEATURES) and first == again
    for metric in ts.METRICS:
        shares = [r.importance for r in first if r.series == metric]
        assert min(shares) >= 0 and abs(sum(shares) - 1) < 1e-9 and shares == sorted(shares, reverse=True)


def test_one_tree_takes_the_best_splits():
    x = np.column_stack([np.arange(8.0), np.array([0, 1] * 4), np.ones(8)])
    y = np.array([0, 4, 0, 4, 10, 14, 10, 14.0])
    tree = fit_trees(x, y, trees=1, depth=2, rate=1.0, least=2, bins=255)
    assert tree.feature[0, :3].tolist() == [0, 1, 1] and tree.bound[0, 0] == 3.5
    assert tree.predict(x).tolist() == y.tolist()
    assert tree.importance.tolist() == [200 / 232, 32 / 232, 0]
    assert fit_trees(x, y, trees=3, depth=2, rate=0.5, least=5, bins=255).predict(x).tolist() == [7.0] * 8
    assert fit_trees(x, np.full(8, 3.0), trees=3, depth=2, rate=0.5, least=1, bins=2).importance.sum() == 0


def test_trees_of_mllib_predict_the_same(spark, data_root):
    frame = forecast.training_frame_job(spark, data_root).cache()
    data = VectorAssembler(inputCols=forecasting.FEATURES, outputCol="features").transform(frame)
    model = GBTRegressor(featuresCol="features", labelCol="daily_revenue", maxIter=4, maxDepth=4, stepSize=0.3).fit(data)
    rows = model.transform(data).select("prediction", *forecasting.FEATURES).collect()
    x = np.array([r[1:] for r in rows], float)
    assert from_mllib(model, 4, len(rows)).predict(x) == pytest.approx([r.prediction for r in rows])
    spread_out = forecasting.gbt_fit(frame, metrics=["daily_revenue"], params=FEW_TREES, task_rows=0)["daily_revenue"]
    assert spread_out.rows == len(rows) and spread_out.importance.sum() == pytest.approx(1)


class OneFeature:
    """Predicts the value of a feature, to show what a model is given."""

    def __init__(self, place):
        self.place = place

    def predict(self, x):
        return x[:, self.place]


def test_features_of_the_next_day_are_those_of_training(spark, data_root):
    frame = forecast.training_frame_job(spark, data_root)
    series = forecast.daily_series(clean_lines(spark, data_root)).cache()
    last = series.agg(F.max("date")).first()[0]
    want = frame.where(F.col("date") == last).first()
    state = forecasting.forecast_state(series.where(F.col("date") < last), horizon=1).first()
    history = np.array(state.history).reshape(1, len(ts.SERIES), forecasting.HISTORY)
    for at in range(0, len(forecasting.FEATURES), len(ts.METRICS)):
        places = [min(at + k, len(forecasting.FEATURES) - 1) for k in range(len(ts.METRICS))]
        models = {m: OneFeature(p) for m, p in zip(ts.METRICS, places, strict=True)}
        found = forecasting.forecast_steps(history, np.array(state.calendar).reshape(1, 1, -1), models)
        assert found[0, 0].tolist() == pytest.approx([want[forecasting.FEATURES[p]] for p in places], rel=1e-12)


def test_side_tables_of_a_country_forecast(spark, data_root):
    clean = clean_lines(spark, data_root).cache()
    run = forecast.demand_forecast(clean, ["country"], FEW_TREES, both=False)
    tables = forecast.write_side_tables(run)
    kept, skipped = ({r.country for r in t.select("country").distinct().collect()} for t in (tables["metrics"], tables["skipped"]))
    assert kept | skipped == {r.country for r in clean.select("country").distinct().collect()} and not kept & skipped
    assert tables["metrics"].count() == 2 * 2 * len(kept)  # targets and models
    assert tables["preview"].count() == 7 * 2 * len(kept)
    total = run.forecast.groupBy().agg(F.sum("forecast")).first()[0]
    assert tables["summary"].agg(F.sum("total_forecast")).first()[0] == pytest.approx(total)
    held_out = tables["comparison"].where("period = 'holdout'")
    assert held_out.count() == ts.HOLDOUT_DAYS * 2 * len(kept)
    assert held_out.where("actual is null or seasonal_naive is null or gradient_boosting is null").count() == 0
