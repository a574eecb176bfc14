"""Model jobs: weekly usage forecasts per vehicle and the move risk of booked spots.

Both jobs train only on the earlier part of the data, store the fitted model
and its holdout metrics under the output root, and return their predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.operators import models as M
from spotflow.operators import moves as mv
from spotflow.operators import rollups as R
from spotflow.operators import usage as U
from spotflow.plans.reports import standard_usage
from spotflow.session import checkpoint_root, source_key, table_path
from spotflow.sources.sinks import write_snapshot
from spotflow.sources.tables import load_tables

#: First forecast week; history is every weekly row before it.
FORECAST_START = dt.date(2026, 9, 28)
#: Vehicles need this many history rows to be forecast.
MIN_HISTORY_ROWS = 8
#: First origin used for training examples (eight weeks into the year).
FIRST_TRAINING_ORIGIN = dt.date(2026, 3, 2)
#: Spots with run dates before this day train the move risk model; later ones are scored.
RISK_SPLIT = dt.date(2026, 9, 1)


def forecast_vehicle_usage(spark: SparkSession, location: str,
                           start: dt.date = FORECAST_START) -> DataFrame:
    """Forecast each vehicle's weekly spots for the four weeks from ``start``.

    Candidates are the mean of the last four rows, recent Monday-week means
    and a linear regression on those features. Each is scored on a holdout
    inside the history (the four weeks before ``start``, predicted from the
    rows before them); the best one is refitted on all history and used.
    """
    checkpoint_root(spark)
    weekly = R.usage_by_vehicle(standard_usage(load_tables(spark, location))).select(
        "vehicle_id", "week_start_date", "spots")
    history = weekly.where(F.col("week_start_date") < F.lit(start)).checkpoint()
    holdout = start - dt.timedelta(days=7 * M.HORIZONS)
    examples = M.forecast_examples(history, M.forecast_features(
        history, FIRST_TRAINING_ORIGIN, holdout)).checkpoint()
    training = examples.where(F.col("origin") <= F.lit(holdout - dt.timedelta(days=28)))
    validation = examples.where(F.col("origin") == F.lit(holdout))

    candidates: dict = {name: name for name in ("mean_last4", "mean_monday4", "mean_monday8")}
    candidates["linear_regression"] = M.fit_forecaster(training)
    errors = {name: M.mean_absolute_error(M.predict(model, validation)).first()["mae"]
              for name, model in candidates.items()}
    chosen = min(errors, key=lambda n: (errors[n] is None, errors[n]))
    model = candidates[chosen]
    root = table_path(spark, "forecast_vehicle_usage", source_key(location))
    if chosen == "linear_regression":
        model = M.fit_forecaster(examples)
        model.write().overwrite().save(f"{root}/model")
    else:  # a mean has no weights: its name is the model, in place of any earlier one
        write_snapshot(spark.createDataFrame([(chosen,)], "mean string"), f"{root}/model")
    metrics = spark.createDataFrame(
        [(name, float(err) if err is not None else None, name == chosen)
         for name, err in errors.items()],
        "candidate string, holdout_mae double, chosen boolean")
    write_snapshot(metrics, f"{root}/holdout")

    counts = history.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rows"))
    eligible = counts.where(F.col("rows") >= MIN_HISTORY_ROWS).select("vehicle_id")
    features = M.forecast_features(history, start, start).join(eligible, "vehicle_id",
                                                                "left_semi")
    future = M.forecast_examples(history, features)
    return M.predict(model, future).select(
        "vehicle_id", "week_start_date", F.col("predicted").cast("double").alias("predicted_spots"))


def move_risk_model(spark: SparkSession, location: str, split: dt.date = RISK_SPLIT) -> DataFrame:
    """Probability that each later booked spot will be moved, from booking attributes only.

    Trains a logistic regression on spots running before ``split`` (label: the
    spot is the source of at least one move) and scores every spot from
    ``split`` on. Stores the model and its holdout metrics (area under the ROC
    curve, log loss, and the log loss of predicting the training rate).
    """
    checkpoint_root(spark)
    tables = load_tables(spark, location)
    facts = U.order_spot_facts(tables).join(
        tables.ad_package.select(F.col("id").alias("package_id"), "package_type_id"),
        "package_id", "left")
    moved = (mv.distinct_moves(tables.package_vehicle_move)
             .select(F.col("source_order_spot_id").alias("order_spot_id")).distinct()
             .withColumn("label", F.lit(1.0)))
    spots = (M.risk_features(facts).join(moved, "order_spot_id", "left")
             .withColumn("label", F.coalesce("label", F.lit(0.0)))).checkpoint()
    training = spots.where(F.col("run_date") < F.lit(split))
    scoring = spots.where(F.col("run_date") >= F.lit(split))
    model = M.fit_risk_model(training)
    root = table_path(spark, "move_risk_model", source_key(location))
    model.write().overwrite().save(f"{root}/model")
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    scored = M.score_risk(model, scoring)
    write_snapshot(M.risk_metrics(scored, base_rate), f"{root}/holdout")
    return scored.select("order_spot_id", "move_probability")
