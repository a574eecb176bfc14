"""Learned models: weekly usage forecasts per vehicle and the move risk of booked spots.

Both train with Spark ML on DataFrames built by joins and windows, so
training data never passes through the Spark driver. Features are small
fixed-width vectors; the fitted models are a handful of coefficients.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Weekly usage forecast
# ---------------------------------------------------------------------------

#: Features of one (vehicle, forecast origin): means over the rows before the origin.
FORECAST_FEATURES = ("mean_last4", "mean_last8", "mean_monday4", "mean_monday8", "last_monday")
HORIZONS = 4


def forecast_features(weekly: DataFrame, first_origin: dt.date, last_origin: dt.date
                      ) -> DataFrame:
    """Per vehicle and forecast origin: recent-level features from rows dated before it.

    Origins are the Mondays from ``first_origin`` to ``last_origin``. Each
    weekly row is copied to the origins after it by date arithmetic (no join),
    so a vehicle's rows meet each origin once; per vehicle that is bounded by
    the number of weeks in the span.
    """
    after = F.greatest(F.next_day("week_start_date", "Mon"), F.lit(first_origin))
    origins = F.when(after <= F.lit(last_origin),
                     F.sequence(after, F.lit(last_origin), F.expr("INTERVAL 7 DAYS")))
    before = weekly.select("vehicle_id", "week_start_date", "spots",
                           F.explode(origins).alias("origin"))
    recent = Window.partitionBy("vehicle_id", "origin").orderBy(F.col("week_start_date").desc())
    is_monday = F.dayofweek("week_start_date") == 2
    ranked = before.select(
        "vehicle_id", "origin", "spots",
        F.row_number().over(recent).alias("rank_all"),
        F.when(is_monday, F.row_number().over(
            Window.partitionBy("vehicle_id", "origin", is_monday)
            .orderBy(F.col("week_start_date").desc()))).alias("rank_monday"))
    spots = F.col("spots").cast("double")
    return ranked.groupBy("vehicle_id", "origin").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.avg(F.when(F.col("rank_all") <= 4, spots)).alias("mean_last4"),
        F.avg(F.when(F.col("rank_all") <= 8, spots)).alias("mean_last8"),
        F.avg(F.when(F.col("rank_monday") <= 4, spots)).alias("mean_monday4"),
        F.avg(F.when(F.col("rank_monday") <= 8, spots)).alias("mean_monday8"),
        F.max(F.when(F.col("rank_monday") == 1, spots)).alias("last_monday"))


def forecast_examples(weekly: DataFrame, features: DataFrame) -> DataFrame:
    """Feature rows expanded to the four horizons, with the actual spots (0 when absent)."""
    horizons = features.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZONS)))
                               .alias("horizon"))
    horizons = horizons.withColumn("week_start_date",
                                   F.date_add("origin", (F.col("horizon") - 1) * 7))
    actual = weekly.select("vehicle_id", "week_start_date",
                           F.col("spots").cast("double").alias("actual"))
    filled = [F.coalesce(F.col(c), F.col("mean_last4"), F.lit(0.0)).alias(c)
              for c in FORECAST_FEATURES]
    return (horizons.join(actual, ["vehicle_id", "week_start_date"], "left")
            .select("vehicle_id", "origin", "horizon", "week_start_date", "history_rows",
                    *filled, F.coalesce("actual", F.lit(0.0)).alias("actual")))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[*FORECAST_FEATURES, "horizon_d"], outputCol="features")


def fit_forecaster(examples: DataFrame) -> PipelineModel:
    """A linear regression of actual spots on the recent-level features and horizon."""
    rows = examples.withColumn("horizon_d", F.col("horizon").cast("double"))
    lr = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.1,
                          elasticNetParam=0.0)
    return Pipeline(stages=[_assembler(), lr]).fit(rows)


def predict(model: PipelineModel | str, examples: DataFrame) -> DataFrame:
    """Predicted spots (at least 0) from a fitted model or a single feature column."""
    if isinstance(model, str):
        return examples.withColumn("predicted", F.greatest(F.col(model), F.lit(0.0)))
    rows = examples.withColumn("horizon_d", F.col("horizon").cast("double"))
    return (model.transform(rows)
            .withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0)))
            .drop("features", "prediction", "horizon_d"))


def mean_absolute_error(predicted: DataFrame) -> DataFrame:
    """One-row DataFrame with the mean absolute error of ``predicted`` against ``actual``."""
    return predicted.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"))


# ---------------------------------------------------------------------------
# Move risk of booked spots
# ---------------------------------------------------------------------------

CATEGORICAL = ("package_type", "company_type", "scheduler_type", "order_status", "flex",
               "non_spot_code", "run_weekday", "week_offset", "length_band")


def risk_features(facts: DataFrame) -> DataFrame:
    """Booking attributes of each spot as categorical text columns (NULL gets its own value)."""
    def text(col):
        value = col.cast("string")
        named = F.when(value == "", F.lit("blank")).otherwise(value)
        return F.coalesce(named, F.lit("missing"))

    offset = F.datediff("run_date", "week_start_date")
    return facts.select(
        "order_spot_id", "run_date",
        text(F.col("package_type_id")).alias("package_type"),
        text(F.col("company_type_id")).alias("company_type"),
        text(F.col("scheduler_type_id")).alias("scheduler_type"),
        text(F.col("order_status_id")).alias("order_status"),
        text(F.col("is_flex")).alias("flex"),
        text(F.col("non_spot")).alias("non_spot_code"),
        text(F.dayofweek("run_date")).alias("run_weekday"),
        text(F.when(offset.between(0, 6), offset).otherwise(F.lit(7))).alias("week_offset"),
        text(F.col("spot_length")).alias("length_band"))


def fit_risk_model(training: DataFrame) -> PipelineModel:
    """One-hot booking attributes into a logistic regression of the moved label."""
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_vector" for c in CATEGORICAL]
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed,
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
              VectorAssembler(inputCols=encoded, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                                 maxIter=50)]
    return Pipeline(stages=stages).fit(training)


def score_risk(model: PipelineModel, spots: DataFrame) -> DataFrame:
    """Spots with ``move_probability``, the model's probability of the moved class."""
    scored = model.transform(spots)
    return scored.withColumn("move_probability",
                             vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[f"{c}_index" for c in CATEGORICAL], *[f"{c}_vector" for c in CATEGORICAL])


def risk_metrics(scored: DataFrame, base_rate: float) -> DataFrame:
    """Holdout area under the ROC curve, log loss and the log loss of the base rate."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="move_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    eps = 1e-15
    p = F.least(F.greatest(F.col("move_probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    rate = max(min(base_rate, 1 - eps), eps)
    base = -(y * F.lit(math.log(rate)) + (1 - y) * F.lit(math.log(1 - rate)))
    return scored.agg(F.lit(auc).alias("auc"), F.avg(loss).alias("log_loss"),
                      F.avg(base).alias("base_rate_log_loss"))
