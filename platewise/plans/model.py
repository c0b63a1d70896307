"""Delivery-time model: predict delivery minutes from restaurant, courier, hour and weekday.

A regularised linear model over hashed restaurant, courier, hour-of-day and weekday
features (so the model's size doesn't grow with the number of couriers), fitted with Spark MLlib, so the fit is distributed like any other aggregation.
Each delivery is assigned to the training or the held-out part by a hash of its key, which
is stable across runs and independent of partitioning; every delivery gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import minutes_between

CATEGORICAL = ["restaurant_key", "courier_key", "hour", "weekday"]
FEATURES = 1 << 16


def delivery_examples(deliveries_dim: DataFrame, orders_dim: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """delivery_key, restaurant_key, courier_key, hour, weekday, minutes, split ('train' or 'test')."""
    d = deliveries_dim.join(orders_dim.select("order_key", "restaurant_key"), "order_key", "inner")
    bucket = F.pmod(F.xxhash64("delivery_key"), F.lit(100))
    return d.select(
        "delivery_key",
        "restaurant_key",
        "courier_key",
        F.hour("order_ts").cast("string").alias("hour"),
        F.dayofweek("order_ts").cast("string").alias("weekday"),
        minutes_between("order_ts", "delivery_ts").alias("minutes"),
        F.when(bucket < holdout_percent, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def fit_and_predict(examples: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit on the training part; return every example with ``predicted`` minutes."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=FEATURES)
    regression = LinearRegression(labelCol="minutes", predictionCol="predicted", regParam=reg_param)
    pipeline = Pipeline(stages=[hasher, regression])
    # Fitting reads the training rows many times; keep them instead of re-deriving them.
    train = examples.where(F.col("split") == "train").persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(examples)
    return scored.select(*examples.columns, F.col("predicted").cast("double").alias("predicted"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Per split: deliveries, mean absolute error of the model and of the training mean."""
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("minutes")).first()[0]
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(F.abs(F.col("minutes") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("minutes") - F.lit(train_mean))).alias("baseline_mae"),
    )
