"""Learned models over events with Spark ML: click prediction and fan segmentation.

Training and scoring are Spark ML pipelines, so fitting runs as distributed jobs and
the fitted pipeline can be saved and loaded for later scoring.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import country_key, strip_ws
from paddock.functions.timestamps import leading_date
from paddock.plans.audience import SECONDS, watch_band
from paddock.plans.inputs import cleaned_events, enriched_events
from paddock.session import scratch_path

# Events dated before this day train the models; events from it onwards are scored.
SCORING_START = "2026-09-01"
CATEGORICAL = ["device", "country", "continent", "race", "band"]


def _seconds_features(seconds: Column) -> list[Column]:
    clamped = F.greatest(F.coalesce(seconds, F.lit(0)), F.lit(0)).cast("double")
    return [
        F.log1p(clamped).alias("log_seconds"),
        seconds.isNull().cast("double").alias("seconds_missing"),
    ]


def _category(c: Column) -> Column:
    """Category label for encoding: null and '' get names of their own."""
    return F.when(c.isNull(), F.lit("<null>")).when(c == "", F.lit("<empty>")).otherwise(c)


def _features(events: DataFrame, with_location: bool) -> DataFrame:
    continent = F.col("LocationData.Continent") if with_location else F.lit(None).cast("string")
    return events.select(
        "*",
        _category(strip_ws(F.col("DeviceType"))).alias("device"),
        _category(country_key(F.col("ViewerLocationCountry"))).alias("country"),
        _category(continent).alias("continent"),
        _category(F.col("RaceID")).alias("race"),
        _category(watch_band(F.col(SECONDS))).alias("band"),
        *_seconds_features(F.col(SECONDS)),
        leading_date("Timestamp").alias("_date"),
    )


def click_model(label: str) -> Pipeline:
    """One-hot encoded device, country, continent, race and watch band plus log seconds,
    fed to a regularized logistic regression."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["log_seconds", "seconds_missing"], outputCol="features"
    )
    classifier = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, classifier])


def train_and_score(
    features: DataFrame, label: str, model_path: str | None = None, keep_label: bool = False
) -> DataFrame:
    """Fit on rows dated before SCORING_START with a label; score rows dated on or after.

    Returns (FanID, RaceID, Timestamp, score) for the scored rows. When ``model_path``
    is given, the fitted pipeline is saved there.
    """
    start = F.lit(SCORING_START).cast("date")
    train = features.where((F.col("_date") < start) & F.col(label).isNotNull()).withColumn(
        "label", F.col(label).cast("double")
    )
    model = click_model(label).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(features.where(F.col("_date") >= start))
    extra = [F.col(label).alias("label")] if keep_label else []
    return scored.select(
        "FanID", "RaceID", "Timestamp", vector_to_array(F.col("probability"))[1].alias("score"), *extra
    )


def predict_merch_click(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Merchandise-click probability of late-season enriched events."""
    model_path = model_path or os.path.join(scratch_path(spark, "models"), "merch_click")
    features = _features(enriched_events(spark, source_dir), with_location=True)
    return train_and_score(features, "MerchandisingClicked", model_path)


def predict_prediction_click(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Prediction-widget probability of late-season cleaned events (no click flags used)."""
    features = _features(cleaned_events(spark, source_dir), with_location=False)
    return train_and_score(features, "PredictionClicked", model_path)


def load_click_model(path: str) -> PipelineModel:
    """Load a pipeline saved by ``train_and_score`` for later scoring."""
    return PipelineModel.load(path)


# Device families used as segmentation features (stripped, case-sensitive values).
SEGMENT_DEVICES = ["Mobile", "SmartTV", "Desktop", "Tablet"]


def fan_profiles(events: DataFrame) -> DataFrame:
    """Per fan: events, seconds watched, device shares and click rates."""
    device = strip_ws(F.col("DeviceType"))
    aggs = [
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(SECONDS), F.lit(0)).cast("bigint").alias("seconds_watched"),
        F.avg(F.col("PredictionClicked").cast("double")).alias("prediction_rate"),
        F.avg(F.col("MerchandisingClicked").cast("double")).alias("merch_rate"),
    ] + [
        F.avg(F.coalesce(device == d, F.lit(False)).cast("double")).alias(f"share_{d.lower()}")
        for d in SEGMENT_DEVICES
    ]
    return events.where(F.col("FanID").isNotNull()).groupBy("FanID").agg(*aggs)


def fan_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster fans into ``k`` engagement segments from watch time, activity, device mix
    and click behaviour (standardized features, k-means)."""
    profiles = fan_profiles(cleaned_events(spark, source_dir))
    numeric = ["log_events", "log_seconds", "prediction_rate", "merch_rate"] + [
        f"share_{d.lower()}" for d in SEGMENT_DEVICES
    ]
    prepared = profiles.select(
        "*",
        F.log1p(F.col("events").cast("double")).alias("log_events"),
        F.log1p(F.greatest(F.col("seconds_watched"), F.lit(0)).cast("double")).alias("log_seconds"),
    ).fillna(0.0, subset=["prediction_rate", "merch_rate"])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=numeric, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "FanID",
        F.col("segment").cast("int"),
        "events",
        "seconds_watched",
        "prediction_rate",
        "merch_rate",
        *[f"share_{d.lower()}" for d in SEGMENT_DEVICES],
    )
