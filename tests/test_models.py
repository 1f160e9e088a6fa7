"""Click models rank late-season events better than chance; segments cover every fan."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paddock.functions.timestamps import leading_date
from paddock.plans import inputs, models


def _auc(scored):
    labelled = scored.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)


def test_merch_click_model(spark, medium_dir):
    events = inputs.enriched_events(spark, medium_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-model-"), "merch")
    scored = models.train_and_score(models._features(events, True), "MerchandisingClicked", path, keep_label=True)
    late = events.where(leading_date("Timestamp") >= F.lit(models.SCORING_START).cast("date")).count()
    assert scored.count() == late
    assert _auc(scored) >= 0.60
    assert models.load_click_model(path) is not None


def test_prediction_click_model(spark, medium_dir):
    events = inputs.cleaned_events(spark, medium_dir)
    scored = models.train_and_score(models._features(events, False), "PredictionClicked", keep_label=True)
    assert _auc(scored) >= 0.63


def test_segments_cover_every_fan(spark, small_dir):
    segments = models.fan_segments_kmeans(spark, small_dir)
    fans = inputs.cleaned_events(spark, small_dir).where(F.col("FanID").isNotNull()).select("FanID").distinct().count()
    assert segments.count() == fans
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(4))
