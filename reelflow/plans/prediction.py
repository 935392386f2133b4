"""The rating model: learn from past ratings, predict later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import evaluation as ev
from reelflow.operators import prediction
from reelflow.plans.models import interactions
from reelflow.session import job_dir
from reelflow.sources import sinks


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rating model on the first 60% of the interaction table by time, choose its
    strength on the next 20% and predict every rating of the rest.

    ``baseline`` is the mean of the ratings learnt from. The model, the predictions and
    their error beside the baseline's are written; the predictions come from the saved model.
    """
    m = interactions(spark, data_dir)
    labelled = ev.label_by_quantile(m, ev.quantile_cuts(m)).select(
        "split", "kafka_partition", "seq", "user_id", "movie_id", "rating", "vote_average")
    part = lambda name: labelled.where(F.col("split") == name).drop("split")
    out = job_dir(spark, "rating_model")
    fitted = prediction.fit(part("train"))
    fitted.only(prediction.best_strength(fitted, part("validation"))).save(f"{out}/model")
    model = prediction.load(spark, f"{out}/model")
    sinks.write_table(model.predict(part("test")).select(
        "kafka_partition", "seq", "user_id", "movie_id", "rating", F.get("predictions", F.lit(0)).alias("prediction"),
        F.lit(model.mean).cast("double").alias("baseline")), f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    error = lambda name: F.sqrt(F.avg((F.col(name) - F.col("rating")) ** 2)).alias(f"{name}_rmse")
    sinks.write_json(prediction.on_scale(predicted).agg(
        F.count("*").alias("ratings"), error("prediction"), error("baseline")).coalesce(1), f"{out}/error")
    return predicted
