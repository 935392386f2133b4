"""Training features for rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import logs
from reelflow.operators.history import totals_before
from reelflow.plans.interaction_sql import INTERACTIONS_CTE
from reelflow.plans.interactions import interaction_table
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

POINT_IN_TIME_FEATURES_SQL = "WITH " + INTERACTIONS_CTE + """,
known AS (SELECT *, epoch_us(ts) AS us FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL),
points AS (SELECT *, epoch_us(ts) AS us FROM m)
SELECT kafka_partition, seq, user_id, movie_id, ts, rating,
       (SELECT count(*) FROM known k WHERE k.user_id = p.user_id AND k.us < p.us) AS user_ratings,
       (SELECT avg(k.rating) FROM known k WHERE k.user_id = p.user_id AND k.us < p.us) AS user_mean,
       (SELECT count(*) FROM known k WHERE k.movie_id = p.movie_id AND k.us < p.us) AS movie_ratings,
       (SELECT avg(k.rating) FROM known k WHERE k.movie_id = p.movie_id AND k.us < p.us) AS movie_mean,
       (SELECT count(DISTINCT w.minute_watched) FROM watches w
        WHERE w.user_id = p.user_id AND w.movie_id = p.movie_id AND epoch_us(w.ts) < p.us) AS minutes_watched
FROM points p"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of the interaction table with what the log told about its user and movie
    just before it, so that models learn from nothing they couldn't know. The table is written."""
    log = read_table(spark, data_dir, "movielog")
    rows = cut_lineage(interaction_table(spark, data_dir).select(
        "kafka_partition", "seq", "user_id", "movie_id", "ts", "rating"))
    ratings = cut_lineage(logs.parse_rating_events(log).where("ts IS NOT NULL AND rating IS NOT NULL"))
    # A minute counts from the first time the user watches it.
    minutes = logs.parse_watch_events(log).where("ts IS NOT NULL AND minute_watched IS NOT NULL").groupBy(
        "user_id", "movie_id", "minute_watched").agg(F.min("ts").alias("ts"))
    out = rows
    for name, keys, events, value in (("user", ["user_id"], ratings, "rating"), ("movie", ["movie_id"], ratings, "rating"),
                                      ("watch", ["user_id", "movie_id"], minutes, "minute_watched")):
        known = totals_before(rows, events, keys, value).select(
            *keys, "ts", F.col("n").alias(f"{name}_n"), F.try_divide("total", "n").alias(f"{name}_mean"))
        out = out.join(known, [*keys, "ts"])
    path = job_dir(spark, "point_in_time_features")
    sinks.write_table(out.select(
        *rows.columns, F.col("user_n").alias("user_ratings"), "user_mean", F.col("movie_n").alias("movie_ratings"),
        "movie_mean", F.col("watch_n").alias("minutes_watched")), path)
    return spark.read.parquet(path)
