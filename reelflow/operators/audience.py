"""Movies that share an audience, learned from what users watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators import vectors
from reelflow.operators.skew import global_positions
from reelflow.session import cut_lineage

HOT_WATCHERS = 1_000
SALTS = 64


def also_watched(watched: DataFrame, most: int = 20, least: int = 2,
                 hot_threshold: int = HOT_WATCHERS, salts: int = SALTS) -> DataFrame:
    """For each movie the ``most`` others with the highest cosine between their sets of
    viewers. ``watched`` has a row (user_id, movie_id) for each movie a user watched.

    Pairs with fewer than ``least`` shared viewers are left out. Pairs are counted and ranked
    where they arise, by tasks that each compare about ``salts`` times ``hot_threshold`` rows
    with as many others, so neither they nor users who watched very many movies meet in one place.
    """
    viewers = watched.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    # Equal scores are ranked by the higher number, so the numbers follow the ids downwards.
    movies = cut_lineage(global_positions(viewers, "movie_id", descending=True, name="id"))
    entries = cut_lineage(watched.join(movies, "movie_id").select(
        "id", F.col("user_id").alias("dim"), F.lit(1.0).alias("weight"), F.col("n").cast("double").alias("norm")))
    pairs = vectors.similar(entries, entries, most, least, squared=True, block_entries=salts * hot_threshold)
    others = movies.select(F.col("id").alias("neighbor_id"), F.col("movie_id").alias("other_id"),
                           F.col("n").alias("other_n"))
    score = F.round(F.col("dot") / F.sqrt(F.col("n").cast("double") * F.col("other_n")), 9)
    both = pairs.join(movies, "id").join(others, "neighbor_id").select(
        "movie_id", "other_id", F.col("dot").cast("long").alias("shared"), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("score"), "other_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "movie_id", "rank", "other_id", "shared", "score")
