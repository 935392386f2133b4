"""Jobs over the interaction table: aggregates, similarity and the
user-based recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import ratings, recommenders, similarity
from reelflow.operators.skew import global_positions
from reelflow.plans.interactions import interaction_table
from reelflow.plans.model_sql import (DATASET_SUMMARY_SQL, ITEM_AUDIENCE_SQL,
                                      ITEM_FEATURES_SQL, LATEST_RATINGS_SQL,
                                      TOP_RATED_ITEMS_SQL,
                                      USER_DEMOGRAPHICS_SQL,
                                      USER_GENRE_PROFILE_SQL,
                                      WATCHED_ITEMS_SQL, USER_SIMILARITY_SQL, NEAREST_NEIGHBORS_SQL, ITEM_SIMILARITY_SQL)
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks

__all__ = ["DATASET_SUMMARY_SQL", "ITEM_AUDIENCE_SQL", "ITEM_FEATURES_SQL",
           "LATEST_RATINGS_SQL", "TOP_RATED_ITEMS_SQL", "USER_DEMOGRAPHICS_SQL",
           "USER_GENRE_PROFILE_SQL", "WATCHED_ITEMS_SQL", "USER_SIMILARITY_SQL",
           "NEAREST_NEIGHBORS_SQL", "ITEM_SIMILARITY_SQL"]


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """M, materialised once for jobs that read it several times."""
    return cut_lineage(interaction_table(spark, data_dir))


def latest(spark: SparkSession, data_dir: str,
           m: DataFrame | None = None) -> DataFrame:
    m = m if m is not None else interaction_table(spark, data_dir)
    return cut_lineage(ratings.latest_ratings(m))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last rating of each movie (R)."""
    return ratings.latest_ratings(interaction_table(spark, data_dir))


def movie_index(r: DataFrame) -> DataFrame:
    """``movie_id, index``: the rated movies numbered from 0 in order of their ids."""
    numbered = global_positions(r.select("movie_id").distinct(), "movie_id", name="index")
    return numbered.select("movie_id", (F.col("index") - 1).alias("index"))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """R as users by movies with zeros in the gaps: one sparse vector per user."""
    r = latest(spark, data_dir)
    return ratings.rating_matrix(r, movie_index(r))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie's set of configured genres."""
    return ratings.item_features(interaction_table(spark, data_dir))


def watched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the movies rated above zero."""
    return ratings.watched_items(latest_ratings(spark, data_dir))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first known age, gender and occupation."""
    return ratings.user_demographics(interaction_table(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and movies, and mean rating of M."""
    return ratings.dataset_summary(interaction_table(spark, data_dir))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre, distinct movies rated at least five."""
    return ratings.user_genre_profile(interaction_table(spark, data_dir))


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's raters: mean age, gender counts, first rater."""
    return ratings.item_audience(interaction_table(spark, data_dir))


def top_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-voted movies of M."""
    return ratings.top_rated_items(interaction_table(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of users sharing a rated movie."""
    return similarity.user_similarity(latest(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of movies sharing a configured genre."""
    return similarity.item_similarity(
        cut_lineage(ratings.item_features(interaction_table(spark, data_dir))))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 most similar users."""
    entries = similarity.user_vectors(latest(spark, data_dir))
    return similarity.ranked_neighbors(similarity.nearest_users(entries, config.TOP_N), "user_id", config.TOP_N)


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded-cost neighbour lists (raters per movie and neighbours capped)."""
    return similarity.approx_user_neighbors(latest(spark, data_dir))


def fit_similarity(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both similarity tables from M. Their pairs are only made when they are written, as
    they far outnumber the ratings."""
    r = cut_lineage(ratings.latest_ratings(m))
    features = cut_lineage(ratings.item_features(m))
    return similarity.user_similarity(r), similarity.item_similarity(features)


def save_model(users: DataFrame, items: DataFrame, path: str) -> dict:
    """Persist both similarity tables under ``path``; returns edge counts."""
    sinks.write_table(users, f"{path}/user_similarity")
    sinks.write_table(items, f"{path}/item_similarity")
    spark = users.sparkSession
    return {"user": spark.read.parquet(f"{path}/user_similarity").count(),
            "item": spark.read.parquet(f"{path}/item_similarity").count()}


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{path}/user_similarity"),
            spark.read.parquet(f"{path}/item_similarity"))


def train_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist both similarity tables; returns them as one table
    read back from storage, with the edge counts written beside them."""
    path = job_dir(spark, "similarity_model")
    sizes = save_model(*fit_similarity(interactions(spark, data_dir)), path)
    spark.createDataFrame(sorted(sizes.items()), "kind string, edges bigint") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/model_size")
    u, i = load_model(spark, path)
    return (u.select(F.lit("user").alias("kind"),
                     F.col("user_id").cast("string").alias("id"),
                     F.col("neighbor_id").cast("string").alias("neighbor_id"), "sim")
            .unionByName(i.select(F.lit("item").alias("kind"),
                                  F.col("movie_id").alias("id"),
                                  "neighbor_id", "sim")))


def recommend_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 unseen movies per user from neighbours' five-star ratings."""
    return recommenders.recommend_user_based(latest(spark, data_dir))


def recommend_user_based_with_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 movies per user in neighbour order, seen movies kept."""
    return recommenders.recommend_user_based_with_seen(latest(spark, data_dir))
