"""Recommendation jobs: popular fallback, item-based and hybrid lists, the
nightly serving table and replies to logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import logs, ratings, recommenders, similarity
from reelflow.plans.interactions import prepare_interactions
from reelflow.plans.models import interactions, latest
from reelflow.plans.serving_sql import (EXCLUDE_SEEN_SQL, HYBRID_SCORES_SQL,
                                       RECOMMEND_HYBRID_SQL)

__all__ = ["EXCLUDE_SEEN_SQL", "HYBRID_SCORES_SQL", "RECOMMEND_HYBRID_SQL"]
from reelflow.session import cut_lineage, job_dir, output_root
from reelflow.sources import sinks
from reelflow.sources.tables import read_table


def request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_request_events(read_table(spark, data_dir, "movielog"))


def served_users(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Everyone who asked for a list or has interactions."""
    return (requests.where(F.col("user_id").isNotNull()).select("user_id")
            .unionByName(m.select("user_id")).distinct())


def popular_pool(m: DataFrame, n: int = config.TOP_N) -> list[str]:
    """The top-rated movies of M; at most ``n`` ids reach the driver."""
    return [r.movie_id for r in ratings.top_rated_items(m, n).orderBy("rank").collect()]


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-rated movies for every requesting or known user, shuffled
    per user."""
    m = interactions(spark, data_dir)
    users = served_users(request_events(spark, data_dir), m)
    return recommenders.recommend_popular(users, popular_pool(m))


def _item_model(spark, data_dir):
    m = interactions(spark, data_dir)
    return (cut_lineage(ratings.latest_ratings(m)),
            cut_lineage(ratings.item_features(m)))


def recommend_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 unseen movies per user by genre similarity to a liked seed."""
    return recommenders.recommend_item_based(*_item_model(spark, data_dir))


def recommend_item_based_with_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 movies per user by genre similarity to a seed, seen kept."""
    return recommenders.recommend_item_based_with_seen(*_item_model(spark, data_dir))


def hybrid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-match and demographic scores of unseen candidates per user."""
    m = interactions(spark, data_dir)
    return recommenders.hybrid_scores(m, ratings.user_demographics(m))


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hybrid recommendations per user (only the candidate tiers
    that can reach a user's top 10 are expanded)."""
    m = interactions(spark, data_dir)
    return recommenders.recommend_hybrid_top(m, ratings.user_demographics(m))


def hybrid_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid lists, or popular movies for users without one."""
    m = interactions(spark, data_dir)
    users = cut_lineage(served_users(request_events(spark, data_dir), m))
    hybrid = cut_lineage(recommenders.recommend_hybrid_top(m, ratings.user_demographics(m)))
    popular = recommenders.recommend_popular(users, popular_pool(m))
    return recommenders.with_fallback(hybrid, users, popular, "hybrid")


def serving_table(m: DataFrame, requests: DataFrame, model_dir: str | None) -> DataFrame:
    """User-based top 20 for users of R, popular movies for everyone else.
    With ``model_dir`` the user similarity model used is persisted there
    and the lists are computed from the persisted copy."""
    r = cut_lineage(ratings.latest_ratings(m))
    user_sim = None
    if model_dir:
        sinks.write_table(similarity.user_similarity(r), f"{model_dir}/user_similarity")
        user_sim = m.sparkSession.read.parquet(f"{model_dir}/user_similarity")
    based = cut_lineage(recommenders.recommend_user_based(r, user_sim))
    users = served_users(requests, m)
    unknown = users.join(r.select("user_id").distinct(), "user_id", "left_anti")
    popular = recommenders.recommend_popular(unknown, popular_pool(m))
    return (based.select("user_id", "rank", "movie_id", "score",
                         F.lit("user_based").alias("source"))
            .unionByName(popular.select("user_id", "rank", "movie_id",
                                        F.lit(None).cast("double").alias("score"),
                                        F.lit("popular").alias("source"))))


def serving_dir(spark: SparkSession) -> str:
    return f"{output_root(spark)}/serving"


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly batch: clean, train, and publish the serving table (the
    previous table is replaced atomically). Returns the published rows."""
    m = prepare_interactions(spark, data_dir)
    table = serving_table(m, request_events(spark, data_dir),
                          job_dir(spark, "similarity_model"))
    version = sinks.publish_version(table, serving_dir(spark))
    return spark.read.parquet(version)


def serve_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply every logged request gets from the serving table."""
    requests = request_events(spark, data_dir)
    table = serving_table(interactions(spark, data_dir), requests, None)
    return recommenders.serve_replies(requests, cut_lineage(table))


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served lists minus movies the user already rated, cut to 20."""
    requests = request_events(spark, data_dir).where(
        (F.col("status") == 200) & F.col("user_id").isNotNull())
    seen = latest(spark, data_dir).where(F.col("rating") > 0).select(
        "user_id", "movie_id")
    return recommenders.exclude_seen(requests, seen)
