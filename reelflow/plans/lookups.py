"""Jobs over the lookup services' replies: validation, flattening and the
clean movie and user dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import interactions, lookups
from reelflow.plans import interactions as cleaning
from reelflow.plans.interaction_sql import INTERACTIONS_CTE
from reelflow.session import job_dir
from reelflow.sources import sinks
from reelflow.sources.fetch import Fetcher
from reelflow.sources.journal import look_up
from reelflow.sources.tables import read_table

PENDING_LOOKUPS_SQL = "WITH " + INTERACTIONS_CTE + """,
wanted AS (SELECT 'movie' AS source, movie_id AS key FROM common WHERE kind = 'rating'
           UNION ALL SELECT 'user', CAST(user_id AS VARCHAR) FROM common WHERE kind = 'rating')
SELECT source, key, count(*) AS ratings,
       (SELECT count(*) FROM replies r WHERE r.source = w.source AND r.key = w.key) AS attempts,
       (SELECT arg_max(reason, (fetched_at, reason)) FROM replies r
        WHERE r.source = w.source AND r.key = w.key) AS last_reason
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.source = w.source AND r.key = w.key AND r.reason IS NULL)
GROUP BY source, key"""


def validate_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup reply of both services, usable or not, with a reason."""
    return lookups.classify_replies(read_table(spark, data_dir, "movie_fetches"),
                                    read_table(spark, data_dir, "user_fetches"))


def enrichment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup successes and errors per service."""
    return lookups.enrichment_counts(validate_api_records(spark, data_dir))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable movie replies as rows of text columns."""
    return lookups.flatten_catalog(read_table(spark, data_dir, "movie_fetches"))


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable user replies as rows of text columns."""
    return lookups.flatten_users(read_table(spark, data_dir, "user_fetches"))


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.build_movie_catalog(read_table(spark, data_dir, "movie_fetches"))


def user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.build_user_table(read_table(spark, data_dir, "user_fetches"))


def build_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean movie dimension."""
    path = job_dir(spark, "movie_catalog")
    sinks.write_table(movie_catalog(spark, data_dir), path)
    return spark.read.parquet(path)


def build_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension."""
    path = job_dir(spark, "user_table")
    sinks.write_table(user_table(spark, data_dir), path)
    return spark.read.parquet(path)


def age_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's age bracket."""
    users = user_table(spark, data_dir)
    return users.select("user_id", "age",
                        lookups.age_bracket(F.col("age")).alias("age_bracket"))


def export_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the successfully looked-up user ids, one per line, and return
    them with their fetch times."""
    ids = lookups.exported_user_ids(read_table(spark, data_dir, "user_fetches"))
    path = job_dir(spark, "user_ids")
    sinks.write_lines(ids.select("user_id_text"), path)
    return ids


def one_hot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's genre lists as one 0/1 column per genre name found."""
    catalog = movie_catalog(spark, data_dir).select("movie_id", "genres")
    vocabulary = lookups.genre_vocabulary(catalog)
    return lookups.one_hot_genres(catalog, vocabulary)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened catalog without its all-null columns."""
    return lookups.drop_empty_columns(flatten_catalog(spark, data_dir))


def enrich_by_key(spark: SparkSession, data_dir: str, fetchers: dict[str, Fetcher], journal: str,
                  per_second: float = 2.0) -> DataFrame:
    """Look up every distinct movie and user id of the activity log and return the latest
    reply for each. ``fetchers`` has one for ``movie`` and one for ``user``; ``journal`` is
    the folder that records replies from run to run."""
    events = interactions.parse_activity_events(read_table(spark, data_dir, "movielog"))
    named = F.explode(F.array(F.struct(F.lit("movie").alias("source"), F.col("movie_id").alias("key")),
                              F.struct(F.lit("user").alias("source"), F.col("user_id").cast("string").alias("key"))))
    return look_up(events.select(named.alias("id")).select("id.*"), journal, fetchers, per_second)


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and users of recent ratings that no lookup has answered usably yet, with the
    number of ratings that wait for them and why the last attempt failed."""
    named = lambda source, key: F.struct(F.lit(source).alias("source"), F.col(key).cast("string").alias("key"))
    wanted = (cleaning.common_entities(spark, data_dir).where("kind = 'rating'")
              .select(F.explode(F.array(named("movie", "movie_id"), named("user", "user_id"))).alias("w"))
              .groupBy("w.source", "w.key").agg(F.count(F.lit(1)).alias("ratings")))
    tried = validate_api_records(spark, data_dir).groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("is_valid").alias("answered"),
        F.max(F.struct("fetched_at", "reason"))["reason"].alias("last_reason"))
    return wanted.join(tried, ["source", "key"], "left").where(~F.coalesce("answered", F.lit(False))).select(
        "source", "key", "ratings", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_reason")
