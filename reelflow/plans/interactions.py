"""The cleaning job: raw activity and lookup replies to the interaction
table M that every model and evaluation reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import interactions as ops
from reelflow.operators import logs, lookups
from reelflow.plans.interaction_sql import (COMMON_ENTITIES_SQL,
                                            FILTER_RECENT_SQL,
                                            MERGE_INTERACTIONS_SQL,
                                            PREPARE_INTERACTIONS_SQL)
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

__all__ = ["COMMON_ENTITIES_SQL", "FILTER_RECENT_SQL", "MERGE_INTERACTIONS_SQL",
           "PREPARE_INTERACTIONS_SQL", "filter_recent", "common_entities",
           "merge_interactions", "prepare_interactions", "interaction_table",
           "audit_interactions"]


def recent_events(spark: SparkSession, data_dir: str,
                  cutoff: dt.datetime = config.RECENT_CUTOFF) -> DataFrame:
    return ops.parse_activity_events(read_table(spark, data_dir, "movielog"),
                                     since=cutoff)


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch and rating events at or after the cutoff."""
    return recent_events(spark, data_dir).select(*ops.EVENT_COLUMNS)


def common_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent events whose user and movie occur among both kinds."""
    return ops.common_entities(recent_events(spark, data_dir))


def _restricted(fetches: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    return fetches.join(ids, fetches[col] == ids["id"], "left_semi")


def _naming(movie_fetches: DataFrame, ids: DataFrame) -> DataFrame:
    """Replies whose body names one of ``ids``. The catalog is keyed by that id,
    which may differ from the one asked for."""
    return movie_fetches.join(
        ids, F.get_json_object(movie_fetches["body"], "$.id") == ids["id"], "left_semi")


def _merged(spark: SparkSession, data_dir: str,
            cutoff: dt.datetime = config.RECENT_CUTOFF):
    # Used three times below (ratings, movie ids, user ids): materialise once.
    common = cut_lineage(ops.common_entities(recent_events(spark, data_dir, cutoff)))
    ratings = common.where(F.col("kind") == "rating")
    movie_ids = common.select(F.col("movie_id").alias("id")).distinct()
    user_ids = common.select(F.col("user_id").alias("id")).distinct()
    movie_fetches = _naming(read_table(spark, data_dir, "movie_fetches"), movie_ids)
    user_fetches = _restricted(read_table(spark, data_dir, "user_fetches"),
                               user_ids, "user_id")
    catalog = lookups.build_movie_catalog(movie_fetches)
    users = lookups.build_user_table(user_fetches)
    return common, catalog, users, movie_fetches, user_fetches, ratings


def interaction_table(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = config.RECENT_CUTOFF) -> DataFrame:
    """M as a lazy plan, without writing the intermediate tables."""
    _, catalog, users, _, _, ratings = _merged(spark, data_dir, cutoff)
    return ops.merge_interactions(ratings, users, catalog)


def merge_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent common ratings joined to the user and movie dimensions."""
    return interaction_table(spark, data_dir)


def prepare_interactions(spark: SparkSession, data_dir: str,
                         cutoff: dt.datetime = config.RECENT_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """The whole cleaning job. Writes the parsed watches and ratings (one table,
    parted by kind), the recent common events, the clean catalog, the user table
    and the merged interaction table, plus lookup success counts; returns M as
    read back from its written table. The log is read and parsed once; every
    later step starts from a written table."""
    out = out_dir or job_dir(spark, "prepare_interactions")
    movielog = read_table(spark, data_dir, "movielog")
    events = ops.parse_activity_events(movielog)
    sinks.write_table(events, f"{out}/events", partition_by=["kind"])
    stored = spark.read.schema(events.schema)  # a log without events leaves no file to tell it
    recent = ops.filter_recent(stored.parquet(f"{out}/events"), cutoff)
    sinks.write_table(ops.common_entities(recent), f"{out}/recent_common", partition_by=["kind"])
    common = stored.parquet(f"{out}/recent_common")
    movie_ids = common.select(F.col("movie_id").alias("id")).distinct()
    movie_fetches = _restricted(read_table(spark, data_dir, "movie_fetches"), movie_ids,
                                "movie_id")
    user_fetches = _restricted(read_table(spark, data_dir, "user_fetches"),
                               common.select(F.col("user_id").alias("id")).distinct(),
                               "user_id")
    named = _naming(read_table(spark, data_dir, "movie_fetches"), movie_ids)
    sinks.write_table(lookups.build_movie_catalog(named), f"{out}/catalog")
    sinks.write_table(lookups.build_user_table(user_fetches), f"{out}/users")
    counts = lookups.enrichment_counts(
        lookups.classify_replies(movie_fetches, user_fetches))
    sinks.write_json(counts.coalesce(1), f"{out}/lookup_counts")
    merged = ops.merge_interactions(common.where(F.col("kind") == "rating"),
                                    spark.read.parquet(f"{out}/users"),
                                    spark.read.parquet(f"{out}/catalog"))
    sinks.write_table(merged, f"{out}/interactions")
    return spark.read.parquet(f"{out}/interactions")


def audit_interactions(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = config.RECENT_CUTOFF) -> DataFrame:
    """Every parsed rating with the first stage of the cleaning job that drops it, or
    'kept'. Shows where ratings are lost; the number per outcome is written."""
    ratings = logs.parse_rating_events(read_table(spark, data_dir, "movielog"))
    common = ops.common_entities(recent_events(spark, data_dir, cutoff)).where(
        "kind = 'rating'").select(*logs.RECORD_KEY, F.lit(True).alias("common"))
    users = lookups.build_user_table(read_table(spark, data_dir, "user_fetches")).select(
        "user_id", F.lit(True).alias("known_user"))
    movies = lookups.build_movie_catalog(read_table(spark, data_dir, "movie_fetches")).select(
        "movie_id", F.lit(True).alias("known_movie"))
    outcome = (F.when(F.col("ts").isNull(), "no_time")
               .when(F.col("ts") < F.lit(cutoff), "before_cutoff")
               .when(F.col("common").isNull(), "not_common")
               .when(F.col("known_user").isNull(), "unknown_user")
               .when(F.col("known_movie").isNull(), "unknown_movie").otherwise("kept"))
    audit = cut_lineage(
        ratings.join(common, logs.RECORD_KEY, "left").join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .select(*logs.RECORD_KEY, "user_id", "movie_id", outcome.alias("outcome")))
    sinks.write_json(audit.groupBy("outcome").count().coalesce(1),
                     job_dir(spark, "interaction_audit"))
    return audit
