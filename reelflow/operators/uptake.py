"""Which served lists led to a watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import utc_date


def latest_lists(events: DataFrame) -> DataFrame:
    """Watches (user_id, movie_id) with ``list``, the user's last list before each.

    ``events``: user_id, ``at`` (a struct that starts with ``ts`` and orders a user's
    events), movie_id (null for lists) and list (null for watches). A user's events are
    scanned hour by hour; a small table carries the last list from one hour to the next, so
    a very active user is spread over many tasks.
    """
    hourly = events.withColumn("_hour", F.date_trunc("hour", "at.ts"))
    within = Window.partitionBy("user_id", "_hour").orderBy("at")
    watches = hourly.withColumn("_within", F.last("list", ignorenulls=True).over(within)).where("list IS NULL")
    hours = hourly.groupBy("user_id", "_hour").agg(F.max(F.when(F.col("list").isNotNull(), F.struct(
        "at", "list"))).alias("_last"))
    before = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_id", "_hour", F.last("_last.list", ignorenulls=True).over(before).alias("_carried"))
    return (watches.join(carried, ["user_id", "_hour"])
            .select("user_id", "movie_id", F.coalesce("_within", "_carried").alias("list")).where("list IS NOT NULL"))


def recommendation_uptake(watches: DataFrame, requests: DataFrame) -> DataFrame:
    """Lists served per UTC day and host, and the share from which the user then watched a
    movie before getting the next list. Both inputs are parsed events of the activity log."""
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    at = F.struct("ts", "kafka_partition", "seq").alias("at")
    served = requests.where(known & (F.col("status") == 200)).select(
        F.struct("kafka_partition", "seq").alias("list"), "user_id", at, utc_date(F.col("ts")).alias("day"), "host",
        "items")
    events = served.select("user_id", at_of := F.col("at"), F.lit(None).cast("string").alias("movie_id"), "list").unionByName(
        watches.where(known).select("user_id", at, "movie_id", F.lit(None).cast(served.schema["list"].dataType).alias("list")))
    watched = latest_lists(events).select("list", "movie_id").distinct()
    taken = (served.select("list", F.explode("items").alias("movie_id")).join(watched, ["list", "movie_id"], "left_semi")
             .select("list").distinct().withColumn("_taken", F.lit(True)))
    return served.join(taken, "list", "left").groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("lists"), F.count("_taken").alias("taken_up")).withColumn(
        "uptake", F.col("taken_up") / F.col("lists"))
