"""From typed events to the interaction table every model reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.operators.logs import (RATING_MARK, RATING_RE, RECORD_KEY,
                                     WATCH_MARK, WATCH_RE, _typed_head,
                                     with_fields)
from reelflow.sources.tables import distinct_records

EVENT_COLUMNS = ["kind", "kafka_partition", "seq", "ts", "user_id", "movie_id",
                 "value"]


def parse_activity_events(movielog: DataFrame,
                          since: dt.datetime | None = None) -> DataFrame:
    """Watches and ratings from one scan of the log, as ``kind ('watch' or
    'rating'), kafka_partition, seq, ts, user_id, movie_id, value`` where
    value is the minute watched or the rating.

    With ``since``, only events at or after it are kept; the time filter
    runs before copies are removed, so older events never reach a shuffle.
    """
    d = with_fields(movielog.select(*RECORD_KEY, "value"))
    is_watch = F.col("f3").contains(WATCH_MARK) & F.col("f3").rlike(WATCH_RE)
    is_rating = (~F.col("f3").contains(WATCH_MARK)
                 & F.col("f3").contains(RATING_MARK)
                 & F.col("f3").rlike(RATING_RE))
    if since is not None:
        # A parsable time is written yyyy-MM-ddTHH:mm..., which sorts as text
        # like the instant itself: drop older lines before parsing them.
        utc = since.astimezone(dt.timezone.utc) if since.tzinfo else since
        d = d.where(F.col("f1") >= F.lit(utc.strftime("%Y-%m-%dT%H:%M")))
    d = d.where((F.size("parts") >= 3) & (is_watch | is_rating))
    kind = F.when(F.col("f3").contains(WATCH_MARK), F.lit("watch")).otherwise(
        F.lit("rating"))

    def pattern_group(g):
        return F.when(kind == "watch", F.regexp_extract("f3", WATCH_RE, g)) \
            .otherwise(F.regexp_extract("f3", RATING_RE, g))

    out = d.select(kind.alias("kind"), *_typed_head(d),
                   pattern_group(1).alias("movie_id"),
                   pattern_group(2).try_cast("int").alias("value"))
    if since is not None:
        out = out.where(F.col("ts") >= F.lit(since))
    return distinct_records(out, RECORD_KEY)


def parse_day_events(movielog: DataFrame) -> DataFrame:
    """Watches, ratings and requests with a parsed time, from one scan:
    ``kind, ts, user_id, movie_id`` (the movie only for watches)."""
    d = with_fields(movielog.select(*RECORD_KEY, "value"))
    is_watch = F.col("f3").contains(WATCH_MARK) & F.col("f3").rlike(WATCH_RE)
    is_rating = (~F.col("f3").contains(WATCH_MARK) & F.col("f3").contains(RATING_MARK)
                 & F.col("f3").rlike(RATING_RE))
    is_request = F.col("f3").contains("recommendation request")
    kind = (F.when(is_watch, F.lit("watch")).when(is_rating, F.lit("rating"))
            .when(is_request, F.lit("request")))
    out = d.where(F.size("parts") >= 3).select(
        *_typed_head(d), kind.alias("kind"),
        F.when(is_watch, F.regexp_extract("f3", WATCH_RE, 1)).alias("movie_id"))
    out = out.where(F.col("kind").isNotNull() & F.col("ts").isNotNull())
    return distinct_records(out, RECORD_KEY).select("kind", "ts", "user_id", "movie_id")


def filter_recent(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Events at or after ``cutoff``; null times are dropped."""
    return events.where(F.col("ts") >= F.lit(cutoff))


def common_entities(events: DataFrame) -> DataFrame:
    """Events whose user and movie each occur among both watches and
    ratings. One pass: the key sets are not recomputed after filtering.

    The key sets come from aggregates (partial aggregation absorbs hot
    users and movies); the semi-joins back are planned by AQE, which
    broadcasts a key set that turns out small and splits skewed partitions
    otherwise.
    """
    def both_kinds(col):
        return (events.where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count_if(F.col("kind") == "watch").alias("w"),
                     F.count_if(F.col("kind") == "rating").alias("r"))
                .where("w > 0 AND r > 0").select(col))

    return (events.join(both_kinds("user_id"), "user_id", "left_semi")
            .join(both_kinds("movie_id"), "movie_id", "left_semi")
            .select(*EVENT_COLUMNS))


def merge_interactions(ratings: DataFrame, users: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """Rating rows joined to the user and movie dimensions (inner joins)."""
    r = ratings.select("kafka_partition", "seq", "ts", "user_id", "movie_id",
                       F.col("value").alias("rating"))
    u = users.select("user_id", "age", "occupation", "gender")
    c = catalog.select("movie_id", "title", "imdb_id", "tmdb_id", "adult",
                       "release_date", "revenue", "runtime", "vote_average",
                       "vote_count", "genres")
    return r.join(u, "user_id").join(c, "movie_id").select(
        "kafka_partition", "seq", "ts", "user_id", "movie_id", "rating", "age",
        "occupation", "gender", "title", "imdb_id", "tmdb_id", "adult",
        "release_date", "revenue", "runtime", "vote_average", "vote_count",
        "genres")
