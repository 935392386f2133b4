"""Activity-log lines: validation and typed parsing.

A line looks like ``<time>,<user_id>,<request>``. Lines are stripped of white
space at both ends and split at every comma. Parsing never depends on
validation: validation keeps the service's strict historical patterns, while
the parsers accept slug movie ids and request lines.

Every parser first narrows a raw row to a few typed columns and drops the
lines it does not want; only then are redelivered copies (same partition and
offset) removed, so the de-duplicating shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import (WHITESPACE_CLASS, parse_finite_decimal,
                                     parse_int, parse_log_time, parse_long,
                                     strip_ws)
from reelflow.sources.tables import distinct_records

RECORD_KEY = ["kafka_partition", "seq"]

# Validation patterns of the line schema (a numeric rating id, a watch path).
VALID_RATING_RE = r"GET /rate/(\d+)=(\d)"
VALID_WATCH_RE = r"GET /data/m/([^/]+)/(\d+)\.mpg"

# Parsing patterns; the dot before mpg matches any character.
WATCH_RE = r"GET /data/m/([^/]+)/(\d+).mpg"
RATING_RE = r"GET /rate/([^=]+)=(\d+)"
WATCH_MARK = "GET /data/m/"
RATING_MARK = "GET /rate/"
REQUEST_MARK = "recommendation request"


def _line(value: Column) -> Column:
    return strip_ws(F.coalesce(value, F.lit("")))


def with_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``line`` (stripped), ``parts`` (split at commas) and the first
    three fields ``f1``..``f3`` (null when absent)."""
    return (df.withColumn("line", _line(F.col(value)))
            .withColumn("parts", F.split("line", ",", -1))
            .withColumn("f1", F.get("parts", 0))
            .withColumn("f2", F.get("parts", 1))
            .withColumn("f3", F.get("parts", 2)))


def validity(df: DataFrame, value: str = "value") -> DataFrame:
    """Label each row ``is_valid`` and give the first failed check as
    ``reason``: 'empty', 'missing_parts' or 'no_pattern'."""
    d = with_fields(df, value)
    reason = (F.when(F.col("line") == "", F.lit("empty"))
              .when(F.size("parts") < 3, F.lit("missing_parts"))
              .when(~(F.col("f3").rlike(VALID_RATING_RE)
                      | F.col("f3").rlike(VALID_WATCH_RE)),
                    F.lit("no_pattern")))
    return (d.withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .drop("line", "parts", "f1", "f2", "f3"))


def validate_log(movielog: DataFrame) -> DataFrame:
    """One row per record: ``kafka_partition, seq, is_valid, reason``."""
    out = validity(movielog.select(*RECORD_KEY, "value"))
    return distinct_records(out.select(*RECORD_KEY, "is_valid", "reason"),
                            RECORD_KEY)


def schema_quality(validated: DataFrame) -> DataFrame:
    """Totals of records, valid records and violations, and the rate."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("schema_violations"),
    ).withColumn("violation_rate", F.coalesce(
        F.try_divide(F.col("schema_violations").cast("double"),
                     F.col("total_records")), F.lit(0.0)))


def _typed_head(d: DataFrame) -> list[Column]:
    return [F.col("kafka_partition"), F.col("seq"),
            parse_log_time(F.col("f1")).alias("ts"),
            parse_long(strip_ws(F.col("f2"))).alias("user_id")]


def parse_watch_events(movielog: DataFrame, keep: tuple[str, ...] = (),
                       dedupe: bool = True) -> DataFrame:
    """Watch events: ``kafka_partition, seq, ts, user_id, movie_id,
    minute_watched``. Rows with unparsable time or user keep a null.
    ``keep`` names raw columns to carry along; streams that already removed
    copies pass ``dedupe=False``."""
    d = with_fields(movielog.select(*RECORD_KEY, "value", *keep))
    d = d.where((F.size("parts") >= 3) & F.col("f3").contains(WATCH_MARK)
                & F.col("f3").rlike(WATCH_RE))
    out = d.select(*_typed_head(d),
                   F.regexp_extract("f3", WATCH_RE, 1).alias("movie_id"),
                   F.regexp_extract("f3", WATCH_RE, 2).try_cast("int")
                   .alias("minute_watched"), *keep)
    return distinct_records(out, RECORD_KEY) if dedupe else out


def parse_rating_events(movielog: DataFrame) -> DataFrame:
    """Rating events: ``kafka_partition, seq, ts, user_id, movie_id, rating``.
    Ratings keep any integer value; re-ratings give separate rows."""
    d = with_fields(movielog.select(*RECORD_KEY, "value"))
    d = d.where((F.size("parts") >= 3) & ~F.col("f3").contains(WATCH_MARK)
                & F.col("f3").contains(RATING_MARK)
                & F.col("f3").rlike(RATING_RE))
    out = d.select(*_typed_head(d),
                   F.regexp_extract("f3", RATING_RE, 1).alias("movie_id"),
                   F.regexp_extract("f3", RATING_RE, 2).try_cast("int")
                   .alias("rating"))
    return distinct_records(out, RECORD_KEY)


def _words(c: Column) -> Column:
    return F.split(strip_ws(c), WHITESPACE_CLASS + "+")


def parse_request_events(movielog: DataFrame, keep: tuple[str, ...] = (),
                         dedupe: bool = True) -> DataFrame:
    """Recommendation requests: ``kafka_partition, seq, ts, user_id, host,
    status, latency_ms, items``.

    ``items`` is the served list on status 200 (text after the first
    ``result:`` up to the line's last comma, split at commas, trimmed, empty
    pieces dropped) and null otherwise. ``keep`` names raw columns to carry
    along, such as ``broker_ts``.
    """
    d = with_fields(movielog.select(*RECORD_KEY, "value", *keep))
    d = d.where((F.size("parts") >= 3)
                & F.col("f3").contains(REQUEST_MARK))
    status = parse_int(F.get(_words(F.get("parts", 3)), 1))
    latency = parse_finite_decimal(
        F.get(_words(F.element_at("parts", -1)), 0))
    # Served list: after the first "result:" up to the line's last comma.
    after = F.expr("substr(line, instr(line, 'result:') + 7)")
    listed = F.when(F.instr("line", "result:") > 0,
                    F.regexp_extract(after, r"(?s)^(.*),", 1))
    pieces = F.filter(F.transform(F.split(F.coalesce(listed, F.lit("")), ",", -1),
                                  lambda x: strip_ws(x)),
                      lambda x: x != "")
    host = strip_ws(F.expr(
        f"substr(f3, instr(f3, '{REQUEST_MARK}') + {len(REQUEST_MARK)})"))
    out = d.select(*_typed_head(d), host.alias("host"),
                   status.alias("status"),
                   F.coalesce(latency, F.lit(0.0)).alias("latency_ms"),
                   F.when(status == 200, pieces).alias("items"),
                   *keep)
    return distinct_records(out, RECORD_KEY) if dedupe else out
