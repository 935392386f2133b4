"""Jobs over the raw activity log: validation, quality and typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import logs
from reelflow.operators.skew import exact_quantiles
from reelflow.plans.log_sql import EVENTS_CTE, VALIDATED_CTE
from reelflow.session import cut_lineage
from reelflow.sources.tables import read_table

VALIDATE_LOG_SQL = "WITH " + VALIDATED_CTE + """
SELECT kafka_partition, seq, reason IS NULL AS is_valid, reason FROM validated"""

SCHEMA_QUALITY_SQL = "WITH " + VALIDATED_CTE + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE reason IS NULL) AS valid_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS schema_violations,
       coalesce(count(*) FILTER (WHERE reason IS NOT NULL) / nullif(count(*), 0), 0.0)
         AS violation_rate
FROM validated"""

PARSE_WATCH_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT kafka_partition, seq, ts, user_id, movie_id, minute_watched FROM watches"""

PARSE_RATING_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT kafka_partition, seq, ts, user_id, movie_id, rating FROM ratings"""

PARSE_REQUEST_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT kafka_partition, seq, ts, user_id, host, status, latency_ms, items FROM requests"""

DELIVERY_AUDIT_SQL = "WITH " + EVENTS_CTE + """,
d AS (SELECT kafka_partition, seq, (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS delay FROM log_lines),
c AS (SELECT kafka_partition, count(*) AS n FROM movielog GROUP BY ALL)
SELECT kafka_partition, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS records,
       max(seq) - min(seq) + 1 - count(*) AS missing, any_value(n) - count(*) AS copies,
       count(delay) AS timed, quantile_cont(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM d JOIN c USING (kafka_partition) GROUP BY kafka_partition"""


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every activity record valid or invalid with the failed check."""
    return logs.validate_log(read_table(spark, data_dir, "movielog"))


def schema_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of valid and schema-violating records and the violation rate."""
    return logs.schema_quality(validate_log(spark, data_dir))


def parse_watch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed watch events from the activity log."""
    return logs.parse_watch_events(read_table(spark, data_dir, "movielog"))


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating events from the activity log."""
    return logs.parse_rating_events(read_table(spark, data_dir, "movielog"))


def parse_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation requests with host, status, latency and served list."""
    return logs.parse_request_events(read_table(spark, data_dir, "movielog"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets lost, delivered again and late for each partition of the topic. A record is late
    by the time between its line and the broker's receipt; the 0.99 quantile tells how long
    streams must keep state."""
    lines = logs.with_fields(read_table(spark, data_dir, "movielog"))
    delay = (F.unix_micros("broker_ts") - F.unix_micros(logs.parse_log_time(F.col("f1")))) / 1e6
    records = cut_lineage(lines.select(*logs.RECORD_KEY, delay.alias("delay")).groupBy(*logs.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.first("delay").alias("delay")))
    late = exact_quantiles(records, "delay", [0.99], "kafka_partition").select(
        "kafka_partition", F.col("value").alias("p99_delay_s"))
    totals = records.groupBy("kafka_partition").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("rows"), F.count("delay").alias("timed"), F.max("delay").alias("max_delay_s"))
    return totals.join(late, "kafka_partition", "left").select(
        "kafka_partition", "first_seq", "last_seq", "records",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("copies"), "timed", "p99_delay_s", "max_delay_s")
