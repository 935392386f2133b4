"""What happened during low-availability alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN_S = 300


def _spans(start: Column, end: Column) -> Column:
    """Numbers of the five-minute spans that an interval touches."""
    number = lambda t: F.floor(F.unix_micros(t) / (_SPAN_S * 1_000_000))
    return F.sequence(number(start), number(end))


def incident_report(alerts: DataFrame, requests: DataFrame, cpu_alerts: DataFrame,
                    window: str = "5 minutes") -> DataFrame:
    """A row for each alert (``started_at``, ``fired_at``, ``ended_at``) with the requests that
    its breached windows saw, those that failed, the users hit, the host with most failures
    and the number of CPU alerts at the same time.

    Alerts meet requests and CPU alerts by the five-minute spans they touch, so nothing is
    compared with all alerts.
    """
    begin = F.col("started_at") - F.expr(f"INTERVAL {window}")
    spans = alerts.select("started_at", "ended_at", F.explode(_spans(begin, F.col("ended_at"))).alias("span"))
    asked = requests.where("ts IS NOT NULL AND status IS NOT NULL").select(
        "ts", "user_id", "host", (F.col("status") != 200).alias("failed"),
        F.get(_spans(F.col("ts"), F.col("ts")), 0).alias("span"))
    met = asked.join(spans, "span").where((F.col("ts") >= begin) & (F.col("ts") < F.col("ended_at")))
    hosts = met.groupBy("started_at", "host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad"))
    worst = F.min(F.when(F.col("bad") > 0, F.struct(-F.col("bad"), "host")))["host"]
    counts = hosts.groupBy("started_at").agg(F.sum("n").alias("requests"), F.sum("bad").alias("failed"),
                                             worst.alias("worst_host"))
    users = met.where("failed AND user_id IS NOT NULL").select("started_at", "user_id").distinct().groupBy(
        "started_at").agg(F.count(F.lit(1)).alias("users_hit"))
    busy = cpu_alerts.select("instance", F.col("started_at").alias("_from"), F.col("ended_at").alias("_to"),
                             F.explode(_spans(F.col("started_at"), F.col("ended_at"))).alias("span"))
    overlaps = (busy.join(spans, "span").where("_from <= ended_at AND _to >= started_at")
                .select("started_at", "instance", "_from").distinct()
                .groupBy("started_at").agg(F.count(F.lit(1)).alias("cpu_alerts")))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (alerts.join(counts, "started_at", "left").join(users, "started_at", "left")
            .join(overlaps, "started_at", "left")
            .select("started_at", "fired_at", "ended_at", none("requests"), none("failed"), none("users_hit"),
                    "worst_host", none("cpu_alerts")))
