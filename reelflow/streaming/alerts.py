"""Streaming alert rules: availability of the request stream and CPU use
of the counter stream, with breaches that must hold before an alert fires.

Each micro-batch lands its inputs idempotently (a batch's slice is
overwritten when the batch is replayed after a restart), re-evaluates the
rule where the batch can have changed it, and appends to the alert log only
the alerts that are new, changed or withdrawn since the log's current view.
Availability lands per-tick partial counts, so the rule runs over ticks (one
per 15 seconds of the time span), never over all events again; CPU use is
recomputed only for the instances a batch touched, from their own samples. The log is
append-only and keyed by batch, so replays never duplicate an alert; the
current view (latest state per alert, withdrawn ones dropped) equals the
batch rule over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators import logs
from reelflow.operators import monitoring as mon
from reelflow.streaming import monitors

ALERT_COLUMNS = ["started_at", "fired_at", "ended_at"]


def alert_view(spark: SparkSession, log_dir: str, keys: list[str],
               before: int | None = None) -> DataFrame | None:
    """Current alerts of an alert log: the latest state per alert. With ``before``,
    as the log stood before that batch."""
    try:
        log = spark.read.parquet(log_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    if before is not None:
        log = log.where(F.col("batch") < before)
    latest = Window.partitionBy(*keys, "started_at").orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .where(~F.col("withdrawn")).select(*keys, *ALERT_COLUMNS))


def _append_changes(spark, fired: DataFrame, log_dir: str, keys: list[str],
                    batch_id: int, scope: DataFrame | None = None) -> None:
    """Append the difference between ``fired`` and the log's current view;
    with ``scope`` (rows of ``keys``), only alerts of those keys compare."""
    # A batch that is replayed must not see what it wrote itself.
    current = alert_view(spark, log_dir, keys, before=batch_id)
    if current is not None and scope is not None:
        current = current.join(scope, keys, "left_semi")
    rows = fired.select(*keys, *ALERT_COLUMNS)
    if current is None:
        changes = rows.withColumn("withdrawn", F.lit(False))
    else:
        new_or_changed = rows.join(current, keys + ALERT_COLUMNS, "left_anti").withColumn(
            "withdrawn", F.lit(False))
        gone = current.join(rows.select(*keys, "started_at"), keys + ["started_at"],
                            "left_anti").withColumn("withdrawn", F.lit(True))
        changes = new_or_changed.unionByName(gone)
    changes.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")


def run_availability_alerts(records: DataFrame, out_dir: str, hold_s: int = 120) -> None:
    """Low-availability alerts over the activity stream."""
    requests = logs.parse_request_events(monitors.distinct_stream(records), dedupe=False) \
        .where(F.col("ts").isNotNull() & F.col("status").isNotNull()) \
        .select("kafka_partition", "seq", "ts", "status")

    def save(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mon.tick_counts(batch).write.mode("overwrite").parquet(
            f"{out_dir}/tick_counts/batch={batch_id}")
        counts = (spark.read.parquet(f"{out_dir}/tick_counts").groupBy("tick")
                  .agg(F.sum("requests").alias("requests"), F.sum("ok").alias("ok")))
        ticks = mon.availability_from_counts(counts)
        fired = mon.sustained_runs(ticks, [], hold_s)
        _append_changes(spark, fired, f"{out_dir}/alerts", [], batch_id)

    with monitors.state_partitions(records.sparkSession):
        q = (requests.writeStream.foreachBatch(save)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    q.awaitTermination()


CPU_SCHEMA = "ts timestamp, instance string, cpu int, mode string, value double"


def run_cpu_alerts(samples: DataFrame, out_dir: str, hold_s: int = 300) -> None:
    """High-CPU alerts over the counter-sample stream."""
    def save(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out_dir}/samples/batch={batch_id}")
        touched = batch.select("instance").distinct()
        landed = (spark.read.parquet(f"{out_dir}/samples").drop("batch")
                  .join(touched, "instance", "left_semi"))
        fired = mon.sustained_runs(mon.counter_utilization(landed), ["instance"], hold_s)
        _append_changes(spark, fired, f"{out_dir}/alerts", ["instance"], batch_id,
                        scope=touched)

    (samples.where(F.col("mode") == "idle").writeStream.foreachBatch(save)
     .option("checkpointLocation", f"{out_dir}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
