"""Streams equal their batch forms across micro-batches and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from reelflow.streaming import alerts
from tests.support import diff, spark_rows


def _export(spark, data_dir, parts):
    """Write the log as ``parts`` files in arrival order, like a topic export."""
    src = spark.read.parquet(os.path.join(data_dir, "movielog.parquet"))
    folder = tempfile.mkdtemp(prefix="topic-")
    rows = src.withColumn("_i", F.monotonically_increasing_id())
    n = rows.count()
    bounds = rows.select("_i").orderBy("_i").collect()
    step = max(1, n // parts)
    for k in range(parts):
        lo = bounds[k * step]._i
        hi = bounds[min(n - 1, (k + 1) * step - 1)]._i if k < parts - 1 else bounds[-1]._i
        (rows.where((F.col("_i") >= lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1)
         .write.parquet(f"{folder}/part={k:03d}"))
    return folder


def test_stream_cpu_alerts_across_batches(spark, tmp_path):
    from reelflow.plans import monitoring as batch_jobs
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    samples = spark.read.parquet(os.path.join(d, "cpu_samples.parquet"))
    folder = str(tmp_path / "samples")
    # Three arrival batches cut by time, so instances span batches.
    bounds = samples.selectExpr("percentile_approx(unix_seconds(ts), array(0.33, 0.66))").first()[0]
    parts = [F.unix_seconds("ts") < bounds[0],
             (F.unix_seconds("ts") >= bounds[0]) & (F.unix_seconds("ts") < bounds[1]),
             F.unix_seconds("ts") >= bounds[1]]
    for i, cond in enumerate(parts):
        samples.where(cond).coalesce(1).write.parquet(f"{folder}/part={i}")
    out = str(tmp_path / "out")
    stream = (spark.readStream.schema(alerts.CPU_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(folder))
    alerts.run_cpu_alerts(stream, out)
    got = alerts.alert_view(spark, f"{out}/alerts", ["instance"])
    expected = batch_jobs.cpu_alerts(spark, d).select("instance", *alerts.ALERT_COLUMNS)
    assert expected.count() > 0
    assert diff(spark_rows(got), spark_rows(expected)) == ""


def test_a_replayed_batch_keeps_its_alerts(spark, tmp_path):
    fired = spark.createDataFrame([(dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2), dt.datetime(2025, 2, 3))],
                                  "started_at timestamp, fired_at timestamp, ended_at timestamp")
    log = str(tmp_path / "alerts")
    for batch in (0, 0, 1, 1):
        alerts._append_changes(spark, fired, log, [], batch)
        assert alerts.alert_view(spark, log, []).count() == 1
