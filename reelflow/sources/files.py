"""Text and CSV inputs: a raw activity log file and headered CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_file(spark: SparkSession, path: str) -> DataFrame:
    """An activity log written one record per line, shaped like the topic
    (``kafka_partition, seq, broker_ts, value``) so every parser applies.
    ``seq`` follows file order (unique and increasing, not dense)."""
    return spark.read.text(path).select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("seq"),
        F.lit(None).cast("timestamp").alias("broker_ts"), "value")


def read_csv(spark: SparkSession, path: str, schema: str,
             drop_malformed: bool = False) -> DataFrame:
    """A headered CSV table with a declared schema. ``drop_malformed``
    drops rows whose fields do not fit the schema (too many or too few
    fields, or values of the wrong type)."""
    r = spark.read.option("header", True).schema(schema)
    if drop_malformed:
        r = r.option("mode", "DROPMALFORMED")
    return r.csv(path)
