"""The activity topic as a message broker delivers it: bytes with a partition, an offset
and a time, in the columns of Spark's Kafka source."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")


def kafka_records(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                  per_batch: int | None = None, **options) -> DataFrame:
    """The records of a Kafka topic as a stream, from its earliest one on. ``start`` may also
    be the offsets of :func:`next_offsets`. A stream that is started again continues from its
    checkpoint, whatever ``start`` says. Needs Spark's Kafka connector on the classpath."""
    source = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start).options(**options))
    if per_batch:
        source = source.option("maxOffsetsPerTrigger", per_batch)
    return source.load()


def landed_records(spark: SparkSession, path: str, files_per_batch: int | None = None,
                   **options) -> DataFrame:
    """The same records from a folder of Parquet files that a connector landed."""
    source = spark.readStream.schema(RECORD_SCHEMA).options(**options)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(path)


def as_log(records: DataFrame) -> DataFrame:
    """Broker records with the columns of the activity log. Lines are decoded as UTF-8 and
    otherwise left alone; copies of a record stay, as every log job removes them itself."""
    return records.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("seq"), "topic",
                          F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("value"))


def next_offsets(log: DataFrame) -> str:
    """Where to go on after the records of a log table, for a stream whose checkpoint is
    lost: the offset after the highest one of each topic and partition. The driver gets a
    row for each partition of the broker."""
    found: dict[str, dict[str, int]] = {}
    for row in log.groupBy("topic", "kafka_partition").agg(F.max("seq").alias("seq")).collect():
        found.setdefault(row.topic, {})[str(row.kafka_partition)] = row.seq + 1
    return json.dumps(found, sort_keys=True)
