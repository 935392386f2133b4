"""Which records of a topic a stream has taken, kept as ranges of offsets.

Delivery is at least once, and a copy may come long after its record. Keeping every key for
good would let the state grow with the topic. Offsets of a partition are dense, though, so
the ranges taken so far say the same in a row for each block of offsets.

A batch writes the ranges of the blocks it touches under its own number. A batch that is
replayed after a stop reads what earlier ones wrote and replaces its own. Every
``_MERGED`` batches all ranges are written together, so few folders are read at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 1 << 12  # offsets; a block without any gap takes one row, and one full of gaps fits a task
_MERGED = 100
_SCHEMA = "kafka_partition int, block long, low long, high long, batch long"
_KEY = ["kafka_partition", "block"]


def _ranges(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The latest ranges of each block, as they stood before a batch."""
    first = batch_id // _MERGED * _MERGED
    paths = [f"{folder}/batch={i}" for i in range(first, batch_id)] + [f"{folder}/merged={first}"] * (first > 0)
    spark = batch.sparkSession
    if not paths:
        return spark.createDataFrame([], _SCHEMA)
    ranges = spark.read.schema(_SCHEMA).parquet(*paths)
    latest = ranges.groupBy(*_KEY).agg(F.max("batch").alias("batch"))
    return ranges.join(latest, [*_KEY, "batch"], "left_semi")


def new_records(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier one held, each once. ``folder`` keeps
    the ranges; call :func:`mark_taken` once the records are stored."""
    block = F.floor(F.col("seq") / _BLOCK).alias("block")
    taken = _ranges(batch, folder, batch_id)
    here = batch.dropDuplicates(["kafka_partition", "seq"]).select("*", block)
    inside = [here[c] == taken[c] for c in _KEY] + [here.seq >= taken.low, here.seq <= taken.high]
    return here.join(taken, inside, "left_anti").drop("block")


def mark_taken(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Add the records of a micro-batch to the ranges."""
    came = batch.where("kafka_partition IS NOT NULL AND seq IS NOT NULL").select(
        "kafka_partition", F.floor(F.col("seq") / _BLOCK).alias("block"), F.col("seq").alias("low"),
        F.col("seq").alias("high")).distinct()
    before = _ranges(batch, folder, batch_id)
    touched = before.join(came.select(*_KEY).distinct(), _KEY, "left_semi").select(*came.columns)
    ordered = Window.partitionBy(*_KEY).orderBy("low", "high")
    reached = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int")
    merged = (came.unionByName(touched).withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(ordered))
              .groupBy(*_KEY, "_run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .select(*came.columns, F.lit(batch_id).cast("long").alias("batch")))
    merged.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    if (batch_id + 1) % _MERGED == 0:
        both = before.unionByName(batch.sparkSession.read.schema(_SCHEMA).parquet(f"{folder}/batch={batch_id}"))
        latest = both.groupBy(*_KEY).agg(F.max("batch").alias("batch"))
        both.join(latest, [*_KEY, "batch"], "left_semi").write.mode("overwrite").parquet(
            f"{folder}/merged={batch_id + 1}")
