"""Lookups with a memory: every reply of a service is recorded, and a key that has one is
not asked for again."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import cut_lineage
from reelflow.sources.fetch import REPLY_SCHEMA, Fetcher

JOURNAL_SCHEMA = f"source string, {REPLY_SCHEMA}"
ANSWERED = "coalesce(status_code < 500, false)"  # also "unknown id"; a failed call is made again


def _fetched(keys: DataFrame, fetchers: dict[str, Fetcher], per_second: float) -> DataFrame:
    """A reply for each key. As many tasks as can run at once share the rate, and each
    waits between its calls, so all of them together never exceed it."""
    tasks = keys.sparkSession.sparkContext.defaultParallelism
    pause = tasks / per_second

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at = time.monotonic()
        for batch in batches:
            rows = []
            for source, key in zip(batch["source"], batch["key"]):
                time.sleep(max(free_at - time.monotonic(), 0))
                free_at = time.monotonic() + pause
                rows.append((source, key, *fetchers[source](key), dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(rows, columns=["source", "key", "status_code", "body", "fetched_at"]).astype(
                {"status_code": "Int32"})

    return keys.select("source", "key").repartition(tasks).mapInPandas(run, JOURNAL_SCHEMA)


def look_up(keys: DataFrame, journal: str, fetchers: dict[str, Fetcher], per_second: float,
            at_a_time: int = 10_000) -> DataFrame:
    """The latest reply for each of ``keys`` (source, key), from the ``journal`` folder.

    Keys without an answer there are fetched first, ``at_a_time`` before their replies are
    recorded; a run that stops loses no more than that, and the next one goes on from there.
    ``fetchers``: for each source a function from a key to (status, body).
    """
    spark = keys.sparkSession
    spark.createDataFrame([], JOURNAL_SCHEMA).write.mode("append").parquet(journal)
    recorded = lambda: spark.read.schema(JOURNAL_SCHEMA).parquet(journal)
    keys = cut_lineage(keys.select("source", "key").where("key IS NOT NULL").distinct())
    missing = cut_lineage(keys.join(recorded().where(ANSWERED), ["source", "key"], "left_anti"))
    steps = math.ceil(missing.count() / at_a_time)
    for step in range(steps):
        part = missing.where(F.pmod(F.xxhash64("source", "key"), F.lit(steps)) == step)
        _fetched(part, fetchers, per_second).write.mode("append").parquet(journal)
    order = F.struct(F.expr(ANSWERED), "fetched_at", "status_code", "body")
    latest = recorded().groupBy("source", "key").agg(F.max_by(F.struct("status_code", "body", "fetched_at"), order).alias("_r"))
    return latest.join(keys, ["source", "key"], "left_semi").select("source", "key", "_r.*")
