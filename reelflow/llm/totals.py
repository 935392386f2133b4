"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.text import small_batches


def summed(df: DataFrame, size: int, make: Callable[[pa.RecordBatch], np.ndarray],
           whole: bool = False) -> np.ndarray:
    """The sum over all batches of the ``size`` numbers that ``make`` returns for each, as
    longs if ``whole``. Tasks add up their own batches and Spark adds up the tasks, so the
    caller gets ``size`` numbers however large the table is."""
    kind = np.int64 if whole else np.float64

    def run(batches):
        total = np.zeros(size, kind)
        for batch in batches:
            total += make(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    small_batches(df.sparkSession)
    parts = df.mapInArrow(run, f"at long, value {'long' if whole else 'double'}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, kind)
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out
