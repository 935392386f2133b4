"""Follow-the-regularised-leader training of sparse linear models on a labelled sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm import text as tx


class Leader:
    """Weights by the FTRL-proximal rule, with a learning rate for each coordinate."""

    def __init__(self, size: int, rate: float = 0.1, l1: float = 0.5, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.sums[at]
        w = (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)
        return np.where(np.abs(z) > self.l1, w, 0)

    def update(self, at: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """``at`` has no repeated index; ``weights`` are its current weights."""
        old = self.squares[at]
        new = old + gradient * gradient
        self.sums[at] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.rate * weights
        self.squares[at] = new


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id",
                    text_col: str = "text", most: int = 10_000) -> DataFrame:
    """Rows (text, label) of at most ``most`` labelled documents, chosen by a hash of the
    id. A document that is labelled twice has the larger label; null labels don't count."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most))
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "_id").select("_id", "text", "label"))


def trained(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], np.ndarray]) -> np.ndarray:
    """The weights that ``train`` makes of a bounded sample, in one task."""
    def run(batches):
        rows = pa.Table.from_batches([*batches], _SAMPLE).combine_chunks()
        weights = train(rows["text"], rows["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], names=["w"])

    tx.small_batches(sample.sparkSession)
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id", "text")
    return np.frombuffer(ordered.select("text", "label").mapInArrow(run, "w binary").first()[0], "<f4")


_SAMPLE = pa.schema([("text", pa.string()), ("label", pa.float64())])
