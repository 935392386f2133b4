"""Quality scores by logistic regression on hashed word n-grams.

Tokens are runs of letters and digits and runs of punctuation. Single tokens and pairs
are hashed to weights; a text's score is the sigmoid of their sum over the square root
of its length, plus a weight for its length class. The weights come from
follow-the-regularised-leader updates on a bounded sample of labelled texts. Null and
empty texts are scored by their length class alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelflow.llm import text as tx
from reelflow.llm.learning import Leader, trained

_BITS = 20
_LENGTHS = 64  # the first weights belong to classes of length
_AGAIN = 63  # and this one to every pair of equal tokens


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, two for each token (the second is 0 at a text's end),
    each text's first token, and its length class."""
    tokens = tx.tokenise(texts, tx.shapes_alphabet())
    hashes = tx.token_hashes(tokens)
    pairs = tx.mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    at = np.zeros((len(hashes), 2), np.int64)
    room = np.uint64((1 << _BITS) - _LENGTHS)
    at[:, 0] = hashes % room + np.uint64(_LENGTHS)
    at[:-1, 1] = np.where(hashes[:-1] == hashes[1:], _AGAIN, pairs % room + np.uint64(_LENGTHS))
    ends = tokens.splits[1:]
    at[ends[ends > 0] - 1, 1] = 0
    return at, tokens.splits, np.log2(np.diff(tokens.splits) + 1).astype(np.int64) + 1


def fit(sample: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights from rows (text, label) that fit a task; see ``labelled_sample``."""
    def train(texts, labels):
        rows = []
        for text, label in zip(texts, labels):
            at, splits, length = _features(pa.array([text.as_py()], pa.string()))
            at, count = np.unique(at[at > 0], return_counts=True)
            scale = 1 / np.sqrt(max(splits[1], 1))
            rows.append((np.append(at, length).astype(np.int32), np.append(count * scale, 1).astype(np.float32), label))
        leader = Leader(1 << _BITS, rate=0.5, l1=0.02)
        for _ in range(epochs):
            for at, value, label in rows:
                w = leader.weights(at)
                leader.update(at, (_sigmoid(w @ value) - label) * value, w)
        return leader.weights(slice(None))

    return trained(sample, train)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with ``score``, the probability of label 1."""
    known = docs.sparkSession.sparkContext.broadcast(weights)

    def make(texts):
        at, splits, length = _features(texts)
        w = known.value.astype(np.float64)
        w[0] = 0
        total = np.append(0, np.cumsum(w[at].sum(axis=1)))
        scale = np.sqrt(np.maximum(np.diff(splits), 1))
        return {"score": _sigmoid((total[splits[1:]] - total[splits[:-1]]) / scale + w[length])}

    return tx.with_columns(docs, text_col, [T.StructField("score", T.DoubleType())], make, keep)
