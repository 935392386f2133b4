"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only, so a document is a bag of sentences. Each
sentence gets a probability from hashed words and word beginnings, and a document is toxic
unless all of its sentences are harmless (noisy-or). Training passes the document's
error on to the sentences in proportion to their part in it. In scores, sentences below a
probability of 0.05 add nothing, so a harmless text stays harmless however long it is; a
document of such sentences alone scores as its worst one. Sentences end at full
stops, question and exclamation marks and line ends. A word that only repeats the one before
it doesn't count. A null or empty text has no sentences and scores 0. Repeated rows are
scored each for itself; in training, rows with the same id and text stay repeated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelflow.llm import text as tx
from reelflow.llm.learning import Leader, trained

_BITS = 20
_STEMS = (4, 5, 6)  # bytes; inflected words share their first letters
_APART = np.arange(4, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)  # tells a stem from a word
_START = -7.0  # log odds of a sentence without known words
_EVIDENT = np.log(0.05 / 0.95)
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                      T.StructField("score", T.DoubleType())])
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(_SPAN))]
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Sentences(NamedTuple):
    """``words``: a row of weight numbers for each token; ``new``: 0 for a token that only
    repeats the one before it in its sentence, else 1; ``first``: each sentence's first token, and
    the number of tokens; ``splits``: each text's first sentence, likewise."""

    tokens: tx.Tokens
    words: np.ndarray
    new: np.ndarray
    first: np.ndarray
    splits: np.ndarray


def _sentences(texts: pa.Array) -> Sentences:
    tokens = tx.tokenise(texts, tx.letters_alphabet())
    parts = [tokens, *(tokens._replace(ends=np.minimum(tokens.starts + n, tokens.ends)) for n in _STEMS)]
    words = np.stack([tx.token_hashes(p) for p in parts], axis=1) + _APART
    words = (words >> np.uint64(64 - _BITS)).astype(np.int64)
    number = np.cumsum(_ENDS[tokens.data])[tokens.starts] if len(words) else np.zeros(0)
    begin = np.append(True, number[1:] != number[:-1])[:len(words)]
    texts_begin = tokens.splits[:-1]
    begin[texts_begin[texts_begin < len(words)]] = True
    first = np.flatnonzero(begin)
    new = begin | np.append(True, words[1:, 0] != words[:-1, 0])[:len(words)]
    return Sentences(tokens, words, new.astype(np.int64), np.append(first, len(words)), np.searchsorted(first, tokens.splits))


def _harm(log_odds: np.ndarray) -> np.ndarray:
    """-log(1 - p) of each sentence; its sum over a document gives the noisy-or."""
    return np.logaddexp(0, log_odds)


def fit(sample: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights from rows (text, label) that fit a task; see ``labelled_sample``."""
    def train(texts, labels):
        rows = []
        for text, label in zip(texts, labels):
            found = _sentences(pa.array([text.as_py()], pa.string()))
            if len(found.words):
                at, inverse = np.unique(found.words, return_inverse=True)
                rows.append((at.astype(np.int32), inverse.reshape(found.words.shape).astype(np.int32),
                             found.new, found.first, label))
        leader = Leader(1 << _BITS, rate=0.5, l1=1.0)
        for _ in range(epochs):
            for at, inverse, new, first, label in rows:
                w = leader.weights(at)
                odds = np.add.reduceat(w[inverse].sum(axis=1) * new, first[:-1]) + _START
                blame = 1 / (1 + np.exp(-np.clip(odds, -60, 60)))
                if label:
                    blame /= -np.expm1(min(_harm(odds).sum(), 700.0))  # times -(1 - P) / P
                each = np.repeat(np.repeat(blame, np.diff(first)) * new, inverse.shape[1])
                leader.update(at, np.bincount(inverse.ravel(), each, len(at)), w)
        return leader.weights(slice(None))

    return trained(sample, train)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None,
          sentence_score: float = 0.3, below: float | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with ``score``, the probability that a document
    is toxic, and ``offending``, the spans of its sentences with at least
    ``sentence_score``. With ``below``, only documents of a lower score are returned."""
    known = docs.sparkSession.sparkContext.broadcast(weights)

    def make(texts):
        found = _sentences(texts)
        tokens = found.tokens
        total = np.append(0, np.cumsum(known.value[found.words].sum(axis=1) * found.new, dtype=np.float64))
        odds = np.diff(total[found.first]) + _START
        harm = _harm(odds)
        evident = np.diff(np.append(0, np.cumsum(np.where(odds >= _EVIDENT, harm, 0)))[found.splits])
        begins, some = found.splits[:-1], np.diff(found.splits) > 0
        most = np.zeros(len(texts))
        if some.any():
            most[some] = np.maximum.reduceat(harm, begins[some])
        spans: list[list] = [[] for _ in range(len(texts))]
        worst = np.flatnonzero(odds >= np.log(sentence_score / (1 - sentence_score)))
        for s, row in zip(worst, np.searchsorted(found.splits, worst, "right") - 1):
            low = tokens.rows[row]
            a, b = tokens.starts[found.first[s]], tokens.ends[found.first[s + 1] - 1]
            start, length = (int(((tokens.data[i:j] & 0xC0) != 0x80).sum()) for i, j in ((low, a), (a, b)))
            spans[row].append({"start": start, "end": start + length, "score": 1 / (1 + np.exp(-odds[s]))})
        return {"score": -np.expm1(-np.maximum(evident, most)), "offending": pa.array(spans, _ARROW_SPANS)}

    where = None if below is None else lambda made: made["score"] < below
    return tx.with_columns(docs, text_col, FIELDS, make, keep, where)
