"""The language of texts by the nearest centroid of character n-grams.

A text is a vector of n-gram weights, (1 + log count) times inverse document frequency,
of length 1. Each language has a few centroids, found by clustering a sample of its texts,
so that one language may hold several kinds of text. A text gets the language of the
centroid with the highest cosine. It is rejected if it is further from that centroid than
the texts that formed it, with some allowance.

n-grams are runs of two to four bytes of lower-cased letters, with one space for anything
between words. Null texts and those without a letter have no language. Texts without a
language aren't learnt from; repeated rows count each for itself, but in the sample a
repeated id counts once. Without training texts no text gets a language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm import text as tx
from reelflow.llm.totals import summed

_BITS = 13
_SIZE = 1 << _BITS
_BLOCK = 1 << 20  # bytes of text whose n-grams are found at once
_LETTERS = tx.letters_alphabet()
_BYTES = np.where((_LETTERS.kind == 1) & ~np.isin(np.arange(256), list(b"0123456789")), _LETTERS.mapped, 32)


class Centroids(NamedTuple):
    """``idf``: weight of each n-gram; ``centres``: a row of length 1 for each centroid;
    ``languages`` and ``reach``: the language of each and the lowest cosine it accepts."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    reach: np.ndarray


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(False)


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each n-gram occurs in each text: a row of ``_SIZE`` numbers for each."""
    data, rows = tx.text_bytes(pc.utf8_lower(texts))
    out = np.zeros((len(rows) - 1, _SIZE), np.float32)
    for row, (low, high) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
        for start in range(low, high, _BLOCK):
            part = _BYTES[data[max(start - 3, low):min(start + _BLOCK, high)]]
            seen = 3 if start > low else 0  # bytes of the block before, for n-grams across the edge
            part = np.concatenate([[32] * (start == low), part, [32] * (start + _BLOCK >= high)]).astype(np.uint32)
            space = part == 32
            gram = part
            for n in (2, 3, 4):
                gram = gram[:-1] * np.uint32(0x01000193) ^ part[n - 1:]
                inner = ~space[1:len(gram) + 1] if n < 4 else ~(space[1:len(gram) + 1] | space[2:len(gram) + 2])
                inner[:max(seen - n + 1, 0)] = False
                places = (gram[inner] * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
                out[row] += np.bincount(places, minlength=_SIZE)
    return out


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    counts = _counts(texts)
    seen = counts > 0
    counts[seen] = 1 + np.log(counts[seen])
    counts *= idf
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """At most ``clusters`` centres of length 1 and the nearest centre of each vector.
    The search starts from vectors spread evenly from the most to the least typical."""
    typical = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")
    centres = vectors[typical[(np.arange(clusters) * 2 + 1) * len(vectors) // (2 * clusters)]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, (vectors @ centres.T).argmax(axis=1)


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        clusters: int = 4, per_language: int = 1000, allowance: float = 0.1) -> Centroids:
    """Learn from rows with a language. N-gram frequencies come from all of them; centroids
    from about ``per_language`` texts of each language, chosen by a hash of the id. A text is
    accepted down to ``1 - allowance`` times the lowest cosine of a centroid's own texts."""
    tx.small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).cast("string").alias("_lang"),
                       F.col(text_col).alias("_text")).where("_lang IS NOT NULL AND _text IS NOT NULL")

    def presence(batch):
        texts = batch.column(0).filter(pa.array(_has_letter(batch.column(0))))
        return np.append((_counts(texts) > 0).sum(axis=0), len(texts))

    found = summed(docs.select("_text"), _SIZE + 1, presence)
    idf = (np.log((found[-1] + 1) / (found[:-1] + 1)) + 1).astype(np.float32)
    many = docs.groupBy("_lang").count()
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = (docs.where("_id IS NOT NULL").join(F.broadcast(many), "_lang")
              .where(place * F.col("count") < per_language).dropDuplicates(["_lang", "_id"]))

    def vectors(batches):
        for batch in batches:
            batch = batch.filter(pa.array(_has_letter(batch.column(1))))
            rows = [v.tobytes() for v in _vectors(batch.column(1), idf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "v"])

    def centres(table):
        rows = np.frombuffer(b"".join(table["v"].to_pylist()), np.float32).reshape(-1, _SIZE)
        found, nearest = clustered(rows, clusters)
        like = np.einsum("ij,ij->i", rows, found[nearest])
        reach = [float(like[nearest == k].min(initial=1)) * (1 - allowance) for k in range(len(found))]
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "v": [v.tobytes() for v in found],
                         "reach": reach})

    learnt = (sample.select("_lang", "_text").mapInArrow(vectors, "lang string, v binary").groupBy("lang")
              .applyInArrow(centres, "lang string, v binary, reach double").orderBy("lang", "v").collect())
    return Centroids(idf, np.frombuffer(b"".join(r.v for r in learnt), np.float32).reshape(-1, _SIZE),
                     [r.lang for r in learnt], np.array([r.reach for r in learnt]))


def predict(docs: DataFrame, centroids: Centroids, text_col: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with ``language`` (null where there is none),
    ``score``, the cosine with the nearest centroid, and ``rejected``."""
    known = docs.sparkSession.sparkContext.broadcast(centroids)

    def make(texts):
        idf, centres, languages, reach = known.value
        letters = _has_letter(texts)
        if not languages:
            return {"language": pa.nulls(len(texts), pa.string()), "score": np.zeros(len(texts)), "rejected": letters}
        nearest, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for a in range(0, len(texts), 64):
            like = _vectors(texts[a:a + 64], idf) @ centres.T
            nearest[a:a + 64], score[a:a + 64] = like.argmax(axis=1), like.max(axis=1)
        score = np.where(letters, np.clip(score, 0, 1), 0)
        return {"language": pa.array(np.array(languages, object)[nearest], pa.string(), mask=~letters),
                "score": score, "rejected": letters & (score < reach[nearest])}

    return tx.with_columns(docs, text_col, [T.StructField("language", T.StringType()), T.StructField(
        "score", T.DoubleType()), T.StructField("rejected", T.BooleanType())], make, keep)
