"""Tokens of Arrow string columns, found with whole-batch numpy operations,
and small helpers that the corpus operators share.

A byte table gives every byte of the UTF-8 text a class and, where letters are
lower-cased, a new value. As each byte maps to one byte, token positions in the
mapped text are positions in the original.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelflow.session import checkpoint_dir

# Rows handed to Python at a time; bounds a worker's memory when texts are long.
BATCH_ROWS = 500
_WHITESPACE = b" \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15


class Alphabet(NamedTuple):
    """``mapped[b]`` replaces byte b; ``kind[b]`` is 0 between tokens, and a
    token is a longest run of bytes of one other kind."""

    mapped: np.ndarray
    kind: np.ndarray


class Tokens(NamedTuple):
    """``data``: mapped bytes of a batch; ``starts``/``ends``: byte bounds of
    each token; ``splits``: token i of row r has splits[r] <= i < splits[r+1];
    ``rows``: byte bounds of the texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray
    rows: np.ndarray


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def words_alphabet() -> Alphabet:
    """Lower-cased words between ASCII white space."""
    kind = np.ones(256, np.uint8)
    kind[list(_WHITESPACE)] = 0
    return Alphabet(_lowered(), kind)


def letters_alphabet() -> Alphabet:
    """Lower-cased words of ASCII letters, digits and all non-ASCII characters."""
    kind = np.zeros(256, np.uint8)
    kind[128:] = kind[48:58] = kind[65:91] = kind[97:123] = 1
    return Alphabet(_lowered(), kind)


def shapes_alphabet() -> Alphabet:
    """As ``letters_alphabet``, with runs of punctuation as tokens of their own."""
    mapped, kind = letters_alphabet()
    kind[(kind == 0) & (words_alphabet().kind == 1)] = 2
    return Alphabet(mapped, kind)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def tokenise(texts: pa.Array, alphabet: Alphabet) -> Tokens:
    data, rows = text_bytes(texts)
    kind = alphabet.kind[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[rows] = True
    cuts = np.flatnonzero(change)
    inside = np.flatnonzero(kind[cuts[:-1]]) if len(data) else np.zeros(0, np.int64)
    starts = cuts[inside]
    return Tokens(alphabet.mapped[data], starts, cuts[inside + 1] if len(inside) else starts,
                  np.searchsorted(starts, rows), rows)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(n, 1 << 20)
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def token_hashes(tokens: Tokens, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit polynomial hash of each token, the same wherever it occurs.

    Sums of byte times power are cumulated once; a token's hash is the
    difference at its bounds, moved to power 0. Long batches go in blocks of
    whole tokens, so that the power tables stay small.
    """
    out = np.empty(len(tokens.starts), np.uint64)
    first = 0
    while first < len(out):
        base = tokens.starts[first]
        last = max(first + 1, int(np.searchsorted(tokens.ends, base + block, "right")))
        data = tokens.data[base:tokens.ends[last - 1]]
        up, down = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:len(data)], out=total[1:])
        at = tokens.starts[first:last] - base
        out[first:last] = (total[tokens.ends[first:last] - base] - total[at]) * down[at]
        first = last
    return mix(out)


def key_counts(keys: Iterable[np.ndarray], most: int = 2_000_000
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values of many arrays with their counts, merged as long as at
    most about ``most`` values are held; a value may come again later."""
    held, counts, waiting, n = None, None, [], 0

    def merged():
        new, k = np.unique(np.concatenate(waiting), return_counts=True)
        if held is None:
            return new, k
        both, at = np.unique(np.concatenate([held, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, k])).astype(np.int64)

    for a in keys:
        waiting.append(a)
        n += len(a)
        if n >= most:
            held, counts = merged()
            waiting, n = [], 0
            if len(held) >= most:
                yield held, counts
                held = counts = None
    if waiting:
        held, counts = merged()
    if held is not None and len(held):
        yield held, counts


def slices(batch: pa.RecordBatch, text: int, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts, in column number ``text``, have at most about ``most``
    bytes; a longer text gets a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False).astype(np.int64)
    start = total = 0
    if sizes.sum() > most:
        for row, size in enumerate(sizes.tolist()):
            if row > start and total + size > most:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
    yield batch.slice(start)


def without(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Columns of ``df`` whose names differ from ``names`` whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def with_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                 make: Callable[[pa.Array], dict], keep: list[str] | None = None,
                 where: Callable[[dict], np.ndarray] | None = None,
                 also: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` with columns that ``make`` computes from a batch of texts.

    ``keep``: the columns to carry (all by default); one with the name of a new
    column gives way to it. ``where`` gets the new columns and selects rows.
    ``also``: further columns that ``make`` gets after the texts.
    """
    names = [f.name for f in fields]
    kept = [c for c in without(df, names) if keep is None or c in keep]
    inputs = [*kept, *dict.fromkeys(c for c in (text_col, *also) if c not in kept)]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches):
        for batch in chain.from_iterable(map(partial(slices, text=inputs.index(text_col)), batches)):
            made = make(*(batch.column(inputs.index(c)) for c in (text_col, *also)))
            out = pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *(pa.array(made[n]) for n in names)],
                names=[*kept, *names])
            yield out.filter(pa.array(where(made))) if where else out

    small_batches(df.sparkSession)
    return df.select(*(df[f"`{c}`"] for c in inputs)).mapInArrow(run, schema)


def small_batches(spark: SparkSession) -> None:
    """Hand long texts to Python at most ``BATCH_ROWS`` at a time (a session
    setting; it changes memory use only)."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints and read
    back: later steps don't repeat its work, and it outlives lost executors."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
