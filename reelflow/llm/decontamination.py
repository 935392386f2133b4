"""Find passages of test questions and answers in documents.

Test items and documents are reduced to lower-cased words of letters, digits and
non-ASCII characters. All windows of ``width`` consecutive item words (an item with
fewer is one window) go into an Aho-Corasick automaton whose symbols are whole words,
and each document runs through it once. Hits are reported as spans of the original
text.

The automaton is broadcast. It holds at most about ``block_bytes`` of item text; a larger
set of items is dealt to several automata by hash, which the documents pass one after
the other in the same tasks. Null and empty texts have no words: such an item is never
found, such a document has no hits. Repeated items count once, by their id; an item
without an id marks words but isn't listed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm import text as tx

_SPAN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "end", "first_word", "words")])
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("items", T.ArrayType(T.StringType())),
          T.StructField("passages", T.ArrayType(_SPAN))]

_ARROW_SPANS = pa.list_(pa.struct([(f.name, pa.int64()) for f in _SPAN]))


def _symbols(ids: np.ndarray) -> np.ndarray:
    """Code points for word numbers from 0 (an unknown word), past the surrogates."""
    return (ids + 0x800 * (ids >= 0xD800)).astype("<u4")


def _automaton(items: list, width: int) -> tuple[np.ndarray, ahocorasick.Automaton | None]:
    """Sorted hashes of the item words, and the automaton over their numbers from 1;
    a pattern's value is its length and the items that hold it."""
    tokens = tx.tokenise(pa.array([text for _, text in items], pa.string()), tx.letters_alphabet())
    vocabulary, ids = np.unique(tx.token_hashes(tokens), return_inverse=True)
    line = _symbols(ids + 1).tobytes().decode("utf-32-le")
    holders: dict[str, set] = {}
    for (item, _), a, b in zip(items, tokens.splits, tokens.splits[1:]):
        for k in range(a, max(b - width, a) + 1):
            if b > a:
                holders.setdefault(line[k:min(k + width, b)], set()).add(item)
    found = ahocorasick.Automaton()
    for pattern, names in holders.items():
        found.add_word(pattern, (len(pattern), sorted(names - {None})))
    if holders:
        found.make_automaton()
    return vocabulary, found if holders else None


def _spans(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> list[dict]:
    """Runs of hit words, with their bounds as characters of the text."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]]),
             "first_word": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "item_id",
                  item_text_col: str = "text", width: int = 13, keep: list[str] | None = None,
                  block_bytes: int = 500_000) -> DataFrame:
    """The columns ``keep`` (all by default) of each document with ``n_words``, ``n_hit``
    (words in a window that occurs), ``items`` (sorted ids of the items found) and
    ``passages`` (spans of hit words)."""
    spark = docs.sparkSession
    items = items.select(F.col(id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
                         ).where(F.length("text") > 0)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    wanted = list(docs.columns) if keep is None else keep
    out = docs
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        known = spark.sparkContext.broadcast(_automaton([tuple(r) for r in chosen.collect()], width))

        def make(texts, before=None, earlier=None, known=known):
            vocabulary, automaton = known.value
            tokens = tx.tokenise(texts, tx.letters_alphabet())
            hashes = tx.token_hashes(tokens)
            at = np.searchsorted(vocabulary, hashes)
            at[at == len(vocabulary)] = 0
            ids = np.where(vocabulary[at] == hashes, at + 1, 0) if len(vocabulary) else 0 * at
            line = _symbols(ids).tobytes().decode("utf-32-le")
            made = {"n_words": np.diff(tokens.splits), "n_hit": [], "items": [], "passages": []}
            for row, (a, b) in enumerate(zip(tokens.splits.tolist(), tokens.splits[1:].tolist())):
                hits = [*automaton.iter(line[a:b])] if automaton and b > a else []
                spans = before[row].as_py() if before else []
                names = {*earlier[row].as_py()} if earlier else set()
                if hits:
                    hit = np.zeros(b - a, np.int8)
                    for span in spans:
                        hit[span["first_word"]:span["first_word"] + span["words"]] = 1
                    for end, (length, holders) in hits:
                        hit[end + 1 - length:end + 1] = 1
                        names.update(holders)
                    low, high = tokens.rows[row:row + 2]
                    spans = _spans(hit, tokens.starts[a:b] - low, tokens.ends[a:b] - low,
                                   tokens.data[low:high])
                made["n_hit"].append(sum(x["words"] for x in spans))
                made["items"].append(sorted(names))
                made["passages"].append(spans)
            return made | {"n_hit": pa.array(made["n_hit"], pa.int64()),
                           "items": pa.array(made["items"], pa.list_(pa.string())),
                           "passages": pa.array(made["passages"], _ARROW_SPANS)}

        last = block == blocks - 1
        out = tx.with_columns(out, text_col, FIELDS, make, wanted if last else [*wanted, text_col],
                              also=("passages", "items") if block else ())
    return out


def contaminated(one_in: int = 20) -> Column:
    """True where at least one in ``one_in`` of a document's words is hit."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
