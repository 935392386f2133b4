"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

Texts are dealt to shards that are scanned in a cycle. Every scan counts phrases of all
lengths that are active: words from the first scan on, and a longer phrase from the scan
after both of its parts, the phrase without its last and without its first word, have
reached the threshold. A phrase is counted for one full cycle, so its count is exact
whenever it began. A phrase with ``least`` occurrences has at least its even share of them
in some shard, so that share, reached in one scan, is the threshold that activates.

Which scan a phrase reached it in is kept in a table of fixed size, indexed by a hash, that
every scan gets. Phrases that meet in one place of the table only cause others to be counted
needlessly. All counts stay in Spark tables, so neither the vocabulary nor the number of
phrases has a bound.

Phrases and words are counted for each language by itself; phrases stay within pieces
between punctuation marks and line ends. They are told apart by 63-bit hashes. Null texts
are empty, a null language is ``und``, and repeated rows count each for itself.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm import text as tx
from reelflow.session import checkpoint_dir

_LONGEST = np.int64(-1 << 63)  # the sign marks phrases of full length, which activate no other
_BITMAP = 1 << 15  # bits in one row of Spark's bitmap functions
_KEPT = 2_000_000  # phrases that a task remembers having spelled
_DRAWN = 5  # occurrences of a phrase that are spelled at first, at least on average
_STEP = 4  # phrases whose counts differ by less than this factor are drawn alike
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"


def _alphabet() -> tuple[tx.Alphabet, np.ndarray]:
    alphabet = tx.words_alphabet()
    kind = np.ones(256, np.uint8)
    kind[list(b" \t" + _PIECE_ENDS)] = 0
    return alphabet._replace(kind=kind), np.isin(np.arange(256), list(_PIECE_ENDS))


_WORDS, _ENDS = _alphabet()


class Words(NamedTuple):
    """``hashes`` of all words of a batch; ``piece``: a number for the piece each is in;
    ``row``: the text it is in; ``language``: a hash for each word."""

    tokens: tx.Tokens
    hashes: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    language: np.ndarray


def _words(batch: pa.RecordBatch) -> Words:
    """The words of a batch with the columns _text and _language."""
    tokens = tx.tokenise(batch.column("_text"), _WORDS)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(tokens.splits))
    ends = np.cumsum(_ENDS[tokens.data])[tokens.starts] if len(rows) else rows
    languages = batch.column("_language").to_numpy().view(np.uint64)
    return Words(tokens, tx.token_hashes(tokens), ends + rows, rows, languages[rows])


def _keys(words: Words, at: np.ndarray, length: int, longest: int) -> np.ndarray:
    """The key of the phrase of ``length`` words at each of the positions ``at``."""
    key = words.language[at]
    for i in range(length):
        key = tx.mix(key * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at + i])
    key = (key >> np.uint64(1)).view(np.int64)
    return key | _LONGEST if length == longest else key


def _active(words: Words, table: np.ndarray, longest: int
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2: the length, positions of phrases whose parts have all reached
    the threshold, the phrases' keys, and the scan in which the last part did."""
    size = len(table) - 1
    at = np.arange(len(words.hashes))
    reached = table[_keys(words, at, 1, longest) & size]
    for length in range(2, longest + 1):
        follows = np.flatnonzero((at[1:] == at[:-1] + 1) & (reached[1:] > 0) & (reached[:-1] > 0))
        begin = at[follows]
        whole = words.piece[begin] == words.piece[begin + length - 1]
        follows, at = follows[whole], begin[whole]
        since = np.maximum(reached[follows], reached[follows + 1])
        keys = _keys(words, at, length, longest)
        yield length, at, keys, since
        reached = table[keys & size]
        reached = np.where(reached > 0, np.maximum(reached, since), 0)


def _packed(texts: DataFrame, table: np.ndarray) -> Broadcast:
    """The table for all tasks; most of it is empty, so it travels compressed."""
    return texts.sparkSession.sparkContext.broadcast(zlib.compress(table, 1))


def _unpacked(table: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table.value), np.uint8)


def _scan(shard: DataFrame, step: int, shards: int, table: Broadcast, longest: int) -> DataFrame:
    """Counts (key, n) of the phrases that are active in a scan. The key of an empty phrase
    stands for all words of a language."""
    def run(batches):
        totals: dict[int, int] = {}
        reached = _unpacked(table)

        def keys():
            for batch in batches:
                words = _words(batch)
                if step <= shards:
                    for language, n in zip(*np.unique(words.language, return_counts=True)):
                        totals[language] = totals.get(language, 0) + int(n)
                    yield _keys(words, np.arange(len(words.hashes)), 1, longest)
                for _, _, found, since in _active(words, reached, longest):
                    yield found[step <= since.astype(np.int64) + shards]

        for key, n in tx.key_counts(keys()):
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])
        empty = (np.array([*totals], np.uint64) >> np.uint64(1)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(empty), pa.array([*totals.values()], pa.int64())],
                                         names=["key", "n"])

    return shard.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _marked(keys: DataFrame, bits: int, level: Column | None = None) -> np.ndarray:
    """The highest ``level``, or else 1, of the keys that fall on each place of a table of
    2^bits, 0 without any; the driver gets a bit for each place and level."""
    place = F.col("key").bitwiseAND((1 << bits) - 1)
    level = F.lit(1) if level is None else level
    rows = keys.groupBy(level.alias("level"), F.shiftright(place, 15).alias("row")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(_BITMAP - 1)).alias("bits")).collect()
    out = np.zeros(1 << bits, np.uint8)
    for row in rows:
        part = out[row.row * _BITMAP:(row.row + 1) * _BITMAP]
        found = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")[:len(part)]
        np.maximum(part, found * np.uint8(row.level), out=part)
    return out


def count_phrases(texts: DataFrame, longest: int, least: int, shards: int, table_bits: int) -> DataFrame:
    """Rows (key, n) of all phrases with at least ``least`` occurrences in ``texts`` (_text,
    _language, _shard), and of each language's empty phrase."""
    table = np.zeros(1 << table_bits, np.uint8)
    counted: list[DataFrame] = []
    last = 0  # the latest scan in which a phrase reached the threshold
    while len(counted) < last + shards:
        step = len(counted) + 1
        known = _packed(texts, table)
        shard = texts.where(F.col("_shard") == step % shards).select("_text", "_language")
        counted.append(tx.stored(_scan(shard, step, shards, known, longest)))
        reached = _marked(counted[-1].where((F.col("n") >= -(-least // shards)) & (F.col("key") >= 0)), table_bits)
        if (new := (reached > 0) & (table == 0)).any():
            table, last = np.where(new, np.uint8(step), table), step
        known.destroy()
    total = reduce(DataFrame.unionAll, counted).groupBy("key").agg(F.sum("n").alias("n"))
    return tx.stored(total.where(F.col("n") >= least))


def _spelled(texts: DataFrame, known: Broadcast, wanted: Broadcast, least: int, longest: int) -> DataFrame:
    """Rows (key, lang, phrase, first, rest) for phrases of two words or more that ``wanted``
    marks; ``known`` marks all that were counted. ``first`` and ``rest``: keys of the two parts
    for a cut after each word but the last. Some rows are of other phrases, or repeated.

    Where the mark is 1, every task spells the phrase. From 2 on it stands for the phrase's
    count, and only about as many occurrences as _DRAWN are picked from all texts."""
    chances = np.minimum(1, np.append([0, 1], _DRAWN / (least * float(_STEP) ** np.arange(254))))

    def run(batches):
        done, marked, picked = np.zeros(0, np.int64), _unpacked(known), _unpacked(wanted)
        for batch in batches:
            words = _words(batch)
            data = words.tokens.data.tobytes()
            rows = tx.mix(batch.column("_row").to_numpy().astype(np.uint64))
            for length, at, keys, _ in _active(words, marked, longest):
                draws = tx.mix(rows[words.row[at]] + at.astype(np.uint64)) / 2.0 ** 64
                counted = draws < chances[picked[keys & (len(picked) - 1)]]
                keys, first = np.unique(keys[counted], return_index=True)
                new = ~np.isin(keys, done)
                keys, at = keys[new], at[counted][first[new]]
                done = np.concatenate([done, keys]) if len(done) < _KEPT else keys
                spans = zip(words.tokens.starts[at].tolist(), words.tokens.ends[at + length - 1].tolist())
                cuts = np.arange(len(at) + 1, dtype=np.int32) * (length - 1)
                parts = ([_keys(words, at, k, longest) for k in range(1, length)],
                         [_keys(words, at + k, length - k, longest) for k in range(1, length)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column("_lang").take(pa.array(words.row[at])),
                     pa.array([b" ".join(data[a:b].split()).decode() for a, b in spans], pa.string()),
                     *(pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.stack(p, axis=1).ravel())) for p in parts)],
                    names=["key", "lang", "phrase", "first", "rest"])

    return texts.select("_text", "_language", "_lang", "_row").mapInArrow(
        run, "key long, lang string, phrase string, first array<long>, rest array<long>")


def spell(texts: DataFrame, counts: DataFrame, least: int, longest: int, table_bits: int) -> DataFrame:
    """One row (key, lang, phrase, first, rest, a) for each phrase of two words or more in
    ``counts``, where ``a`` is its count (see :func:`_spelled`).

    A frequent phrase occurs in most tasks. So a few of its occurrences are spelled first, and
    then, wherever they occur, the few phrases of which none was picked."""
    known = _packed(texts, _marked(counts, table_bits))
    level = 2 + F.floor(F.log(float(_STEP), F.col("n") / least)).cast("int")
    found, left = None, counts
    for marks in (level, None):
        wanted = _packed(texts, _marked(left, table_bits, marks))
        rows = tx.stored(_spelled(texts, known, wanted, least, longest).dropDuplicates(["key"]).join(
            left.withColumnRenamed("n", "a"), "key"))
        found = rows if found is None else found.unionAll(rows)
        left = counts.join(rows.select("key"), "key", "left_anti")
        wanted.destroy()
    known.destroy()
    return found


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5,
                 least: int = 100, most: int = 2000, covered: int = 100, shards: int = 4,
                 table_bits: int = 24) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of each language.

    Cutting a phrase in two gives floor(1000 a n / (l r)), where a, l and r count the phrase
    and its parts and n all words; its lowest cut is its ``score``, the first of equal ones.
    A phrase goes if a longer one around it has at least ``covered`` percent of its
    occurrences. Returns lang, rank, phrase, a, l, r, n and score; equal scores are ranked by
    a, then by the phrase.
    """
    spark = docs.sparkSession
    tx.small_batches(spark)
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    path = f"{checkpoint_dir(spark).rstrip('/')}/phrases-{uuid.uuid4().hex}"
    docs.select(F.col(text_col).alias("_text"), language.alias("_lang"), F.xxhash64(language).alias("_language"),
                F.monotonically_increasing_id().alias("_row")).withColumn(
        "_shard", (F.col("_row") % shards).cast("int")).write.partitionBy("_shard").parquet(path)
    texts = spark.read.schema("_text string, _lang string, _language long, _row long, _shard int").parquet(path)
    counts = count_phrases(texts, longest, least, shards, table_bits)

    of = lambda part, name: counts.select(F.col("key").alias(part), F.col("n").alias(name))
    found = spell(texts, counts, least, longest, table_bits)
    longer = (found.where(F.size("first") > 1)
              .select("a", F.explode(F.array(F.element_at("first", -1), F.element_at("rest", 1))).alias("key"))
              .groupBy("key").agg(F.max("a").alias("longer")))
    open_ = found.join(longer, "key", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    words = found.select("lang").distinct().withColumn("_empty", F.shiftrightunsigned(F.xxhash64("lang"), 1)).join(
        of("_empty", "n"), "_empty").drop("_empty")
    cuts = (open_.select("key", "lang", "phrase", "a", F.posexplode(F.arrays_zip("first", "rest")).alias("cut", "part"))
            .select("*", "part.*").join(of("first", "l"), "first").join(of("rest", "r"), "rest").join(words, "lang")
            .withColumn("score", F.expr("CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))"
                                        " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")))
    scored = cuts.groupBy("key", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_low"))
    scored = scored.select("lang", "phrase", "a", "_low.l", "_low.r", "n", "_low.score", "key")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every part of a language first, so that no task ranks all of a language.
    part = Window.partitionBy("lang", F.pmod("key", F.lit(1024))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
