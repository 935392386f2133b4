"""Language-model scores from a probabilistic suffix tree over words.

The tree's root holds the count of every word of the training texts. A deeper
state is a context of one or more words whose next-word distribution differs from that
of its longest proper suffix by at least ``min_evidence`` nats over all its occurrences.
A token is scored in the longest suffix of its history that is a state; absolute
discounting gives part of each state's mass to its own suffix state, so every
distribution sums to 1.

Contexts are kept in two places. Common ones are counted level by level, and their states
are broadcast: only 1 / min_share sequences a level can make up ``min_share`` of the tokens.
All others, down to two occurrences and however many there are, are counted where they
are scored: every token goes once to the task that has all occurrences of the shortest
rare suffix of its history, and with them those of the longer contexts. So the tree grows
with the corpus, and no task gets more than a bounded share of it for one context.

Words below ``min_share`` have one probability in the root, the mean of theirs; the base
score looks up their counts by a join. Words are told apart by a 64-bit hash. A text is its lower-cased words
between white space and one end token; null is an empty text. Repeated rows are learnt from
as often as they occur, and are scored alike.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm import text as tx

_END = 0  # stands for the end token among word hashes, and before each text
_SMOOTHING = 0.1
_DISCOUNT = 0.75
_COMMON = 20  # a common context has at least this many times the occurrences that a follower needs
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A token after a rare context: hashes of the context, of the token and of the words before
# the context, the token's chance in the states so far, and whether it is learnt from.
_SPOT = np.dtype([("context", "<u8"), ("word", "<u4"), ("before", "<u4", (1,)), ("chance", "<f8"), ("learnt", "?")])
_SENT = {"context": 6, "word": 3, "before": 3}  # bytes of each hash that travel
_STEPS = 2000  # chances travel as logarithms in steps of 1/2000


class Level(NamedTuple):
    """Frequent sequences of one length. ``keys``: index of the sequence without its
    last word times the number of frequent words, plus that word's index, sorted.
    ``share``: discounted probability of the last word after the others.
    ``back``: mass left to the suffix state, or NaN where the sequence is no state.
    ``common``: whether the sequence, as a context, is judged here."""

    keys: np.ndarray
    share: np.ndarray
    back: np.ndarray
    common: np.ndarray


class SuffixTree(NamedTuple):
    """``vocabulary``: a row (word, n) for each training word. ``words``, ``chance``:
    the frequent ones and their smoothed probabilities. ``levels``: sequences of one
    word, two words and so on."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    chance: np.ndarray
    levels: list[Level]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1, np.int64)
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return np.where(sorted_keys[at] == keys, at, -1)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a batch, each text between two end tokens, and where texts
    begin (the last entry is the length)."""
    tokens = tx.tokenise(texts, tx.words_alphabet())
    hashes = tx.token_hashes(tokens).view(np.int64)
    hashes[hashes == _END] = 1
    rows = np.arange(len(texts) + 1)
    out = np.full(len(hashes) + 2 * len(texts), _END, np.int64)
    at = np.repeat(rows[:-1], np.diff(tokens.splits))
    out[np.arange(len(hashes)) + 2 * at + 1] = hashes
    return out, tokens.splits + 2 * rows


def _grams(seq: np.ndarray, begins: np.ndarray, words: np.ndarray, keys: list[np.ndarray]):
    """For each length, the index of the frequent sequence that ends at each token,
    or -1; then the keys of candidates one word longer, all of whose parts are
    frequent."""
    found = [_find(words, seq)]
    for known in [*keys, None]:
        last = found[-1]
        ok = (last[:-1] >= 0) & (last[1:] >= 0)
        ok[begins[1:-1] - 1] = False
        at = np.flatnonzero(ok)
        candidates = last[at] * len(words) + found[0][at + 1]
        if known is None:
            return found, candidates
        longer = np.full(len(seq), -1, np.int64)
        longer[at + 1] = _find(known, candidates)
        found.append(longer)


def _counted(docs: DataFrame, text_col: str, keys_of) -> DataFrame:
    """How often each key that ``keys_of`` makes of a batch of texts occurs."""
    def run(batches):
        for key, n in tx.key_counts(keys_of(b.column(0)) for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["word", "n"])

    tx.small_batches(docs.sparkSession)
    return (docs.select(text_col).mapInArrow(run, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    keys, n = (table[c].to_numpy() for c in ("word", "n"))
    order = np.argsort(keys)
    return keys[order], n[order]


def fit(docs: DataFrame, text_col: str = "text", contexts: int = 2,
        min_share: float = 2e-7, min_evidence: float = 8.0) -> SuffixTree:
    """Learn a tree from all texts; contexts have up to ``contexts`` words."""
    spark = docs.sparkSession

    def words_of(texts):
        seq, begins = _sequence(texts)
        return np.delete(seq, begins[:-1])

    vocabulary = tx.stored(_counted(docs, text_col, words_of))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2, int(np.ceil(min_share * total)))
    words, n = _collected(vocabulary.where(F.col("n") >= least))
    keys, counts = [], [n]
    for _ in range(contexts):
        so_far = spark.sparkContext.broadcast((words, keys))
        longer = _counted(docs, text_col, lambda texts, known=so_far: _grams(
            *_sequence(texts), *known.value)[1])
        k, n = _collected(longer.where(F.col("n") >= least))
        keys, counts = [*keys, k], [*counts, n]
    chance = (counts[0] + _SMOOTHING) / (total + _SMOOTHING * (distinct + 1))
    return SuffixTree(vocabulary, total, distinct, words, chance,
                      _states(words, keys, counts, total, min_evidence, _COMMON * least))


def _states(words: np.ndarray, keys: list[np.ndarray], counts: list[np.ndarray], total: int,
            min_evidence: float, common: int) -> list[Level]:
    """Choose the states among frequent sequences and smooth their distributions."""
    size = max(len(words), 1)
    ratio = [counts[0] / max(total, 1)]  # of the last word after the others
    suffix = [np.zeros(len(words), np.int64)]
    kept = []
    for k, key in enumerate(keys):
        before, last = key // size, key % size
        shorter = last if k == 0 else _find(keys[k - 1], suffix[k][before] * size + last)
        ratio.append(counts[k + 1] / counts[k][before])
        expected = ratio[k][shorter]
        gain = np.bincount(before, counts[k + 1] * np.log(ratio[-1] / expected), len(counts[k]))
        rest, other = (np.maximum(1 - np.bincount(before, p, len(counts[k])), 1e-9)
                       for p in (ratio[-1], expected))
        gain = gain + counts[k] * rest * np.log(rest / other)
        kept.append((gain >= min_evidence) & (counts[k] >= common) & (np.bincount(before, minlength=len(gain)) > 0))
        suffix.append(shorter)
    for k in range(len(kept) - 1, 0, -1):  # a state's suffixes are states too
        kept[k - 1][suffix[k][kept[k]]] = True
    out = []
    for k, n in enumerate(counts):
        back = np.full(len(n), np.nan)
        if k < len(keys):
            before = keys[k] // size
            given = np.bincount(before, counts[k + 1] - _DISCOUNT, len(n))
            back = np.where(kept[k], 1 - given / n, np.nan)
        share = (n - _DISCOUNT) / counts[k - 1][keys[k - 1] // size] if k else ratio[0]
        out.append(Level(keys[k - 1] if k else words, share, back, n >= common))
    return out


def _chances(seq: np.ndarray, begins: np.ndarray, tree: tuple) -> tuple[np.ndarray, ...]:
    """For each token: its chance by word frequency (1 for a rare word), its chance in the
    common states, whether it is a rare word, and the length of the shortest rare suffix of
    its history (0 if there is none)."""
    words, chance, other, levels = tree
    found, _ = _grams(seq, begins, words, [x.keys for x in levels[1:]])
    rare = found[0] < 0
    base = np.ones(len(seq))
    base[~rare] = chance[found[0][~rare]]
    p = np.where(rare, other, base)
    for level, longer, context, whole in zip(levels, levels[1:], found, found[1:]):
        at = np.flatnonzero(context[:-1] >= 0) + 1
        back = level.back[context[at - 1]]
        at, back = at[back == back], back[back == back]
        p[at] *= back
        seen = at[whole[at] >= 0]
        p[seen] += longer.share[whole[seen]]
    p[begins[:-1]] = base[begins[:-1]] = 1
    rare[begins[:-1]] = False
    place = np.arange(len(seq)) - np.repeat(begins[:-1], np.diff(begins))
    shortest, common = np.zeros(len(seq), np.int64), np.ones(len(seq), bool)
    for k, (level, context) in enumerate(zip(levels, found), 1):
        common &= place >= k
        is_common = np.append(level.common, False)[np.append(-1, context[:-1])]
        shortest[common & ~is_common] = k
        common &= is_common
    return base, p, rare, shortest


def _spots(seq: np.ndarray, begins: np.ndarray, p: np.ndarray, shortest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that follow a rare context, and the text each is in."""
    at = np.flatnonzero(shortest)
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[at]
    hashes, length = seq.view(np.uint64), shortest[at]
    context = tx.mix(hashes[at - 1])
    for k in range(2, int(length.max(initial=0)) + 1):
        longer = length >= k
        context[longer] = tx.mix(context[longer] * _MULTIPLIER + hashes[at[longer] - k])
    out = np.zeros(len(at), _SPOT)
    out["context"], out["word"], out["chance"] = context, hashes[at] >> np.uint64(32), p[at]
    for k in range(out["before"].shape[1]):  # before a text there are only end tokens
        out["before"][:, k] = hashes[np.maximum(at - length - 1 - k, begins[row])] >> np.uint64(32)
    return out, row


def pack(spots: np.ndarray) -> np.ndarray:
    """A row of bytes for each token; ``learnt`` stays behind."""
    hashes = [np.ascontiguousarray(spots[f]).view(np.uint8).reshape(len(spots), _SPOT[f].itemsize)[:, :n]
              for f, n in _SENT.items()]
    chance = np.rint(-_STEPS * np.log(spots["chance"])).clip(0, 65535).astype("<u2")
    return np.hstack([*hashes, chance.view(np.uint8).reshape(len(spots), 2)])


def unpack(data: bytes) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(-1, sum(_SENT.values()) + 2)
    out, at = np.zeros(len(rows), _SPOT), 0
    for f, n in _SENT.items():
        whole = np.zeros((len(rows), _SPOT[f].itemsize), np.uint8)
        whole[:, :n] = rows[:, at:at + n]
        out[f] = whole.view(_SPOT[f].base).reshape(out[f].shape)
        at += n
    out["chance"] = np.exp(np.ascontiguousarray(rows[:, at:]).view("<u2")[:, 0] / -_STEPS)
    return out


def rare_states(spots: np.ndarray, min_evidence: float) -> np.ndarray:
    """The chance of each token once rare contexts that pass the divergence test are states.
    All tokens after a context must be among ``spots``."""
    p = spots["chance"].copy()
    context = spots["context"]
    for k in range(spots["before"].shape[1] + 1):
        if k:
            context = tx.mix(context * _MULTIPLIER + spots["before"][:, k - 1])
        order = np.lexsort((spots["word"], context))
        c, w, learnt, old = context[order], spots["word"][order], spots["learnt"][order], p[order]
        first = np.append(True, c[1:] != c[:-1])[:len(c)]
        begins = first | np.append(True, w[1:] != w[:-1])[:len(c)]
        state, pair = np.cumsum(first) - 1, np.cumsum(begins) - 1
        n, seen = np.bincount(state, learnt), np.bincount(pair, learnt)
        given = np.where(seen >= 2, seen - _DISCOUNT, 0) / np.maximum(n, 1)[state[begins]]
        back = 1 - np.bincount(state[begins], given, len(n))
        new = given[pair] + back[state] * old
        kept = np.bincount(state, learnt * np.log(new / old)) >= min_evidence
        p[order] = np.where(kept[state], new, old)
    return p


def _gains(docs: DataFrame, text_col: str, tree, learn: Column, parts: int, min_evidence: float) -> DataFrame:
    """Rows (_text, _gain): what rare states add to the score of all copies of a text together."""
    def send(batches):
        for batch in chain.from_iterable(tx.slices(b, 0) for b in batches):
            seq, begins = _sequence(batch.column(0))
            _, p, _, shortest = _chances(seq, begins, tree.value)
            spots, row = _spots(seq, begins, p, shortest)
            part = ((spots["context"] >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            part, row = part[order], row[order]
            # Tokens of one text and part follow each other; the text is named once for all.
            runs = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (row[1:] != row[:-1]))[:len(part)])
            first = np.flatnonzero(np.append(True, part[runs][1:] != part[runs][:-1])[:len(runs)])
            ends = np.append(runs[first], len(part)) * (sum(_SENT.values()) + 2)
            lists = pa.array(np.append(first, len(runs)), pa.int32())
            texts = pa.array(row[runs])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[runs[first]].astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(first), [
                     None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pack(spots[order]).tobytes())]),
                 pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(runs, len(part))), pa.int32())),
                 *(pa.ListArray.from_arrays(lists, batch.column(c).take(texts)) for c in (1, 2))],
                names=["part", "spots", "many", "texts", "learnt"])

    def judge(batches):
        held = [b for b in batches if b.num_rows]
        column = lambda name: np.concatenate([b.column(name).flatten().to_numpy(False) for b in held])
        if held:
            many = column("many")
            spots = unpack(b"".join(x.as_buffer() for b in held for x in b.column("spots")))
            spots["learnt"] = np.repeat(column("learnt"), many)
            gain = np.log10(rare_states(spots, min_evidence) / spots["chance"])
            texts, at = np.unique(column("texts"), return_inverse=True)
            total = np.bincount(np.repeat(at, many), gain, len(texts))
            yield pa.RecordBatch.from_arrays([pa.array(texts[total != 0]), pa.array(total[total != 0])],
                                             names=["_text", "_gain"])

    sent = docs.select(text_col, _text_key(text_col), F.coalesce(learn, F.lit(False)).alias("_learn")).mapInArrow(
        send, "part int, spots binary, many array<int>, texts array<long>, learnt array<boolean>")
    return sent.repartitionById(parts, F.col("part")).mapInArrow(judge, "_text long, _gain double").groupBy(
        "_text").agg(F.sum("_gain").alias("_gain"))


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("_text")


def score(docs: DataFrame, tree: SuffixTree, text_col: str = "text", keep: list[str] | None = None,
          learn: Column | None = None, min_evidence: float = 8.0, part_tokens: int = 1 << 21) -> DataFrame:
    """The columns ``keep`` (all by default) of each row, with ``n_tokens``, ``n_known``
    (tokens seen in training), ``base_score`` (log10 probability by smoothed word
    frequencies) and ``score`` (log10 probability by the tree).

    ``learn`` tells which rows of ``docs`` the tree was fitted on: rare contexts are learnt
    from them. Without it only the common contexts are used."""
    frequent = float(tree.chance.sum())
    other = max(1 - frequent, 1e-12) / (tree.distinct + 1 - len(tree.words))
    known = docs.sparkSession.sparkContext.broadcast((tree.words, tree.chance, other, tree.levels))

    def make(texts):
        seq, begins = _sequence(texts)
        base, p, rare, _ = _chances(seq, begins, known.value)
        first = begins[:-1]
        sums = [np.add.reduceat(np.log10(x), first) if len(first) else np.zeros(0) for x in (base, p)]
        splits = np.concatenate([[0], np.cumsum(rare)])[begins]
        return {"n_tokens": np.diff(begins) - 1, "base_score": sums[0], "score": sums[1],
                "_rare": pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(seq[rare]))}

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
              T.StructField("score", T.DoubleType()), T.StructField("_rare", T.ArrayType(T.LongType()))]
    names = ["n_tokens", "n_known", "base_score", "score", "_rare", "_row", "_text"]
    keep = [c for c in tx.without(docs, names) if keep is None or c in keep]
    carried = docs.select(*keep, *({text_col} - {*keep}), F.monotonically_increasing_id().alias("_row"),
                          _text_key(text_col))
    scored = tx.stored(tx.with_columns(carried, text_col, fields, make, [*keep, "_row", "_text"]))
    # The other words: all count as unseen, and those found in the vocabulary add the difference.
    unseen = float(np.log10(_SMOOTHING))
    least = tree.vocabulary.join(scored.select("_row", F.explode("_rare").alias("word")), "word")
    more = least.groupBy("_row").agg(F.count("*").alias("_seen"),
                                     F.sum(F.log10(F.col("n") + _SMOOTHING) - unseen).alias("_more"))
    n_rare = F.size("_rare")
    total = float(np.log10(tree.tokens + _SMOOTHING * (tree.distinct + 1)))
    rest = n_rare * F.lit(unseen - total) + F.coalesce("_more", F.lit(0.0))
    if learn is None:
        deeper = scored.select("_row", F.lit(0.0).alias("_gain"))
    else:
        tokens = scored.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
        gains = _gains(docs, text_col, known, learn, max(1, -(-tokens // part_tokens)), min_evidence)
        copies = scored.groupBy("_text").agg(F.count("*").alias("_copies"))
        gains = gains.join(copies, "_text").select("_text", (F.col("_gain") / F.col("_copies")).alias("_gain"))
        deeper = scored.select("_row", "_text").join(gains, "_text").select("_row", "_gain")
    return scored.join(more, "_row", "left").join(deeper, "_row", "left").select(
        *keep, "n_tokens",
        (F.col("n_tokens") - n_rare + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        (F.col("base_score") + rest).alias("base_score"),
        (F.col("score") + F.coalesce("_gain", F.lit(0.0))).alias("score"))
