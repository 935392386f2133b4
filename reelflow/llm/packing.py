"""Pack tokenised documents into training sequences of a fixed length.

Each document becomes the ids of its text and one end id. A document longer than a
sequence is cut into full pieces, its first piece taking what is left over; others stay
whole. Pieces are dealt evenly to groups that fit a task. In each, the largest first, a
piece goes into the open sequence (or a new one) that leaves the sum over all gaps of
the squared number of sequences with that gap smallest, which keeps many different gaps
on offer. Pieces of the sequences that are still not full at the end are placed once
more, by best fit. A null text counts as empty; repeated rows are packed each for itself.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelflow.llm import text as tx

_KEPT_CHUNKS = 400_000
_ENCODED = 2000  # chunks at a time; the tokenizer returns much more than ids for each
_KINDS = tx.shapes_alphabet().kind  # 0 white space, 1 other, 2 ASCII punctuation, 3 ASCII letter or digit
_KINDS[:128][_KINDS[:128] == 1] = 3
_SPACES = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class Encoder:
    """Token ids of whole batches by a byte-level BPE tokenizer.

    Such a tokenizer never joins a character to white space after it, nor a letter or digit
    to punctuation after it, so texts are cut there and only distinct chunks are encoded;
    frequent ones are remembered. Texts with special tokens or with white space outside ASCII are
    encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_SPACES, *(rf"\Q{t}\E" for t in special)])
        # Chunk i of those remembered has the hash keys[i] and the many[i] ids from first[i] on.
        self.keys, self.first, self.many = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _chunk_ids(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in a row, and how many each has."""
        ids, many = [np.zeros(0, np.uint32)], []
        for i in range(0, len(strings), _ENCODED):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings[i:i + _ENCODED], add_special_tokens=False)]
            many += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(many, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them."""
        texts = pc.fill_null(texts, "")
        data, rows = tx.text_bytes(texts)
        kind = _KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] == 0) & (kind[:-1] != 0) | (kind[1:] == 2) & (kind[:-1] == 3)
        for row in np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(False)):
            cut[rows[row]:rows[row + 1]] = False
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        chunks = tx.Tokens(data, cuts[:-1], cuts[1:], np.searchsorted(cuts, rows), rows)
        keys, seen, at = np.unique(tx.token_hashes(chunks), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, 0)[place] == keys
        known &= place < len(self.keys)
        new = np.flatnonzero(~known)
        ids, many = self._chunk_ids([data[cuts[k]:cuts[k + 1]].tobytes().decode() for k in seen[new].tolist()])
        first = np.cumsum(many) - many + len(self.ids)
        every = np.concatenate([self.ids, ids])
        begin, length = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        begin[known], length[known] = self.first[place[known]], self.many[place[known]]
        begin[new], length[new] = first, many
        if len(self.keys) + len(new) <= _KEPT_CHUNKS and len(every) <= 8 * _KEPT_CHUNKS:
            self.ids = every
            self.keys, self.first, self.many = (np.insert(old, place[new], more) for old, more in (
                (self.keys, keys[new]), (self.first, first), (self.many, many)))
        begin, length = begin[at], length[at]
        ends = np.cumsum(length)
        out = every[np.repeat(begin - ends + length, length) + np.arange(length.sum())]
        return out, np.append(0, ends)[chunks.splits]


_encoders: dict[str, Encoder] = {}


def cut(docs: DataFrame, tokenizer_path: str, text_col: str = "text", length: int = 1024,
        end_id: int = 2, keep: list[str] | None = None, with_ids: bool = False) -> DataFrame:
    """A row for each piece of each document: ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` and, on request, the ``ids``."""
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
        kinds.append(pa.list_(pa.int32()))

    def make(texts):
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = Encoder(tokenizer_path)
        ids, bounds = _encoders[tokenizer_path].encode(texts)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        total = np.diff(bounds) + 1
        many = (total - 1) // length + 1
        splits = np.append(0, np.cumsum(many))
        piece = np.arange(splits[-1]) - np.repeat(splits[:-1], many)
        first = np.repeat((total - 1) % length + 1, many)
        start = np.where(piece > 0, first + (piece - 1) * length, 0)
        size = np.where(piece > 0, length, first)
        ends = np.append(0, np.cumsum(size))
        raw = memoryview(ids.tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in pairwise(ends.tolist())]
        arrays = [pa.array(c, k) for c, k in zip((piece, start, size, crc), kinds)]
        if with_ids:
            arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32))))
        pieces = pa.StructArray.from_arrays(arrays, [f.name for f in fields])
        return {"_pieces": pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pieces)}

    names = [f.name for f in fields]
    kept = [c for c in tx.without(docs, [*names, "_pieces"]) if keep is None or c in keep]
    cut_up = tx.with_columns(docs, text_col, [T.StructField("_pieces", T.ArrayType(T.StructType(fields)))],
                             make, kept)
    return cut_up.select(*kept, F.inline("_pieces"))


def sum_of_squares(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, placed in turn where the squared counts of open bins with
    each gap add up to the least."""
    # Moving a bin from gap g to gap h adds 2 (count[h] - count[g] + 1). Full and empty
    # bins aren't counted; their entries make the same formula right for them.
    to = np.zeros(capacity + 1)
    of = np.full(capacity + 1, -np.inf)  # no bin has such a gap
    to[0], of[capacity] = -0.5, 0.5
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, placed = 0, []
    for size in sizes:
        gap = size + int((to[:capacity - size + 1] - of[size:]).argmin())
        if gap == capacity:
            chosen, bins = bins, bins + 1
        else:
            chosen = open_bins[gap].pop()
            to[gap] -= 1
            of[gap] = to[gap] or -np.inf
        placed.append(chosen)
        if gap > size:
            open_bins[gap - size].append(chosen)
            to[gap - size] += 1
            of[gap - size] = to[gap - size]
    return placed


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, placed in turn into the fullest bin that has room."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, placed = 0, []
    for size in sizes:
        gap = next((g for g in range(size, capacity) if open_bins[g]), capacity)
        if gap == capacity:
            chosen, bins = bins, bins + 1
        else:
            chosen = open_bins[gap].pop()
        placed.append(chosen)
        open_bins[gap - size].append(chosen)
    return placed


def fill(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size."""
    order = np.argsort(-sizes, kind="stable")
    bins = np.empty(len(sizes), np.int64)
    bins[order] = sum_of_squares(sizes[order].tolist(), capacity)
    full = np.bincount(bins, sizes) == capacity
    again = order[~full[bins[order]]]
    number = np.cumsum(full) - 1
    bins = number[bins]
    bins[again] = full.sum() + np.array(best_fit(sizes[again].tolist(), capacity), np.int64)
    by_bin = np.lexsort((-sizes, bins))
    before = np.cumsum(sizes[by_bin]) - sizes[by_bin]
    starts = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
    offsets = np.empty(len(sizes), np.int64)
    offsets[by_bin] = before - np.repeat(before[starts], np.diff(np.append(starts, len(sizes))))
    return bins, offsets


def pack(pieces: DataFrame, groups: int, length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence of
    at most ``length`` ids. Groups should hold many thousands of pieces, as each may leave
    a few sequences partly filled."""
    names = ["sequence_id", "offset"]
    kept = tx.without(pieces, names)
    schema = T.StructType([*(pieces.schema[c] for c in kept), *(T.StructField(n, T.LongType()) for n in names)])

    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := [*batches]) else None
        if table:
            bins, offsets = fill(table["length"].to_numpy(), length)
            bins += TaskContext.get().partitionId() << 32
            yield from (table.append_column(names[0], pa.array(bins))
                        .append_column(names[1], pa.array(offsets)).to_batches())

    # Sorted, so that a task which is repeated places every piece as before.
    return pieces.select(*kept).repartition(groups).sortWithinPartitions(*kept).mapInArrow(run, schema)


def packed(docs: DataFrame, tokenizer_path: str, text_col: str = "text", length: int = 1024,
           end_id: int = 2, keep: list[str] | None = None, with_ids: bool = False,
           group_rows: int = 100_000) -> DataFrame:
    """The pieces of all documents with their places; see ``cut`` and ``pack``. Pieces are
    placed by their lengths alone, in groups of fewer than twice ``group_rows``."""
    pieces = cut(docs, tokenizer_path, text_col, length, end_id, keep, with_ids)
    kept = tx.without(pieces, ["_piece", "sequence_id", "offset"])
    # Keys depend on the partitioning, so they are written before they are used.
    pieces = tx.stored(pieces.select(*kept, F.monotonically_increasing_id().alias("_piece")))
    placed = pack(pieces.select("_piece", "length"), max(1, pieces.count() // group_rows), length)
    return pieces.join(placed.drop("length"), "_piece").select(*kept, "sequence_id", "offset")
