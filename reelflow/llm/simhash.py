"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the hashes of
the text's word shingles. Texts whose fingerprints differ in at most ``radius`` bits
are linked, and linked texts form components.

Fingerprints within the radius agree on all bits of some blocks, so each is dealt to a
shard for every choice of that many blocks. A shard's fingerprints form a BK-tree, in
which a child hangs on its parent by their distance; a search follows only the edges
within the radius of the distance just measured. All trees of a task are built and
searched together, level by level. Trees go to the tasks that hold their shard and are
not broadcast, as their size has no bound. Equal fingerprints count as one beforehand,
so large groups of copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from reelflow.llm import text as tx
from reelflow.llm.components import connected_components


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """Fewer words than ``width`` are one shingle; without words it is 0."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), seed) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", width: int = 4,
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and ``fingerprint``, as a signed long."""
    make = lambda texts: {"fingerprint": np.array(
        [fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64)}
    return tx.with_columns(docs, text_col, [T.StructField("fingerprint", T.LongType())], make, keep)


def _masks(count: int, radius: int) -> list[int]:
    """Masks of the bits on which some pair within the radius may agree: blocks are cut
    so fine that a shard gets few fingerprints if these are spread evenly."""
    agreed = 2
    while agreed < 4 and count > 16 << (64 * agreed // (radius + agreed)):
        agreed += 1
    edges = [64 * i // (radius + agreed) for i in range(radius + agreed + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreed)]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def tree_links(shard: np.ndarray, points: np.ndarray, radius: int, most: int = 1 << 20
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indices of points of one shard within the radius, found in BK-trees.

    Every point is a node. ``parent`` and ``edge`` (its distance from the parent) give a
    node's place; children lie together in the order of parent and edge.
    """
    n = len(points)
    parent, edge = np.full(n, -1, np.int64), np.zeros(n, np.int64)
    waiting = np.argsort(shard, kind="stable")
    group = shard[waiting]
    roots = np.empty(n, np.int64)
    above = None
    while len(waiting):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        node = np.repeat(waiting[first], np.diff(np.append(first, len(waiting))))
        if above is None:
            roots[waiting] = node
        else:
            parent[waiting[first]], edge[waiting[first]] = above[first], group[first] % 65
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        waiting, above = waiting[rest], node[rest]
        group = above * 65 + _distance(points[waiting], points[above])
        order = np.argsort(group, kind="stable")
        waiting, above, group = waiting[order], above[order], group[order]
    places = parent * 65 + edge
    children = np.argsort(places, kind="stable")
    places = places[children]
    stack = [(np.arange(n)[i:i + most], roots[i:i + most]) for i in range(0, n, most)]
    while stack:
        asked, node = stack.pop()
        if len(asked) > most:
            stack += [(asked[i:i + most], node[i:i + most]) for i in range(0, len(asked), most)]
            continue
        away = _distance(points[asked], points[node])
        near = (away <= radius) & (asked < node)
        yield asked[near], node[near]
        low = np.searchsorted(places, node * 65 + np.maximum(away - radius, 0))
        many = np.searchsorted(places, node * 65 + np.minimum(away + radius, 64), "right") - low
        if total := int(many.sum()):
            at = np.arange(total) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            stack.append((np.repeat(asked, many), children[at]))


def linked_groups(pairs: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """For each of ``n`` indices the smallest one linked to it, directly or through
    others. Pairs are merged as they come, so dense groups don't pile up links."""
    root = np.arange(n)
    for left, right in pairs:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def links(prints: DataFrame, radius: int = 4, shard_rows: int = 200_000) -> DataFrame:
    """Rows (a, b) that connect all distinct values of ``fingerprint`` within the radius:
    in each shard, every linked value with the first of its group."""
    distinct = tx.stored(prints.select("fingerprint").distinct())
    count = distinct.count()
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = _masks(count, radius)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m))))
                     for i, m in enumerate(masks)))
    dealt = distinct.select("fingerprint", F.explode(keys).alias("shard"))

    def run(batches):
        tables = [*batches]
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        shard, points = (table[c].to_numpy() for c in ("shard", "fingerprint"))
        _, shard, many = np.unique(shard, return_inverse=True, return_counts=True)
        shared = many[shard] > 1
        shard, points = shard[shared], points[shared]
        if len(points):
            root = linked_groups(tree_links(shard, points, radius), len(points))
            linked = np.flatnonzero(root != np.arange(len(points)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(points[root[linked]]), pa.array(points[linked])], names=["a", "b"])

    parts = max(1, -(-count * len(masks) // shard_rows))
    return dealt.repartition(parts, "shard").mapInArrow(run, "a long, b long").distinct()


def components(prints: DataFrame, id_col: str, radius: int = 4) -> DataFrame:
    """``prints`` (rows with ``fingerprint``) with ``component_id``, the smallest id that
    can be reached over links. It is null only where no row of a component has an id."""
    joined = connected_components(links(prints, radius))
    ids = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least"))
    ids = ids.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "_root", F.coalesce("root", "fingerprint"))
    least = ids.groupBy("_root").agg(F.min("_least").alias("component_id"))
    named = ids.join(least, "_root").select("fingerprint", "component_id")
    kept = tx.without(prints, ["component_id"])
    return prints.select(*kept).join(named, "fingerprint").select(*kept, "component_id")


def hexadecimal(column: str = "fingerprint") -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")
