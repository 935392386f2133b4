"""Cosine similarity between sparse vectors, block by block.

Vectors are dealt to blocks of bounded size, and every pair of blocks is multiplied in one
task. Pairs of vectors are summed and ranked where they arise, so only vectors and results
are ever shuffled or stored, never the far more numerous pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.session import stored

BLOCK_ENTRIES = 250_000
OFFER_ENTRIES = 1_000_000  # larger blocks, as each of them returns offers for every vector
FIRST_OFFERING = 64
_PRODUCTS = 1_000_000  # products that are summed at once
_SPARSE = 16  # sum in a full row of places if at least one in so many is used
_FIELDS = ["id", "neighbor_id", "dot", "sim", "related"]


def _entries(batches: Iterator[pa.RecordBatch]) -> tuple[dict, dict, dict]:
    """The columns of each side: the left sorted by id, the right by dimension, and places asked for by id."""
    table = pa.Table.from_batches(batches)
    cols = {c: table.column(c).to_numpy() for c in table.column_names}

    def side(number, order):
        rows = np.flatnonzero(cols["side"] == number)
        rows = rows[np.argsort(cols[order][rows], kind="stable")]
        return {c: v[rows] for c, v in cols.items()}

    return side(0, "id"), side(1, "dim"), side(2, "id")


def _summed(keys: np.ndarray, products: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their products, which are above 0."""
    if places <= _SPARSE * len(keys):
        dots = np.bincount(keys, products, places)
        keys = np.flatnonzero(dots)
        return keys, dots[keys]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(products[order], first)


def _pairs(left: dict, right: dict, least: float, squared: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """For some left vectors at a time: their ids, all right ids, and for each similar pair
    the places of both, in this order, the dot product and the similarity."""
    ids, at = np.unique(right["id"], return_inverse=True)
    norms = np.empty(len(ids))
    norms[at] = right["norm"]
    begin = np.searchsorted(right["dim"], left["dim"], "left")
    n = np.searchsorted(right["dim"], left["dim"], "right") - begin
    starts = np.flatnonzero(np.diff(left["id"], prepend=left["id"][0] - 1))
    ends = np.append(starts[1:], len(left["id"]))
    done = np.append(0, np.cumsum(n))
    a = 0
    while a < len(starts):
        # As many vectors as fit, but at least one.
        b = max(a + 1, int(np.searchsorted(done[ends], done[starts[a]] + _PRODUCTS, "right")))
        rows = slice(starts[a], ends[b - 1])
        size = n[rows]
        if total := int(size.sum()):
            entry = np.repeat(begin[rows] - (done[rows] - done[starts[a]]), size) + np.arange(total)
            vector = np.repeat(np.arange(b - a), ends[a:b] - starts[a:b])
            keys = np.repeat(vector * len(ids), size) + at[entry]
            products = np.repeat(left["weight"][rows], size) * right["weight"][entry]
            keys, dots = _summed(keys, products, (b - a) * len(ids))
            mine, other = np.divmod(keys, len(ids))
            own = left["id"][starts[a:b]]
            valid = (own[mine] != ids[other]) & (dots >= least)
            mine, other, dots = mine[valid], other[valid], dots[valid]
            lengths = left["norm"][starts[a:b]][mine] * norms[other]
            yield own, ids, mine, other, dots, dots / (np.sqrt(lengths) if squared else lengths)
        a = b


def _multiply(left: dict, right: dict, k: int | None, least: float,
              squared: bool) -> Iterator[pa.RecordBatch]:
    """Rows of _FIELDS for the vectors of one pair of blocks."""
    for own, ids, mine, other, dots, sim in _pairs(left, right, least, squared):
        related = np.bincount(mine, minlength=len(own))
        if k is not None:
            kept = _first(mine, other, sim, related, k)
            mine, other, dots, sim = mine[kept], other[kept], dots[kept], sim[kept]
        # Each vector's number of neighbours stands on one of its rows.
        counted = np.where(np.diff(mine, prepend=-1) > 0, related[mine], 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (own[mine], ids[other], dots, sim, counted)], names=_FIELDS)


def _order(sim: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity in units of the last decimal place, and the place of the other vector, as one number."""
    return (np.floor(sim * 10 ** config.SIM_DECIMALS + 0.5).astype(np.int64) << 32) | other


def _first(mine: np.ndarray, other: np.ndarray, sim: np.ndarray, related: np.ndarray, k: int) -> np.ndarray:
    """Which pairs are among the first ``k`` of their vector, by rounded similarity and then
    by the place of the other one, both descending."""
    order = _order(sim, other)
    ends = np.cumsum(related)
    least = np.full(len(related), -1)
    for i in np.flatnonzero(related > k):
        least[i] = np.partition(order[ends[i] - related[i]:ends[i]], related[i] - k)[related[i] - k]
    return order >= least[mine]


def _offers(left: dict, right: dict, n: int, known: bool, every: bool) -> Iterator[pa.RecordBatch]:
    """Rows (id, score, neighbor_id, dim) of :func:`offers` for one pair of blocks, and one
    for each vector with dimension -1 and the number of its neighbours as score."""
    offered = right["offered"]
    place = np.searchsorted(np.unique(right["id"]), right["id"][offered])
    dims = right["dim"][offered][np.argsort(place, kind="stable")]
    begin = np.append(0, np.cumsum(np.bincount(place, minlength=len(np.unique(right["id"])))))
    hidden = np.zeros(max(left["dim"].max(), right["dim"].max()) + 1, bool)

    def walk(order):
        """The neighbours and dimensions up to the n-th new dimension."""
        k = FIRST_OFFERING
        while True:
            top = np.sort(order if k >= len(order) else np.partition(order, -k)[-k:])[::-1]
            at = top & 0xFFFFFFFF
            size = begin[at + 1] - begin[at]
            step = np.repeat(np.arange(len(top)), size)
            found = dims[np.arange(len(step)) + np.repeat(begin[at] - np.cumsum(size) + size, size)]
            new = ~hidden[found]
            step, found = step[new], found[new]
            first = np.sort(np.unique(found, return_index=True)[1])
            if len(first) >= n or k >= len(order):
                last = step[first[n - 1]] if len(first) >= n else len(top)
                kept = np.flatnonzero(step <= last) if every else first[step[first] <= last]
                return top[step[kept]], found[kept]
            k *= 8

    for own, ids, mine, other, _, sim in _pairs(left, right, 0, False):
        order = _order(sim, other)
        ends = np.searchsorted(mine, np.arange(len(own)), "right")
        entries = np.searchsorted(left["id"], own, "left"), np.searchsorted(left["id"], own, "right")
        related = np.diff(ends, prepend=0)
        rows = [(own, related, own, np.full(len(own), -1))]
        for i in np.flatnonzero(related):
            mine_too = left["dim"][entries[0][i]:entries[1][i]]
            hidden[mine_too] = not known
            near, found = walk(order[ends[i] - related[i]:ends[i]])
            hidden[mine_too] = False
            rows.append((np.full(len(near), own[i]), near >> 32, ids[near & 0xFFFFFFFF], found))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)],
                                         names=["id", "score", "neighbor_id", "dim"])


def _before(left: dict, right: dict, asked: dict) -> Iterator[pa.RecordBatch]:
    """For each row asked for (id, a neighbour as dim, its score as weight), how many of the
    vector's neighbours in this block come before that one."""
    for own, ids, mine, other, _, sim in _pairs(left, right, 0, False):
        order = _order(sim, other)
        ends = np.searchsorted(mine, np.arange(len(own)), "right")
        rows = slice(np.searchsorted(asked["id"], own[0], "left"), np.searchsorted(asked["id"], own[-1], "right"))
        who, neighbor = asked["id"][rows], asked["dim"][rows]
        limit = (asked["weight"][rows].astype(np.int64) << 32) | np.searchsorted(ids, neighbor, "right")
        n = np.zeros(len(who), np.int64)
        begins, stops = np.searchsorted(who, own, "left"), np.searchsorted(who, own, "right")
        for i in np.flatnonzero(stops > begins):
            near = np.sort(order[ends[i - 1] if i else 0:ends[i]])
            n[begins[i]:stops[i]] = len(near) - np.searchsorted(near, limit[begins[i]:stops[i]], "left")
        yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(neighbor), pa.array(n)],
                                         names=["id", "neighbor_id", "n"])


def _in_blocks(left: DataFrame, right: DataFrame, block_entries: int, run: Callable, schema: str,
               asked: DataFrame | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """What ``run`` returns for the entries of each pair of blocks. Rows ``asked`` go where
    the left vector of the same id goes."""
    spark = left.sparkSession
    count = lambda side: max(1, -(-side.count() // block_entries))
    rights = count(right)
    lefts = max(count(left), -(-2 * spark.sparkContext.defaultParallelism // rights))

    def dealt(rows, side, own, own_blocks, other, other_blocks):
        return rows.select(
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
            "id", "dim", F.col("weight").cast("double").alias("weight"), "norm", *more,
            F.lit(side).alias("side"))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, others, places = _entries(batches)
        if len(mine["id"]) and len(others["id"]):
            yield from run(mine, others, places)

    both = dealt(left, 0, "_left", lefts, "_right", rights).unionByName(
        dealt(right, 1, "_right", rights, "_left", lefts))
    if asked is not None:
        both = both.unionByName(dealt(asked, 2, "_left", lefts, "_right", rights))
    # A task for each pair of blocks: they are few, and each is much work.
    cells = both.repartition(lefts * rights, "_left", "_right")
    return cells.groupBy("_left", "_right").applyInArrow(multiplied, schema)


def similar(left: DataFrame, right: DataFrame, k: int | None = None, least: float = 0,
            squared: bool = False, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``id, neighbor_id, dot, sim, related`` for the vectors of ``left`` and all others of
    ``right`` with which they share a dimension and have a dot product of at least ``least``.

    Both sides have a row ``id, dim, weight, norm`` for each entry, with long ids and
    dimensions and weights above 0; ``norm`` is the vector's length, or with ``squared`` the
    square of it, from which one root is then taken for each pair. With ``k`` at least the first k neighbours of each vector
    are returned, by similarity rounded to 9 places and then by id, both descending. The sum
    of ``related`` over a vector's rows is the number of all its neighbours.
    """
    return _in_blocks(left, right, block_entries, lambda mine, others, _: _multiply(mine, others, k, least, squared),
                      "id long, neighbor_id long, dot double, sim double, related long")


def offers(entries: DataFrame, n: int, known: bool, every: bool,
           block_entries: int = OFFER_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """What the neighbours of each vector offer, nearest first, until ``n`` dimensions are found.

    ``entries`` are those of :func:`similar` with ``offered``, whether the vector offers the
    dimension to others. With ``known``, dimensions of the vector itself count too. Returns
    ``id, dim, p`` with the neighbour's position p among all neighbours, for each offer or,
    without ``every``, the first of each dimension; and ``id, related``, the number of neighbours.

    Neighbours that offer nothing new are only counted, where they arise, however many they are.
    """
    near = stored(_in_blocks(entries, entries, block_entries, lambda mine, others, _: _offers(
        mine, others, n, known, every), "id long, score long, neighbor_id long, dim long", more=("offered",)))
    related = near.where("dim < 0").groupBy("id").agg(F.sum("score").alias("related"))
    # Blocks know only their own neighbours, so together they found more than n.
    found = near.where("dim >= 0").withColumn("at", F.struct("score", "neighbor_id"))
    firsts = found.groupBy("id", "dim").agg(F.max("at").alias("first"))
    last = firsts.withColumn("_k", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("first")))).where(
        F.col("_k") == n).select("id", F.col("first").alias("last"))
    found = stored(found.join(last, "id", "left").where(F.col("last").isNull() | (F.col("at") >= F.col("last")))
                   .select("id", "dim", "neighbor_id", "score"))
    asked = found.select("id", F.col("neighbor_id").alias("dim"), F.col("score").alias("weight")).distinct().select(
        "*", F.lit(0.0).alias("norm"))
    places = _in_blocks(entries, entries, block_entries, _before, "id long, neighbor_id long, n long", asked).groupBy(
        "id", "neighbor_id").agg((F.sum("n") + 1).alias("p"))
    return found.join(places, ["id", "neighbor_id"]).select("id", "dim", "p"), related
