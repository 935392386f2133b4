"""Deal documents to shards of nearly equal size, equal texts together.

Groups of equal texts are indivisible. They are packed by best-fit decreasing: from the
largest to the smallest, each goes into the shard with the least room that still fits it.
A search for the smallest sufficient capacity evens the shards out; a group larger than
an even share has a shard to itself. Only groups of a
notable share of a shard are packed one by one; the others are first joined into
bundles by a hash of their text. Bundles hold a hundredth of a shard on average, or less,
so they fit every capacity, and the number of items depends on that of shards alone.

A null text is an empty one. Repeated rows are each kept and share a shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm import text as tx

_BUNDLES = 20_000  # at least
_BUNDLES_A_SHARD = 100


class RoomTree:
    """Bins ordered by remaining room, as a balanced tree of two levels: sorted leaves of
    bounded length under a sorted list of their last entries."""

    def __init__(self, leaf: int = 512):
        self.leaf, self.leaves, self.last = leaf, [], []

    def add(self, room: int, number: int) -> None:
        entry = (room, number)
        if not self.leaves:
            self.leaves, self.last = [[entry]], [entry]
            return
        at = min(bisect_left(self.last, entry), len(self.last) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        if len(leaf) > self.leaf:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.last[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.last[at] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.last, (size, -1))
        if at == len(self.last):
            return None
        leaf = self.leaves[at]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.last[at] = leaf[-1]
        else:
            del self.leaves[at], self.last[at]
        return entry


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, in bins of ``capacity``; a larger one gets its own."""
    tree, bins, placed = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, placed[i] = tree.take(sizes[i]) or (max(capacity, sizes[i]), bins)
        bins = max(bins, placed[i] + 1)
        tree.add(room - sizes[i], placed[i])
    return placed


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, with the bins as even as best fit finds them.

    A size above the mean of what is left gets a bin of its own. The others share the
    remaining bins at the smallest capacity found that suffices. No bin stays empty while
    another holds several items.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    rest, alone = sum(sizes), 0
    while alone < len(order) and sizes[order[alone]] * (bins - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    shared = [sizes[i] for i in order[alone:]]
    low = -(-rest // max(bins - alone, 1))
    high, best = 2 * low, None
    while best is None or low < high:
        middle = high if best is None else (low + high) // 2
        placed = best_fit_decreasing(shared, middle)
        if max(placed, default=-1) < bins - alone:
            high, best = middle, placed
        elif best is None:
            high *= 2
        else:
            low = middle + 1
    out = [0] * len(sizes)
    for at, i in enumerate(order):
        out[i] = at if at < alone else alone + best[at - alone]
    return _without_empty(sizes, out, bins)


def _without_empty(sizes: list[int], placed: list[int], bins: int) -> list[int]:
    """``placed`` with the fullest bins of several items halved until none of ``bins`` is empty."""
    used = max(placed, default=-1) + 1
    if used == bins:
        return placed
    items: list[list[int]] = [[] for _ in range(used)]
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        items[placed[i]].append(i)
    full = [(-sum(sizes[i] for i in held), held) for held in items if len(held) > 1]
    heapify(full)
    for new in range(used, bins):
        if not full:
            break
        halves: list[list[int]] = [[], []]
        room = [0, 0]
        for i in heappop(full)[1]:
            lighter = int(room[1] < room[0])
            halves[lighter].append(i)
            room[lighter] += sizes[i]
        for i in halves[1]:
            placed[i] = new
        for total, held in zip(room, halves):
            if len(held) > 1:
                heappush(full, (-total, held))
    return placed


def assign(docs: DataFrame, text_col: str = "text", shards: int | None = 16,
           capacity: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of each row with ``size`` (UTF-8 bytes and 1
    for a separator), ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    Either the number of ``shards`` is given, and their sizes are made even, or their
    ``capacity`` in bytes, and as few as possible are used.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ["size", "text_crc32", "shard", "slot", "_text", "_item", "_cell"]
    kept = [c for c in tx.without(docs, names) if keep is None or c in keep]
    rows = tx.stored(docs.select(*kept, (F.octet_length(text) + 1).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32"),
                                 F.xxhash64(text).alias("_text")))
    groups = rows.groupBy("_text").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundles = max(_BUNDLES, _BUNDLES_A_SHARD * (-(-total // capacity) if capacity else shards))
    bundle = F.pmod(F.xxhash64(F.col("_text"), F.lit(1)), F.lit(bundles))
    # Fewer than ``bundles`` groups can be larger than that share of all bytes.
    large = F.col("size") * F.lit(bundles).cast("decimal(20,0)") > total
    items = groups.groupBy(F.when(large, F.col("_text")).alias("_large"),
                           F.when(~large, bundle).alias("_bundle")).agg(
        F.sum("size").alias("size")).orderBy("_large", "_bundle").collect()
    sizes = [r["size"] for r in items]
    placed = best_fit_decreasing(sizes, capacity) if capacity else even_bins(sizes, shards)
    schema = T.StructType([T.StructField("_item", T.LongType()), T.StructField("shard", T.IntegerType())])
    spark = docs.sparkSession
    single = spark.createDataFrame([(r["_large"], s) for r, s in zip(items, placed)
                                    if r["_large"] is not None], schema)
    joint = spark.createDataFrame([(r["_bundle"], s) for r, s in zip(items, placed)
                                   if r["_bundle"] is not None], schema)
    # Both tables have at most ``bundles`` rows.
    found = (rows.join(F.broadcast(single.withColumnRenamed("shard", "_own")),
                       F.col("_text") == F.col("_item"), "left").drop("_item")
             .join(F.broadcast(joint), bundle == F.col("_item"), "left").drop("_item")
             .withColumn("shard", F.coalesce("_own", "shard")))
    return _numbered(found, rows.count()).select(*kept, "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame, count: int, cell_rows: int = 100_000) -> DataFrame:
    """Number each shard's rows from 0: rows fall at random into cells that fit a task,
    and a row's number is the size of its shard's earlier cells plus its rank."""
    cells = max(1, count // cell_rows)
    dealt = tx.stored(rows.withColumn("_cell", F.floor(F.rand(7) * cells).cast("int")))
    sizes = dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_text")) - 1
    return dealt.withColumn("_rank", rank).join(starts, ["shard", "_cell"]).withColumn(
        "slot", (F.col("_start") + F.col("_rank")).cast("long"))
