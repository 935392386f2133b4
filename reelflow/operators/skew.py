"""Skew handling and global ordering helpers.

A single user or movie may hold a large share of all rows (a test account,
blockbusters). Joins that pair rows within a key are split for such hot keys
by salting: the left rows of a hot key are spread over ``salts`` buckets and
the right rows are copied to each bucket, so the pairs of one key are built
by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import cut_lineage


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """The keys with more than ``threshold`` rows, as a stored one-column table."""
    return cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > threshold).select(key))


def salted_join(left: DataFrame, right: DataFrame, key: str, spread_by: str,
                hot: DataFrame, salts: int) -> DataFrame:
    """Inner equi-join on ``key`` where each hot key's left rows are split
    over ``salts`` buckets by a hash of ``spread_by`` and its right rows are
    copied to every bucket. Cold keys join as usual.

    Hot keys are few, as each stands for many rows, so their table is normally
    joined by broadcast; Spark measures it and shuffles a larger one."""
    if salts <= 1 or hot.isEmpty():
        return left.join(right, key)
    marks = hot.withColumn("_hot", F.lit(True))
    lhs = left.join(marks, key, "left").withColumn("_salt", F.when(
        F.col("_hot"), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int")).drop("_hot")
    rhs = right.join(marks, key, "left").withColumn("_salt", F.explode(F.when(
        F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
        .otherwise(F.array(F.lit(0))))).drop("_hot")
    return lhs.join(rhs, [key, "_salt"]).drop("_salt")


def global_positions(df: DataFrame, order_cols, descending: bool = False,
                     name: str = "pos") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_cols`` without a
    single-task window.

    Rows are range-partitioned and sorted, each partition's size is
    counted, and a row's position is its partition's offset plus its rank
    within the partition. The partition table (one row per partition) is
    the only thing broadcast.
    """
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    o = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = cut_lineage(df.repartitionByRange(*o).sortWithinPartitions(*o)
                         .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    within = Window.partitionBy("_part").orderBy(*o)
    return (ranged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, (F.col("_off") + F.row_number().over(within))
                        .cast("long"))
            .drop("_part", "_off"))


def exact_quantiles(df: DataFrame, value: str, qs: list[float],
                    group: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position q * (n - 1)
    of the sorted values, per ``group`` (or overall).

    A distributed sort numbers the values; only the two order statistics
    around each target position are picked out, so no group's values are
    ever gathered in one task. Returns ``group, q, value``.
    """
    keys = [group] if group else []
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if not group:
        data = data.withColumn("_g", F.lit(0))
        keys = ["_g"]
    numbered = global_positions(data, keys + ["_v"], name="_pos")
    bounds = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first"),
                                         F.count(F.lit(1)).alias("_n"))
    targets = bounds.select(*keys, "_first", "_n", F.explode(
        F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    targets = (targets.withColumn("_at", F.col("q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_at").cast("long"))
               .withColumn("_hi", F.ceil("_at").cast("long")))
    pick = numbered.select(*keys, (F.col("_pos")).alias("_pos"), "_v")
    lo = pick.withColumnRenamed("_pos", "_plo").withColumnRenamed("_v", "_vlo")
    hi = pick.withColumnRenamed("_pos", "_phi").withColumnRenamed("_v", "_vhi")
    out = (targets
           .withColumn("_plo", F.col("_first") + F.col("_lo"))
           .withColumn("_phi", F.col("_first") + F.col("_hi"))
           .join(lo, keys + ["_plo"]).join(hi, keys + ["_phi"]))
    frac = F.col("_at") - F.col("_lo")
    result = out.select(*keys, "q", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
                        .alias("value"))
    return result.drop("_g") if not group else result
