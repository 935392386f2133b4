"""What was known at a moment: running totals of earlier events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import cut_lineage


def totals_before(points: DataFrame, events: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The number ``n`` and sum ``total`` of ``value`` of the events strictly before each
    distinct point (``keys`` and ``ts``); events at the same instant don't count.

    Totals run within one day of a key; a small table carries those of its earlier days.
    So a key with a large share of all events is spread over as many tasks as it has days.
    """
    marks = events.select(*keys, "ts", F.lit(1).alias("k"), F.col(value).cast("long").alias("v"),
                          F.lit(False).alias("asked")).unionByName(
        points.select(*keys, "ts", F.lit(0).alias("k"), F.lit(0).cast("long").alias("v"), F.lit(True).alias("asked")))
    moments = cut_lineage(marks.groupBy(*keys, "ts").agg(
        F.sum("k").alias("k"), F.sum("v").alias("v"), F.max("asked").alias("asked"))
        .withColumn("day", F.date_trunc("day", "ts")))

    def before(window, column):
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = moments.groupBy(*keys, "day").agg(F.sum("k").alias("k"), F.sum("v").alias("v"))
    earlier = Window.partitionBy(*keys).orderBy("day")
    carried = days.select(*keys, "day", before(earlier, "k").alias("k0"), before(earlier, "v").alias("v0"))
    today = Window.partitionBy(*keys, "day").orderBy("ts")
    return (moments.select(*keys, "day", "ts", "asked", before(today, "k").alias("k1"), before(today, "v").alias("v1"))
            .where("asked").join(carried, [*keys, "day"])
            .select(*keys, "ts", (F.col("k0") + F.col("k1")).alias("n"), (F.col("v0") + F.col("v1")).alias("total")))
