"""Rating-distribution drift: monthly profiles, Jensen-Shannon divergence
and drift decisions. Every profile is one grouped aggregate over the events;
the comparisons work on the small per-period results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.rows import attach_row

LN2 = math.log(2.0)


def rating_distribution(events: DataFrame, period: Column) -> DataFrame:
    """``period, rating, rows, share`` over events with a rating."""
    counts = (events.where(F.col("rating").isNotNull())
              .groupBy(period.alias("period"), "rating")
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(
        Window.partitionBy("period")))


def genre_distribution(m: DataFrame, period: Column) -> DataFrame:
    """``period, genre, flags, share``: one flag per distinct genre of a row."""
    flags = (m.select(period.alias("period"),
                      F.explode(F.array_distinct("genres")).alias("genre"))
             .groupBy("period", "genre").agg(F.count(F.lit(1)).alias("flags")))
    return flags.withColumn("share", F.col("flags") / F.sum("flags").over(
        Window.partitionBy("period")))


def activity_profile(events: DataFrame, period: Column) -> DataFrame:
    """``period, rows, users, movies, activity_mean, activity_std``."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy(period.alias("period"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    activity = per_user.groupBy("period").agg(
        F.count(F.lit(1)).alias("users"), F.avg("n").alias("activity_mean"),
        F.stddev_samp("n").alias("activity_std"))
    volume = events.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("movie_id").alias("movies"))
    return (volume.join(activity, "period", "left")
            .select("period", "rows", F.coalesce("users", F.lit(0)).alias("users"),
                    "movies", "activity_mean", "activity_std"))


def js_against(dist: DataFrame, baseline: DataFrame, key: str) -> DataFrame:
    """Jensen-Shannon divergence (natural log, no square root) of every
    period of ``dist`` from ``baseline``, both ``key, share``.

    Values present on one side only contribute share * ln 2, so the sums
    need only the inner join on the value plus each side's total share.
    """
    p = baseline.select(key, F.col("share").alias("p"))
    tot_p = baseline.agg(F.sum("share").alias("tp"))
    tot_q = dist.groupBy("period").agg(F.sum("share").alias("tq"))
    both = (attach_row(dist.select("period", key, F.col("share").alias("q")).join(p, key),
                       tot_p).join(tot_q, "period")
            .select("period", (F.col("p") / F.col("tp")).alias("p"),
                    (F.col("q") / F.col("tq")).alias("q")))
    mid = (F.col("p") + F.col("q")) / 2
    sums = both.groupBy("period").agg(
        F.sum(F.col("p") * F.ln(F.col("p") / mid)).alias("kp"),
        F.sum(F.col("q") * F.ln(F.col("q") / mid)).alias("kq"),
        F.sum("p").alias("sp"), F.sum("q").alias("sq"))
    out = tot_q.select("period").join(sums, "period", "left").fillna(
        0.0, ["kp", "kq", "sp", "sq"])
    js = 0.5 * (F.col("kp") + (1 - F.col("sp")) * LN2) + 0.5 * (
        F.col("kq") + (1 - F.col("sq")) * LN2)
    js = F.when(F.isnan(js), F.lit(0.0)).otherwise(js)
    return out.select("period", F.greatest(js, F.lit(0.0)).alias("js"))


def drift_flags(rating_js: Column, activity_change: Column, size_ratio: Column,
                threshold: float = config.DRIFT_THRESHOLD) -> list[Column]:
    drift = (F.coalesce(rating_js > threshold, F.lit(False))
             | F.coalesce(activity_change > threshold, F.lit(False)))
    warn = F.coalesce((size_ratio < 0.1) | (size_ratio > 10), F.lit(False))
    return [drift.alias("drift_detected"), warn.alias("size_warning")]
