"""A/B experiment operators: arm assignment, traffic and latency analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.stats import (chi_square_upper_tail,
                                      student_t_two_sided, unit_hash)
from reelflow.operators.skew import exact_quantiles, global_positions


def arm_rows(arms: DataFrame) -> list:
    """The router's arm settings, sorted by variant. A configuration table
    written by hand, of a handful of rows."""
    return arms.orderBy("variant").collect()


def assign_weighted(requests: DataFrame, arms: list, salt: str = "ab") -> DataFrame:
    """Each request's arm, drawn by weight from a hash of its key and a salt;
    arms of weight 0 are never chosen."""
    total = sum(a.weight for a in arms if a.weight and a.weight > 0)
    u = unit_hash(F.col("kafka_partition"), F.col("seq"), salt=salt) * total
    variant = F.lit(None).cast("string")
    backend = F.lit(None).cast("string")
    bound = 0.0
    chosen = []
    for a in arms:
        if not a.weight or a.weight <= 0:
            continue
        bound += a.weight
        chosen.append((bound, a))
    for upper, a in reversed(chosen):
        variant = F.when(u < upper, F.lit(a.variant)).otherwise(variant)
        backend = F.when(u < upper, F.lit(a.backend)).otherwise(backend)
    if chosen:
        last = chosen[-1][1]
        variant = F.coalesce(variant, F.lit(last.variant))
        backend = F.coalesce(backend, F.lit(last.backend))
    return requests.select("kafka_partition", "seq", "user_id",
                           variant.alias("variant"), backend.alias("backend"))


def assign_round_robin(requests: DataFrame, arms: list) -> DataFrame:
    """Arms with positive weight in variant order, in rotation by arrival
    (broker time, partition, offset); numbering is a distributed sort."""
    rotation = [a for a in arms if a.weight and a.weight > 0]
    numbered = global_positions(
        requests.select("broker_ts", "kafka_partition", "seq"),
        ["broker_ts", "kafka_partition", "seq"], name="_i")
    slot = F.pmod(F.col("_i") - 1, F.lit(len(rotation))).cast("int")
    variants = F.array(*[F.lit(a.variant) for a in rotation])
    backends = F.array(*[F.lit(a.backend) for a in rotation])
    return numbered.select("kafka_partition", "seq",
                           F.get(variants, slot).alias("variant"),
                           F.get(backends, slot).alias("backend"))


def distinct_trials(trials: DataFrame) -> DataFrame:
    """One row per trial id (logged copies are identical)."""
    return trials.dropDuplicates(["trial_id"])


def variant_counts(trials: DataFrame, arms: DataFrame, since) -> DataFrame:
    answered = (trials.where((F.col("http_status") == 200)
                             & (F.col("sent_at") >= F.lit(since)))
                .groupBy("backend").agg(F.count(F.lit(1)).alias("answered")))
    return (arms.select("variant", "backend").join(answered, "backend", "left")
            .select("variant", "backend",
                    F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered")))


def variant_summary(trials: DataFrame) -> DataFrame:
    return (trials.where(F.col("backend").isNotNull()).groupBy("backend")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.avg("duration_s").alias("mean_s"),
                 F.stddev_samp("duration_s").alias("std_s")))


def traffic_chi_square(trials: DataFrame, arms: list) -> DataFrame:
    """Goodness of fit of observed traffic to the arm weights."""
    spark = trials.sparkSession
    active = [a for a in arms if a.weight and a.weight > 0]
    wsum = sum(a.weight for a in active)
    weights = spark.createDataFrame([(a.backend, a.weight / wsum) for a in active],
                                    "backend string, share double")
    observed = (trials.where(F.col("backend").isin([a.backend for a in active]))
                .groupBy("backend").agg(F.count(F.lit(1)).alias("obs")))
    d = weights.join(observed, "backend", "left").fillna(0, ["obs"])
    n = F.sum("obs").over(Window.partitionBy())
    d = d.withColumn("n", n).withColumn("exp", F.col("n") * F.col("share"))
    out = d.agg(F.first("n").cast("bigint").alias("n"),
                F.sum(F.pow(F.col("obs") - F.col("exp"), 2) / F.col("exp")).alias("chi2"))
    df_ = F.lit(len(active) - 1)
    return out.select("n", "chi2", df_.cast("int").alias("df"),
                      chi_square_upper_tail(F.col("chi2"), df_).alias("p_value"))


def two_sample_t_test(trials: DataFrame, backend_a: str, backend_b: str) -> DataFrame:
    """Student's t-test with pooled variance, arm A against arm B."""
    d = trials.agg(*[
        agg for s, b in (("a", backend_a), ("b", backend_b))
        for agg in (
            F.count_if(F.col("backend") == b).alias(f"n_{s}"),
            F.avg(F.when(F.col("backend") == b, F.col("duration_s"))).alias(f"m_{s}"),
            F.var_samp(F.when(F.col("backend") == b, F.col("duration_s"))).alias(f"v_{s}"))])
    dof = F.col("n_a") + F.col("n_b") - 2
    sp2 = ((F.col("n_a") - 1) * F.col("v_a") + (F.col("n_b") - 1) * F.col("v_b")) / dof
    t = (F.col("m_a") - F.col("m_b")) / F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    return d.select("n_a", "n_b", F.when(dof > 0, t).alias("t_stat"),
                    dof.cast("int").alias("df")).withColumn(
        "p_value", student_t_two_sided(F.col("t_stat"), F.col("df")))


def variant_box_stats(trials: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per backend."""
    t = trials.where(F.col("backend").isNotNull()).select("backend", "duration_s")
    qs = exact_quantiles(t, "duration_s", [0.25, 0.5, 0.75], group="backend")
    wide = qs.groupBy("backend").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("backend", "q1", "median", "q3").withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    joined = t.join(wide, "backend")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy("backend").agg(
        F.min(F.when(F.col("duration_s") >= lo_fence, F.col("duration_s"))).alias("whisker_low"),
        F.max(F.when(F.col("duration_s") <= hi_fence, F.col("duration_s"))).alias("whisker_high"))
    counted = (t.join(whiskers, "backend").groupBy("backend").agg(F.count_if(
        (F.col("duration_s") < F.col("whisker_low"))
        | (F.col("duration_s") > F.col("whisker_high"))).alias("outliers")))
    return (wide.join(whiskers, "backend").join(counted, "backend")
            .select("backend", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers"))
