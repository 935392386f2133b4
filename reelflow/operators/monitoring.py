"""Live-service monitors in batch form: request metrics, per-user recall of
served lists, availability and CPU rules with sustained alerts.

Per-user ordered scans never put a whole user in one task. Each user's
timeline is cut into time buckets; within a bucket the scan is an ordinary
window, and what a bucket needs from earlier ones (running counts, the
latest list) comes from a small per-(user, bucket) table scanned in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.text import utc_date

EPOCH_SECONDS = 3 * 24 * 3600
TICK_SECONDS = 15


def request_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def latency_histogram(requests: DataFrame,
                      bounds=config.LATENCY_BUCKETS,
                      labels=config.LATENCY_BUCKET_LABELS) -> DataFrame:
    """Cumulative ``le`` buckets of latency in seconds, with sum and count;
    one aggregate pass, then the bucket columns become rows."""
    s = F.col("latency_ms") / 1000.0
    aggs = [F.count_if(s <= b).alias(f"b{i}") for i, b in enumerate(bounds)]
    one = requests.agg(*aggs, F.count(F.lit(1)).alias("total_count"),
                       F.coalesce(F.sum(s), F.lit(0.0)).alias("total_sum"))
    entries = [F.struct(F.lit(lab).alias("le"), F.col(f"b{i}").alias("cumulative"))
               for i, lab in enumerate(labels)]
    entries.append(F.struct(F.lit("+Inf").alias("le"),
                            F.col("total_count").alias("cumulative")))
    return one.select(F.explode(F.array(*entries)).alias("e"), "total_sum",
                      "total_count").select("e.le", "e.cumulative", "total_sum",
                                            "total_count")


def latest_recommendation(requests: DataFrame) -> DataFrame:
    ok = requests.where((F.col("status") == 200) & F.col("user_id").isNotNull()
                        & F.col("ts").isNotNull())
    last = F.max_by(F.struct("ts", "items"), F.struct("ts", "kafka_partition", "seq"))
    return ok.groupBy("user_id").agg(last.alias("l")).select("user_id", "l.ts", "l.items")


def watch_history(watches: DataFrame) -> DataFrame:
    return (watches.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.array_sort(F.collect_set("movie_id")).alias("movies"))
            .withColumn("n_movies", F.size("movies")))


def epoch_start(ts: Column) -> Column:
    """Start of the three-day epoch holding ``ts`` (epochs count from 1970)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(EPOCH_SECONDS)))


def scoped_recall(watches: DataFrame, requests: DataFrame, scope: list[str],
                  order: list[str], bucket_of: Column) -> DataFrame:
    """Recall at every watch of the latest served list against the distinct
    movies watched so far, within each ``scope`` (a user, or a user and an
    epoch), following ``order``.

    ``watches`` has ``scope, order, movie_id``; ``requests`` has ``scope,
    order, items``. Returns the watch rows with ``recall``.
    """
    okey = F.struct(*[F.col(c) for c in order])
    w = watches.select(*scope, *order, "movie_id", bucket_of.alias("_b"),
                       okey.alias("_o"))
    # First watch of each movie within the scope: W grows only there.
    firsts = (w.groupBy(*scope, "movie_id").agg(F.min("_o").alias("_fo")))
    w = w.join(firsts, scope + ["movie_id"]).withColumn(
        "_new", (F.col("_o") == F.col("_fo")).cast("int"))
    # Running count of first watches: earlier buckets plus this bucket so far.
    per_bucket = w.groupBy(*scope, "_b").agg(F.sum("_new").alias("_nb"))
    before = Window.partitionBy(*scope).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prior", F.coalesce(F.sum("_nb").over(before),
                                                            F.lit(0)))
    in_bucket = Window.partitionBy(*scope, "_b").orderBy("_o").rowsBetween(
        Window.unboundedPreceding, 0)
    w = (w.join(per_bucket.select(*scope, "_b", "_prior"), scope + ["_b"])
         .withColumn("_wsize", F.col("_prior") + F.sum("_new").over(in_bucket)))
    # Each request's items, reduced to the sorted first-watch keys of its
    # distinct items (never-watched items drop out).
    r = requests.select(*scope, *order, "items", bucket_of.alias("_b"),
                        okey.alias("_o"))
    rid = F.struct(*[F.col(c) for c in order])
    items = r.select(*scope, rid.alias("_rid"),
                     F.explode(F.array_distinct("items")).alias("movie_id"))
    keyed = (items.join(firsts, scope + ["movie_id"])
             .groupBy(*scope, "_rid").agg(F.array_sort(F.collect_list("_fo"))
                                          .alias("_keys")))
    # Latest request before each watch: within the bucket, else carried over
    # from earlier buckets.
    ev = (w.select(*scope, "_b", "_o", F.lit(None).cast(r.schema["_o"].dataType)
                   .alias("_req"), F.lit(True).alias("_is_watch"))
          .unionByName(r.select(*scope, "_b", "_o", F.col("_o").alias("_req"),
                                F.lit(False).alias("_is_watch"))))
    latest_in = F.last("_req", ignorenulls=True).over(in_bucket)
    ev = ev.withColumn("_lreq", latest_in).where("_is_watch")
    last_per_bucket = r.groupBy(*scope, "_b").agg(F.max("_o").alias("_last"))
    all_b = (per_bucket.select(*scope, "_b")
             .unionByName(last_per_bucket.select(*scope, "_b")).distinct())
    carry_all = (all_b.join(last_per_bucket, scope + ["_b"], "left")
                 .withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
                 .select(*scope, "_b", "_carry"))
    ev = ev.join(carry_all, scope + ["_b"], "left").withColumn(
        "_rid", F.coalesce("_lreq", "_carry"))
    out = (w.join(ev.select(*scope, "_o", "_rid"), scope + ["_o"])
           .join(keyed, scope + ["_rid"], "left"))
    hits = F.size(F.filter(F.coalesce("_keys", F.array().cast(keyed.schema["_keys"].dataType)),
                           lambda k: k <= F.col("_o")))
    recall = F.when(F.col("_rid").isNull(), F.lit(0.0)).otherwise(
        hits / F.col("_wsize"))
    return out.select(*scope, *order, "movie_id", recall.alias("recall"))


def tick_counts(requests: DataFrame) -> DataFrame:
    """Requests and successes per 15-second tick t over ``[t - 5 min, t)``.
    Records are counted once, in the 15 seconds that hold them; only those counts are
    added to the 20 windows around them. Counts of disjoint inputs add up."""
    seconds = F.unix_seconds("ts")
    d = requests.where(F.col("ts").isNotNull() & F.col("status").isNotNull()).groupBy(
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(TICK_SECONDS))).alias("since")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 200).alias("ok"))
    g = d.groupBy(F.window("since", "5 minutes", "15 seconds").alias("w")).agg(
        F.sum("requests").alias("requests"), F.sum("ok").alias("ok"))
    return g.select(F.col("w.end").alias("tick"), "requests", "ok")


def availability_from_counts(counts: DataFrame, floor: float = 0.95) -> DataFrame:
    return counts.select("tick", "requests", "ok",
                         (F.col("ok") / F.col("requests")).alias("availability"),
                         ((F.col("ok") / F.col("requests")) < floor).alias("breach"))


def availability(requests: DataFrame, floor: float = 0.95) -> DataFrame:
    """Share of status-200 records over ``[t - 5 min, t)`` for every
    15-second tick t whose window holds a record."""
    return availability_from_counts(tick_counts(requests), floor)


def counter_utilization(samples: DataFrame, mode: str = "idle",
                        lookback_s: int = 300, tick_s: int = TICK_SECONDS,
                        limit: float = 80.0) -> DataFrame:
    """CPU use per instance and tick from the idle counter's rate over each
    series' last two samples within the look-back (resets handled).

    A pair of consecutive samples serves every tick from the later sample
    until the next sample arrives or the earlier one leaves the look-back,
    so each pair expands to the few ticks it covers.
    """
    s = (samples.where(F.col("mode") == mode).dropDuplicates(["instance", "cpu", "mode", "ts"])
         .select("instance", "cpu", F.unix_micros("ts").alias("us"), "value"))
    series = Window.partitionBy("instance", "cpu").orderBy("us")
    s = (s.withColumn("us1", F.lag("us").over(series))
         .withColumn("v1", F.lag("value").over(series))
         .withColumn("us3", F.lead("us").over(series))
         .where(F.col("us1").isNotNull()))
    step = tick_s * 1_000_000
    until = F.least(F.coalesce(F.col("us3"), F.col("us1") + lookback_s * 1_000_000),
                    F.col("us1") + lookback_s * 1_000_000)
    first_tick = F.ceil(F.col("us") / step)
    last_tick = F.floor((until - 1) / step)
    secs = (F.col("us") - F.col("us1")) / 1e6
    rate = F.when(F.col("value") < F.col("v1"), F.col("value") / secs).otherwise(
        (F.col("value") - F.col("v1")) / secs)
    ticks = (s.where(last_tick >= first_tick)
             .select("instance", rate.alias("rate"),
                     F.explode(F.sequence(first_tick.cast("long"),
                                          last_tick.cast("long"))).alias("k")))
    g = ticks.groupBy("instance", "k").agg(F.avg("rate").alias("r"))
    usage = 100.0 - 100.0 * F.col("r")
    return g.select("instance", F.timestamp_seconds(F.col("k") * tick_s).alias("tick"),
                    usage.alias("usage"), (usage > limit).alias("breach"))


def sustained_runs(ticks: DataFrame, keys: list[str], hold_s: int,
                   tick_s: int = TICK_SECONDS) -> DataFrame:
    """Alert runs: maximal sequences of breach ticks exactly ``tick_s``
    apart, firing once a run has lasted ``hold_s``. Returns ``keys,
    started_at, fired_at, ended_at`` for fired runs.

    Run starts and ends are found with equi-joins against the tick shifted
    by one step; the k-th start of a series pairs with its k-th end, so only
    run boundaries are ever ordered.
    """
    b = ticks.where("breach").select(*keys, F.unix_seconds("tick").alias("t")).distinct()
    prev = b.select(*keys, (F.col("t") + tick_s).alias("t"))
    nxt = b.select(*keys, (F.col("t") - tick_s).alias("t"))
    starts = b.join(prev, keys + ["t"], "left_anti")
    ends = b.join(nxt, keys + ["t"], "left_anti")
    by = Window.partitionBy(*keys).orderBy("t") if keys else Window.orderBy("t")
    s = starts.withColumn("k", F.row_number().over(by)).withColumnRenamed("t", "start")
    e = ends.withColumn("k", F.row_number().over(by)).withColumnRenamed("t", "end")
    runs = s.join(e, keys + ["k"])
    fired = runs.where(F.col("end") - F.col("start") >= hold_s)
    return fired.select(*keys, F.timestamp_seconds("start").alias("started_at"),
                        F.timestamp_seconds(F.col("start") + hold_s).alias("fired_at"),
                        F.timestamp_seconds("end").alias("ended_at"))


def approx_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p95 and p99 of served latency per host from mergeable sketches
    (rank error about 1 / accuracy); request counts are exact."""
    ok = requests.where(F.col("status") == 200)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("host").agg(F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "host", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact event count, HyperLogLog estimates of distinct
    users and of distinct watched movies. At ``rsd`` 0.01 a sketch has 2^14
    registers: exact-like linear counting for small days, about 0.8%
    standard error for large ones."""
    return (events.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).alias("users"),
                 F.approx_count_distinct(F.when(F.col("kind") == "watch",
                                                F.col("movie_id")), rsd).alias("movies")))
