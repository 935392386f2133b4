"""Evaluation jobs: time splits, online ranking metrics of logged lists,
offline evaluation of both recommenders and replay of logged requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.rows import attach_row
from reelflow.operators import evaluation as ev
from reelflow.operators import logs, lookups, ratings, recommenders
from reelflow.plans.interaction_sql import INTERACTIONS_CTE
from reelflow.plans.models import interactions
from reelflow.plans.serving import popular_pool
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

SPLIT_BY_QUANTILE_SQL = "WITH " + INTERACTIONS_CTE + """,
q AS (SELECT quantile_cont(epoch_us(ts), 0.6) AS q60, quantile_cont(epoch_us(ts), 0.8) AS q80 FROM m),
l AS (SELECT CASE WHEN epoch_us(ts) < q60 THEN 'train' WHEN epoch_us(ts) < q80 THEN 'validation'
                  ELSE 'test' END AS split, ts FROM m, q)
SELECT s.split, count(l.ts) AS row_count, min(l.ts) AS min_ts, max(l.ts) AS max_ts
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN l USING (split)
GROUP BY s.split"""

SPLIT_BY_TIME_SQL = "WITH " + INTERACTIONS_CTE + """,
l AS (SELECT CASE WHEN ts < TIMESTAMP '2025-02-08 00:00:00' THEN 'train' ELSE 'test' END AS split, *
      FROM m)
SELECT s.split, count(l.ts) AS row_count, count(DISTINCT l.user_id) AS users,
       count(DISTINCT l.movie_id) AS movies, min(l.ts) AS min_ts, max(l.ts) AS max_ts
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN l USING (split) GROUP BY s.split"""

_ONLINE_CTE = INTERACTIONS_CTE + """,
req AS (SELECT * FROM requests WHERE status = 200 AND user_id IS NOT NULL AND ts IS NOT NULL),
item_rows AS (SELECT kafka_partition, seq, user_id, ts, unnest(items[1:20]) AS movie_id,
                     generate_subscripts(items[1:20], 1) AS pos FROM req),
truth AS (SELECT r.kafka_partition, r.seq, count(DISTINCT t.movie_id) AS truth_size
          FROM req r JOIN ratings t ON t.user_id = r.user_id AND t.ts > r.ts AND t.rating > 0
          GROUP BY ALL),
hit AS (SELECT i.kafka_partition, i.seq, count(DISTINCT i.movie_id) AS hits, min(i.pos) AS first_pos
        FROM item_rows i WHERE EXISTS (SELECT 1 FROM ratings t WHERE t.user_id = i.user_id
          AND t.movie_id = i.movie_id AND t.ts > i.ts AND t.rating > 0)
        GROUP BY ALL),
om AS (SELECT r.kafka_partition, r.seq, r.user_id, coalesce(h.hits, 0) AS hits,
              coalesce(t.truth_size, 0) AS truth_size, h.first_pos
       FROM req r LEFT JOIN hit h USING (kafka_partition, seq) LEFT JOIN truth t USING (kafka_partition, seq))"""

RANKING_METRICS_SQL = "WITH " + _ONLINE_CTE + """
SELECT kafka_partition, seq, user_id, CAST(hits AS INTEGER) AS hits, truth_size,
       CASE WHEN truth_size > 0 THEN hits / 20.0 ELSE 0 END AS precision,
       CASE WHEN truth_size > 0 THEN hits / truth_size ELSE 0 END AS recall,
       CASE WHEN truth_size > 0 AND hits > 0 THEN 2 * (hits / 20.0) * (hits / truth_size)
            / (hits / 20.0 + hits / truth_size) ELSE 0 END AS f1
FROM om"""

RECIPROCAL_RANK_SQL = "WITH " + _ONLINE_CTE + """
SELECT kafka_partition, seq, user_id,
       CASE WHEN truth_size > 0 AND first_pos IS NOT NULL THEN 1.0 / first_pos ELSE 0 END AS rr
FROM om"""


def split_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test by the 60% and 80% time quantiles; the
    three split tables are written."""
    m = interactions(spark, data_dir)
    labelled = ev.label_by_quantile(m, ev.quantile_cuts(m))
    sinks.write_table(labelled, job_dir(spark, "time_splits"), partition_by=["split"])
    return ev.split_summary(labelled)


def split_by_time(spark: SparkSession, data_dir: str,
                  threshold: dt.datetime = config.REPLAY_THRESHOLD) -> DataFrame:
    """Past (train) and future (test) at a fixed instant; both written."""
    m = interactions(spark, data_dir)
    labelled = m.withColumn("split", F.when(F.col("ts") < F.lit(threshold), "train")
                            .otherwise("test"))
    sinks.write_table(labelled, job_dir(spark, "replay_splits"), partition_by=["split"])
    return ev.split_summary(labelled, ("train", "test"),
                            extra=(("users", "user_id"), ("movies", "movie_id")))


def _online(spark, data_dir):
    movielog = read_table(spark, data_dir, "movielog")
    requests = (logs.parse_request_events(movielog)
                .where((F.col("status") == 200) & F.col("user_id").isNotNull()
                       & F.col("ts").isNotNull()))
    truth = ev.later_truth(logs.parse_rating_events(movielog))
    return ev.online_metrics(requests, truth)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at 20 of each served list against later
    ratings."""
    return _online(spark, data_dir).drop("rr")


def reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal rank of the first served item the user rated afterwards."""
    return _online(spark, data_dir).select("kafka_partition", "seq", "user_id", "rr")


def _user_based_lists(rt: DataFrame, n: int) -> DataFrame:
    return recommenders.recommend_user_based_with_seen(rt, top_n=n).select(
        "user_id", "rank", "movie_id")


def _item_based_lists(rt: DataFrame, train: DataFrame, n: int) -> DataFrame:
    features = cut_lineage(ratings.item_features(train))
    return recommenders.recommend_item_based_with_seen(rt, features, n).select(
        "user_id", "rank", "movie_id")


def per_user_metrics(labelled: DataFrame, method: str, k: int = 20) -> DataFrame:
    """``split, user_id, precision, recall, f1, mrr`` for validation and
    test, from a model fitted on the train rows only."""
    train = labelled.where(F.col("split") == "train")
    rt = cut_lineage(ratings.latest_ratings(train))
    if method == "user_based":
        lists = _user_based_lists(rt, 2 * k)
    else:
        lists = _item_based_lists(rt, train, 2 * k)
    seen = rt.where(F.col("rating") > 0).select("user_id", "movie_id")
    lists = cut_lineage(ev.unseen_first(lists, seen, k))
    out = None
    for split in ("validation", "test"):
        truth = (ratings.latest_ratings(labelled.where(F.col("split") == split))
                 .where(F.col("rating") > 0).select("user_id", "movie_id")
                 .join(rt.select("user_id").distinct(), "user_id", "left_semi"))
        m = ev.list_metrics(lists, truth).withColumn("split", F.lit(split))
        out = m if out is None else out.unionByName(m)
    return out


def _splits(spark, data_dir):
    m = interactions(spark, data_dir)
    return m, cut_lineage(ev.label_by_quantile(m, ev.quantile_cuts(m)))


def _by_split(per_user: DataFrame) -> DataFrame:
    spark = per_user.sparkSession
    names = spark.createDataFrame([("validation",), ("test",)], "split string")
    means = ev.mean_metrics(per_user, ["split"])
    return names.join(means, "split", "left").select(
        "split", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1", "mrr")])


def evaluate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the user-based recommender fitted on train, scored on
    validation and test."""
    _, labelled = _splits(spark, data_dir)
    return _by_split(per_user_metrics(labelled, "user_based"))


def _segments(per_user: DataFrame, m: DataFrame) -> DataFrame:
    demo = ratings.user_demographics(m).select(
        "user_id", F.col("gender"), F.col("occupation"),
        lookups.age_bracket(F.col("age")).alias("age_bracket"))
    d = per_user.where(F.col("split") == "test").join(demo, "user_id", "left")
    long = d.select("user_id", "precision", "recall", "f1", "mrr", F.explode(F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("segment")),
        F.struct(F.lit("age_bracket").alias("attribute"), F.col("age_bracket").alias("segment")),
        F.struct(F.lit("occupation").alias("attribute"), F.col("occupation").alias("segment")),
    )).alias("s")).select("s.*", "user_id", "precision", "recall", "f1", "mrr")
    return ev.mean_metrics(long.where(F.col("segment").isNotNull()),
                           ["attribute", "segment"])


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split accuracy by gender, age bracket and occupation."""
    m, labelled = _splits(spark, data_dir)
    return _segments(per_user_metrics(labelled, "user_based"), m)


def offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recommenders, fitted on train only, on validation and test;
    splits, segment results and the summary are written."""
    m, labelled = _splits(spark, data_dir)
    out = job_dir(spark, "offline_evaluation")
    sinks.write_table(labelled, f"{out}/splits", partition_by=["split"])
    results = None
    for method in ("user_based", "item_based"):
        per_user = cut_lineage(per_user_metrics(labelled, method))
        sinks.write_table(_segments(per_user, m).withColumn("method", F.lit(method)),
                          f"{out}/segments/method={method}")
        r = _by_split(per_user).withColumn("method", F.lit(method))
        results = r if results is None else results.unionByName(r)
    sinks.write_json(results.coalesce(1), f"{out}/results")
    return spark.read.json(f"{out}/results", schema=(
        "method string, split string, users bigint, precision double, recall double, "
        "f1 double, mrr double"))


def _served_lists(train: DataFrame, n: int) -> dict[str, DataFrame]:
    """Each recommender's lists (``user_id, rank, movie_id``) for every user of ``train``."""
    r = cut_lineage(ratings.latest_ratings(train))
    users = r.select("user_id").distinct()
    features = cut_lineage(ratings.item_features(train))
    top = popular_pool(train, n)
    popular = users.select("user_id", F.posexplode(F.array(*[F.lit(x) for x in top]).cast(
        "array<string>")).alias("rank", "movie_id")).withColumn("rank", F.col("rank") + 1)
    hybrid = cut_lineage(recommenders.recommend_hybrid_top(
        train, ratings.user_demographics(train), n))
    return {"user_based": recommenders.recommend_user_based(r, top_n=n),
            "item_based": recommenders.recommend_item_based(r, features, n),
            "popular": popular,
            "hybrid": recommenders.with_fallback(hybrid, users, popular, "hybrid")}


def compare_served_models(spark: SparkSession, data_dir: str, k: int = config.TOP_N) -> DataFrame:
    """Every recommender as it is served, fitted on train only and scored on the same
    held-out users; a user without a list counts with zeros. Shows which model to serve;
    the results are written."""
    _, labelled = _splits(spark, data_dir)
    train = cut_lineage(labelled.where(F.col("split") == "train").drop("split"))
    known = train.select("user_id").distinct()
    results = None
    for method, lists in _served_lists(train, k).items():
        lists = cut_lineage(lists.select("user_id", "rank", "movie_id"))
        for split in ("validation", "test"):
            truth = (ratings.latest_ratings(labelled.where(F.col("split") == split))
                     .where(F.col("rating") > 0).select("user_id", "movie_id")
                     .join(known, "user_id", "left_semi"))
            users = truth.select("user_id").distinct()
            metrics = ev.mean_metrics(users.join(ev.list_metrics(lists, truth), "user_id", "left")
                                      .fillna(0.0))
            movies = (lists.join(users, "user_id", "left_semi")
                      .agg(F.countDistinct("movie_id").alias("movies")))
            row = attach_row(metrics, movies).select(
                F.lit(method).alias("method"), F.lit(split).alias("split"), "*")
            results = row if results is None else results.unionByName(row)
    path = job_dir(spark, "served_models")
    sinks.write_table(results, path)
    return spark.read.parquet(path)


def _lists_to_serve(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, rank, movie_id`` for ``users`` from a model of ``rows``: user-based lists,
    or the top-rated movies for users that the model doesn't know."""
    r = cut_lineage(ratings.latest_ratings(rows))
    based = recommenders.recommend_user_based(r)
    top = F.array(*[F.lit(x) for x in popular_pool(rows)]).cast("array<string>")
    unknown = users.join(r.select("user_id").distinct(), "user_id", "left_anti").select(
        "user_id", F.posexplode(top).alias("rank", "movie_id")).withColumn("rank", F.col("rank") + 1)
    return cut_lineage(based.select("user_id", "rank", "movie_id").join(users, "user_id", "left_semi")
                       .unionByName(unknown))


def weekly_accuracy(m: DataFrame, start: dt.datetime) -> DataFrame | None:
    """Accuracy of a model fitted once at ``start`` and of one fitted anew every week, on
    what users rated above 0 in each week: two rows a week, none (or None) without such
    ratings. A user without a list counts with zeros."""
    begin = F.lit(start)
    week = F.floor((F.unix_micros("ts") - F.unix_micros(begin)) / (7 * 86_400_000_000)).cast("int")
    later = cut_lineage(m.where(F.col("ts") >= begin).select(
        "kafka_partition", "seq", "ts", "user_id", "movie_id", "rating", week.alias("week")))
    results, fixed = None, None
    # One turn for each week of the log's time, however many ratings there are.
    for i in sorted(r.week for r in later.select("week").distinct().collect()):
        truth = cut_lineage(ratings.latest_ratings(later.where(F.col("week") == i))
                            .where(F.col("rating") > 0).select("user_id", "movie_id"))
        users = truth.select("user_id").distinct()
        if fixed is None:
            fixed = _lists_to_serve(m.where(F.col("ts") < begin), later.select("user_id").distinct())
        opens = start + dt.timedelta(weeks=i)
        retrained = fixed if i == 0 else _lists_to_serve(m.where(F.col("ts") < F.lit(opens)), users)
        for name, lists in (("fixed", fixed), ("retrained", retrained)):
            scores = users.join(ev.list_metrics(lists, truth), "user_id", "left").fillna(0.0)
            row = ev.mean_metrics(scores).where(F.col("users") > 0).select(
                F.lit(opens.date()).alias("week_start"), F.lit(name).alias("model"), "*")
            results = row if results is None else results.unionByName(row)
    return results


def retraining_benefit(spark: SparkSession, data_dir: str,
                       start: dt.datetime = config.REPLAY_THRESHOLD) -> DataFrame:
    """What weekly retraining is worth, to decide how often to retrain; the results are written."""
    results = weekly_accuracy(interactions(spark, data_dir), start)
    schema = ("week_start date, model string, users bigint, precision double, recall double, "
              "f1 double, mrr double")
    path = job_dir(spark, "retraining_benefit")
    sinks.write_table(spark.createDataFrame([], schema) if results is None else results, path)
    return spark.read.schema(schema).parquet(path)


def _replay(spark, data_dir, threshold=config.REPLAY_THRESHOLD):
    m = interactions(spark, data_dir)
    past = m.where(F.col("ts") < F.lit(threshold))
    future = m.where(~(F.col("ts") < F.lit(threshold)))
    rp = cut_lineage(ratings.latest_ratings(past))
    based = cut_lineage(recommenders.recommend_user_based(rp))
    truth = (ratings.latest_ratings(future).where(F.col("rating") > 0)
             .select("user_id", "movie_id"))
    movielog = read_table(spark, data_dir, "movielog")
    requests = logs.parse_request_events(movielog).where(F.col("user_id").isNotNull())
    users = requests.select("user_id").distinct()
    unknown = users.join(rp.select("user_id").distinct(), "user_id", "left_anti")
    pool = popular_pool(past)
    lists = (based.select("user_id", "movie_id")
             .unionByName(unknown.select("user_id", F.explode(
                 F.array(*[F.lit(x) for x in pool]) if pool
                 else F.array().cast("array<string>")).alias("movie_id"))))
    lists = lists.join(users, "user_id", "left_semi")
    n = lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
    t = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    h = lists.join(truth, ["user_id", "movie_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"))
    per_user = (users.join(n, "user_id", "left").join(t, "user_id", "left")
                .join(h, "user_id", "left").fillna(0, ["n_items", "n_truth", "hits"]))
    has_t = F.col("n_truth") > 0
    p = F.when(has_t, F.col("hits") / 20.0).otherwise(0.0)
    r = F.when(has_t, F.col("hits") / F.col("n_truth")).otherwise(0.0)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    metrics = per_user.select("user_id", F.col("n_items").cast("int").alias("n_items"),
                              p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    return requests.select("kafka_partition", "seq", "user_id", "latency_ms").join(
        metrics, "user_id", "left")


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request's answer from a model of the past against
    the user's future ratings; one metrics line per request is written."""
    d = _replay(spark, data_dir).select("kafka_partition", "seq", "user_id", "n_items",
                                        "precision", "recall", "f1")
    path = job_dir(spark, "replay_metrics")
    sinks.write_json(d, path)
    return spark.read.schema(d.schema).json(path)


def telemetry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logged latency and mean replay precision, recall and F1."""
    d = _replay(spark, data_dir)
    return d.agg(F.avg("latency_ms").alias("avg_response_time_ms"),
                 F.avg("precision").alias("avg_precision"),
                 F.avg("recall").alias("avg_recall"), F.avg("f1").alias("avg_f1"),
                 F.count(F.lit(1)).alias("total_requests"))
