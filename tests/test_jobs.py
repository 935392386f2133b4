"""Jobs whose output is not fixed by a single answer: checked by their
defining properties, round trips and brute force."""

import os

import pandas as pd
from pyspark.sql import functions as F

from reelflow.operators import lookups, similarity
from reelflow.operators.interactions import parse_activity_events
from reelflow.plans import lookups as lookup_jobs
from reelflow.plans import interactions, models, monitoring, serving
from reelflow.sources import fetch, sinks
from reelflow.functions.text import parse_finite_decimal


def test_one_hot_matches_genre_lists(spark, sf001):
    wide = lookup_jobs.one_hot_genres(spark, sf001)
    catalog = {r.movie_id: set(r.genres) for r in lookup_jobs.movie_catalog(spark, sf001).collect()}
    columns = [c for c in wide.columns if c != "movie_id"]
    genres = sorted(set().union(*catalog.values()))
    assert len(columns) == len(genres)
    for row in wide.collect():
        assert {g for g, c in zip(genres, columns) if row[c] == 1} == catalog[row.movie_id]


def test_one_hot_of_names_that_differ_by_case_can_be_written(spark, tmp_path):
    catalog = spark.createDataFrame([("a", ["Drama"]), ("b", ["drama", "War"])],
                                    "movie_id string, genres array<string>")
    wide = lookups.one_hot_genres(catalog, lookups.genre_vocabulary(catalog))
    wide.write.parquet(str(tmp_path / "wide"))
    rows = {r.movie_id: r.asDict() for r in spark.read.parquet(str(tmp_path / "wide")).collect()}
    assert rows["a"] == {"movie_id": "a", "Drama": 1, "War": 0, "drama_2": 0}
    assert rows["b"] == {"movie_id": "b", "Drama": 0, "War": 1, "drama_2": 1}


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None)], "a int, b string, c string")
    assert lookups.drop_empty_columns(df).columns == ["a", "c"]


def test_drop_empty_columns_on_catalog(spark, sf001):
    full = lookup_jobs.flatten_catalog(spark, sf001)
    kept = lookup_jobs.drop_empty_columns(spark, sf001)
    counts = full.agg(*[F.count(c).alias(c) for c in full.columns]).first()
    assert kept.columns == [c for c in full.columns if counts[c] > 0]


def test_rating_matrix_holds_latest_ratings(spark, sf001):
    r = models.latest(spark, sf001)
    names = {x["index"]: x.movie_id for x in models.movie_index(r).collect()}
    assert sorted(names) == [*range(len(names))]
    cells = {(u.user_id, names[i]): v for u in models.rating_matrix(spark, sf001).collect()
             for i, v in zip(u.indices, u["values"]) if u.size == len(names)}
    assert cells == {(x.user_id, x.movie_id): x.rating for x in r.collect()}


def test_approx_neighbors_without_binding_caps_are_exact(spark, sf001):
    r = models.latest(spark, sf001)
    approx = similarity.approx_user_neighbors(r, max_raters_per_item=10_000, max_neighbors=20)
    exact = similarity.ranked_neighbors(similarity.user_similarity(r), "user_id", 20)
    key = ["user_id", "rank", "neighbor_id"]
    assert approx.select(*key).exceptAll(exact.select(*key)).count() == 0
    assert exact.select(*key).exceptAll(approx.select(*key)).count() == 0


def test_approx_neighbors_respect_caps(spark, sf001):
    r = models.latest(spark, sf001)
    approx = similarity.approx_user_neighbors(r, max_raters_per_item=3, max_neighbors=5)
    assert approx.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 5


def test_enrichment_through_executors(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "id string")

    def fake_service(key):
        # A made-up lookup service for the test: "a" is known, others are not.
        return (200, '{"id": "a"}') if key == "a" else (404, '{"error": "unknown"}')

    got = {r.key: (r.status_code, r.body) for r in
           fetch.enrich_by_key(keys, "id", fake_service, partitions=2).collect()}
    assert got == {"a": (200, '{"id": "a"}'), "b": (404, '{"error": "unknown"}')}


def test_enrich_by_key_covers_every_logged_id(spark, sf001, tmp_path):
    """The services are made up; each repeats the key it was asked for."""
    fetchers = {"movie": lambda key: (200, f"movie {key}"), "user": lambda key: (200, f"user {key}")}
    got = lookup_jobs.enrich_by_key(spark, sf001, fetchers, str(tmp_path / "journal"), per_second=5000)
    assert got.where("status_code <> 200 OR body <> source || ' ' || key").count() == 0
    events = parse_activity_events(spark.read.parquet(os.path.join(sf001, "movielog.parquet")))
    for source, column in (("movie", "movie_id"), ("user", "user_id")):
        logged = {str(r[0]) for r in events.select(column).where(f"{column} IS NOT NULL").distinct().collect()}
        found = [r.key for r in got.where(F.col("source") == source).collect()]
        assert {*found} == logged and len(found) == len(logged)


def test_export_user_ids_round_trip(spark, sf001):
    ids = lookup_jobs.export_user_ids(spark, sf001)
    out = os.path.join(spark.sparkContext.getCheckpointDir(), "ids-check")
    sinks.write_lines(ids.select("user_id_text"), out)
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == sorted(r.user_id_text for r in ids.collect())


def test_model_round_trip(spark, sf001):
    table = models.train_similarity_model(spark, sf001)
    users = models.user_similarity(spark, sf001).select(
        F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"),
        F.col("neighbor_id").cast("string").alias("neighbor_id"), "sim")
    items = models.item_similarity(spark, sf001).select(
        F.lit("item").alias("kind"), F.col("movie_id").alias("id"), "neighbor_id", "sim")
    expected = users.unionByName(items)
    rounded = [F.col(c) for c in ("kind", "id", "neighbor_id")] + [F.round("sim", 9)]
    assert table.select(*rounded).exceptAll(expected.select(*rounded)).count() == 0
    assert expected.select(*rounded).exceptAll(table.select(*rounded)).count() == 0


def test_serving_table_and_replies(spark, sf001):
    table = serving.recommend_all_users(spark, sf001)
    published = sinks.read_current(spark, serving.serving_dir(spark))
    assert published.count() == table.count()
    r_users = {r.user_id for r in models.latest(spark, sf001).select("user_id").distinct().collect()}
    pop = {r.user_id for r in table.where("source = 'popular'").select("user_id").distinct().collect()}
    assert pop and not (pop & r_users)
    assert table.groupBy("user_id", "rank").count().where("count > 1").count() == 0
    replies = serving.serve_logged_requests(spark, sf001)
    lists = (table.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "movie_id"))).alias("l")).toPandas())
    expected = {u: ",".join(x["movie_id"] for x in l) for u, l in zip(lists.user_id, lists.l)}
    based = table.where("source = 'user_based'").select("user_id").distinct().toPandas()
    for row in replies.where(F.col("user_id").isin(list(based.user_id[:50]))).collect():
        assert row.reply == expected[row.user_id] and row.n_items == len(row.reply.split(","))
    assert isinstance(replies.toPandas(), pd.DataFrame)


def test_daily_active_users_within_two_percent(spark, sf001):
    from reelflow.functions.text import utc_date
    from reelflow.operators import interactions
    from reelflow.plans import monitoring
    from reelflow.sources.tables import read_table
    ev = interactions.parse_day_events(read_table(spark, sf001, "movielog"))
    exact = ev.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("e"), F.countDistinct("user_id").alias("u"),
        F.countDistinct(F.when(F.col("kind") == "watch", F.col("movie_id"))).alias("mv"))
    j = monitoring.approx_daily_active_users(spark, sf001).join(exact, "day", "full")
    r = j.agg(F.count("*").alias("n"), F.count_if(F.col("events") != F.col("e")).alias("ev"),
              F.count_if(F.abs(F.col("users") - F.col("u")) > 0.02 * F.col("u")).alias("u"),
              F.count_if(F.abs(F.col("movies") - F.col("mv")) > 0.02 * F.col("mv")).alias("m")
              ).first()
    assert r.n > 0 and r.ev == 0
    assert r.u <= 0.05 * r.n and r.m <= 0.05 * r.n


def test_latency_quantiles_rank_error(spark, sf001):
    from reelflow.plans import monitoring
    got = monitoring.approx_latency_quantiles(spark, sf001).collect()
    reqs = monitoring.request_events(spark, sf001).where("status = 200").select(
        "host", "latency_ms").toPandas()
    for row in got:
        lat = reqs[reqs.host == row.host].latency_ms
        n = len(lat)
        assert n == row.requests
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert v in set(lat)
            assert (lat < v).sum() <= q * n + 0.005 * n
            assert (lat <= v).sum() >= q * n - 0.005 * n


def test_hybrid_with_fallback(spark, sf001):
    got = serving.hybrid_with_fallback(spark, sf001)
    hybrid = serving.recommend_hybrid(spark, sf001).select("user_id", "rank", "movie_id")
    assert got.where("source = 'hybrid'").select("user_id", "rank", "movie_id") \
        .exceptAll(hybrid).count() == 0
    assert hybrid.exceptAll(got.where("source = 'hybrid'")
                            .select("user_id", "rank", "movie_id")).count() == 0
    pool = {r.movie_id for r in models.top_rated_items(spark, sf001).collect()}
    popular = (got.where("source = 'popular'").groupBy("user_id")
               .agg(F.collect_set("movie_id").alias("s")).collect())
    assert popular and all(set(r.s) == pool for r in popular)
    both = got.groupBy("user_id").agg(F.countDistinct("source").alias("n"))
    assert both.where("n > 1").count() == 0


def test_replies_must_be_one_json_value(spark):
    bodies = {'{"user_id": 1}': None, '{"user_id": 1} x': "not_json", '{"user_id": 1}, 2': "not_json",
              "": "not_json", "[]": "not_object", "{}": "missing_keys", "{": "not_json"}
    rows = spark.createDataFrame([(200, b) for b in bodies], "status_code int, body string")
    found = {r.body: r.reason for r in lookups.reply_validity(rows, ("user_id",)).collect()}
    assert found == bodies


def test_numbers_too_large_for_a_double_are_no_decimals(spark):
    row = spark.createDataFrame([("1e999", "1e3", "NaN")], "a string, b string, c string").select(
        *[parse_finite_decimal(F.col(c)) for c in "abc"]).first()
    assert tuple(row) == (None, 1000.0, None)
