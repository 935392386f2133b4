"""Similarity and recommenders: worked cases and brute-force walks."""

import os

import pytest
from pyspark.sql import functions as F

from reelflow.operators import ratings, recommenders, similarity
from reelflow.plans import models, serving
from tests import brute

# Four users from the definition of cosine similarity (made up for the test).
CASE = [(1, "a", 5), (1, "b", 3), (2, "a", 5), (2, "b", 3), (2, "c", 5),
        (3, "a", 4), (3, "c", 5), (3, "d", 5), (4, "e", 5)]


def _r(spark):
    return spark.createDataFrame(CASE, "user_id bigint, movie_id string, rating int")


def test_user_similarity_worked_case(spark):
    sims = {(r.user_id, r.neighbor_id): r.sim
            for r in similarity.user_similarity(_r(spark)).collect()}
    assert sims[(1, 2)] == pytest.approx(0.759125, abs=1e-6)
    assert sims[(1, 3)] == pytest.approx(0.422200, abs=1e-6)
    assert (1, 4) not in sims and sims[(2, 1)] == sims[(1, 2)]


def test_salted_pairs_equal_plain_pairs(spark):
    plain = similarity.user_similarity(_r(spark)).collect()
    salted = similarity.user_similarity(_r(spark), hot_threshold=1, salts=4).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, salted), key=str)
    assert len(plain) == len({(r.user_id, r.neighbor_id) for r in plain})


@pytest.mark.parametrize("top_n,expected", [
    (1, [("c", 0.5)]),
    (2, [("c", 5 / 6), ("d", 1 / 3)]),
    (3, [("c", 5 / 6), ("d", 1 / 3), ("e", 0.25)]),
])
def test_user_based_worked_case(spark, top_n, expected):
    r = _r(spark)
    sims = similarity.user_similarity(r)
    got = (recommenders.recommend_user_based(r, sims, top_n)
           .where(F.col("user_id") == 1).orderBy("rank").collect())
    assert [(x.movie_id, round(x.score, 6)) for x in got] == \
        [(m, round(s, 6)) for m, s in expected]


def test_zero_top_n_gives_no_rows(spark):
    r = _r(spark)
    sims = similarity.user_similarity(r)
    assert recommenders.recommend_user_based(r, sims, 0).count() == 0


def test_item_similarity_worked_case(spark):
    f = spark.createDataFrame([("x", ["Action", "Drama"]), ("y", ["Action"]), ("z", [])],
                              "movie_id string, genres array<string>")
    sims = {(r.movie_id, r.neighbor_id): r.sim
            for r in similarity.item_similarity(f).collect()}
    assert sims == {("x", "y"): pytest.approx(0.707107, abs=1e-6),
                    ("y", "x"): pytest.approx(0.707107, abs=1e-6)}


def test_latest_rating_follows_event_order(spark):
    m = spark.createDataFrame(
        [(1, "a", 5, "2025-02-02 00:00:00", 0, 9), (1, "a", 2, "2025-02-02 00:00:00", 1, 1),
         (1, "a", None, "2025-02-03 00:00:00", 0, 10)],
        "user_id bigint, movie_id string, rating int, ts string, kafka_partition int, seq bigint"
    ).withColumn("ts", F.to_timestamp("ts"))
    assert [tuple(r) for r in ratings.latest_ratings(m).collect()] == [(1, "a", 2)]


@pytest.fixture(scope="module")
def sample(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rd = {}
    for row in models.latest(spark, d).collect():
        rd.setdefault(row.user_id, {})[row.movie_id] = row.rating
    feats = {row.movie_id: list(row.genres) for row in models.item_features(spark, d).collect()}
    return d, rd, brute.cosine_users(rd), feats


def _by_user(rows, fields):
    out = {}
    for r in rows:
        out.setdefault(r.user_id, []).append(tuple(
            round(getattr(r, f), 9) if isinstance(getattr(r, f), float) else getattr(r, f)
            for f in fields))
    return out


def test_user_based_matches_walk(spark, sample):
    d, rd, sims, _ = sample
    got = _by_user(models.recommend_user_based(spark, d).orderBy("user_id", "rank").collect(),
                   ["movie_id", "score"])
    assert got == brute.user_based(rd, sims)


def test_user_based_with_seen_matches_walk(spark, sample):
    d, rd, sims, _ = sample
    got = _by_user(models.recommend_user_based_with_seen(spark, d)
                   .orderBy("user_id", "rank").collect(), ["movie_id", "first_position"])
    assert got == brute.user_based_with_seen(rd, sims)


def test_item_based_matches_scan(spark, sample):
    d, rd, _, feats = sample
    isims = brute.cosine_items(feats)
    got = _by_user(serving.recommend_item_based(spark, d).orderBy("user_id", "rank").collect(),
                   ["movie_id", "seed_movie_id", "score"])
    assert got == brute.item_based(rd, feats, isims, 4, True)
    got = _by_user(serving.recommend_item_based_with_seen(spark, d)
                   .orderBy("user_id", "rank").collect(),
                   ["movie_id", "seed_movie_id", "score"])
    assert got == brute.item_based(rd, feats, isims, 1, False)


def test_popular_lists_hold_the_pool(spark, sample):
    d = sample[0]
    pop = serving.recommend_popular(spark, d)
    top = {r.movie_id for r in models.top_rated_items(spark, d).collect()}
    per_user = pop.groupBy("user_id").agg(F.collect_set("movie_id").alias("s"),
                                          F.count("*").alias("n")).collect()
    assert per_user and all(set(r.s) == top and r.n == len(top) for r in per_user)
    again = serving.recommend_popular(spark, d)
    assert sorted(map(tuple, pop.collect())) == sorted(map(tuple, again.collect()))


def test_walk_with_salted_neighbors_is_unchanged(spark, sample, monkeypatch):
    d, rd, sims, _ = sample
    monkeypatch.setattr(recommenders, "HOT_OFFERS", 3)
    got = _by_user(models.recommend_user_based(spark, d).orderBy("user_id", "rank").collect(),
                   ["movie_id", "score"])
    assert got == brute.user_based(rd, sims)


def test_replay_matches_plain_computation(spark, sample):
    import datetime as dt
    from collections import defaultdict

    from reelflow.plans import evaluation, monitoring
    d = sample[0]
    cut = dt.datetime(2025, 2, 8)
    rows = [r.asDict() for r in models.interaction_table(spark, d).collect()]

    def latest(rs):
        best = {}
        for r in rs:
            if r["rating"] is None:
                continue
            k, o = (r["user_id"], r["movie_id"]), (r["ts"], r["kafka_partition"], r["seq"])
            if k not in best or o > best[k][0]:
                best[k] = (o, r["rating"])
        out = defaultdict(dict)
        for (u, m), (_, x) in best.items():
            out[u][m] = x
        return out

    past = [r for r in rows if r["ts"] < cut]
    rp, rf = latest(past), latest([r for r in rows if r["ts"] >= cut])
    lists = {u: [m for m, _ in v] for u, v in brute.user_based(rp, brute.cosine_users(rp)).items()}
    movies = {}
    for r in past:
        movies[r["movie_id"]] = (r["vote_average"], r["vote_count"])
    pool = sorted(movies, key=lambda m: (
        movies[m][0] is None, -(movies[m][0] or 0), movies[m][1] is None,
        -(movies[m][1] or 0), m))[:20]
    got = {(r.kafka_partition, r.seq): r for r in evaluation.replay_requests(spark, d).collect()}
    reqs = monitoring.request_events(spark, d).where("user_id IS NOT NULL").collect()
    assert len(got) == len(reqs)
    for q in reqs:
        lst = lists.get(q.user_id, []) if q.user_id in rp else pool
        truth = {m for m, x in rf.get(q.user_id, {}).items() if x > 0}
        hits = len(set(lst) & truth)
        p = hits / 20 if truth else 0.0
        rc = hits / len(truth) if truth else 0.0
        row = got[(q.kafka_partition, q.seq)]
        assert row.n_items == len(lst)
        assert (row.precision, row.recall) == pytest.approx((p, rc))
    summary = evaluation.telemetry_summary(spark, d).first()
    assert summary.total_requests == len(reqs)
    assert summary.avg_precision == pytest.approx(
        sum(got[(q.kafka_partition, q.seq)].precision for q in reqs) / len(reqs))
