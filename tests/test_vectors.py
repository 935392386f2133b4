"""Similar vectors, found block by block, against every pair by hand."""

import itertools
import random
import re
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from reelflow.operators import audience, recommenders, similarity, vectors
from reelflow.plans import models
from tests import brute


def _ratings(spark, seed=3):
    rng = random.Random(seed)
    # Made up for the test: user 1 rated everything, user 2 nothing that others did.
    rows = {(1, f"m{i}"): rng.randint(0, 5) for i in range(30)} | {(2, "alone"): 5}
    rows |= {(rng.randint(3, 40), f"m{int(30 * rng.random() ** 2)}"): rng.randint(0, 5) for _ in range(200)}
    return rows, spark.createDataFrame([(*k, v) for k, v in rows.items()],
                                       "user_id bigint, movie_id string, rating int")


def _all_pairs(rows):
    by_user = {}
    for (u, m), x in rows.items():
        by_user.setdefault(u, {})[m] = x
    norm = {u: sum(x * x for x in v.values()) ** 0.5 for u, v in by_user.items()}
    pairs = {(u, v): sum(x * b.get(m, 0) for m, x in a.items()) for u, a in by_user.items()
             for v, b in by_user.items() if u != v}
    return {(u, v): dot / (norm[u] * norm[v]) for (u, v), dot in pairs.items() if dot}


def test_blocks_give_every_pair_and_the_nearest(spark):
    rows, r = _ratings(spark)
    expected = _all_pairs(rows)
    entries = similarity.user_vectors(r)
    for size in (20, 1000):
        found = vectors.similar(entries, entries, block_entries=size).collect()
        assert {(x.id, x.neighbor_id): round(x.sim, 12) for x in found} == {
            k: round(v, 12) for k, v in expected.items()}
        assert len(found) == len(expected) == sum(x.related for x in found)
    best = {}
    for (u, v), sim in expected.items():
        best.setdefault(u, []).append((round(sim, 9), v))
    near = vectors.similar(entries, entries, 4, block_entries=20).withColumnRenamed("id", "user_id")
    got = {}
    for x in similarity.ranked_neighbors(near, "user_id", 4).orderBy("user_id", "rank").collect():
        got.setdefault(x.user_id, []).append((x.sim, x.neighbor_id))
    assert got == {u: sorted(v, reverse=True)[:4] for u, v in best.items()}
    assert near.agg({"related": "sum"}).first()[0] == len(expected)


def test_lists_are_the_same_without_a_stored_similarity_table(spark):
    _, r = _ratings(spark)
    sims = similarity.user_similarity(r)
    for recommend in (recommenders.recommend_user_based, recommenders.recommend_user_based_with_seen):
        found = sorted(map(tuple, recommend(r, top_n=8).collect()))
        assert found and found == sorted(map(tuple, recommend(r, sims, 8).collect()))


def test_offers_take_little_space(spark):
    entries = spark.range(12_000).selectExpr(
        "id % 1000 AS id", "(id % 1000 * 7 + pow(id div 1000, 2)) % 97 AS dim", "5 AS weight", "sqrt(300D) AS norm",
        "true AS offered").withColumn("dim", F.col("dim").cast("long"))
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    found, _ = vectors.offers(entries, 20, False, True)
    after = size()
    assert after > before
    assert after - before < 8 * found.count()  # an offer is four long numbers


def test_shared_audiences_without_shuffling_pairs(spark):
    watched = {"a": {1, 2, 3}, "b": {1, 2}, "c": {3}, "d": {1, 2, 4, 5}}
    df = spark.createDataFrame([(u, m) for m, users in watched.items() for u in users],
                               "user_id bigint, movie_id string")
    out = audience.also_watched(df, hot_threshold=1, salts=3)
    assert [tuple(x) for x in out.orderBy("movie_id", "rank").collect()] == [
        ("a", 1, "b", 2, 0.816496581), ("a", 2, "d", 2, 0.577350269),
        ("b", 1, "a", 2, 0.816496581), ("b", 2, "d", 2, 0.707106781),
        ("d", 1, "b", 2, 0.707106781), ("d", 2, "a", 2, 0.577350269)]
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", out._jdf.queryExecution().executedPlan().toString())
    assert keys and not [k for k in keys if "movie_id" in k and "other_id" in k]


def test_offers_across_blocks_pass_over_neighbours_without_news(spark):
    rng = random.Random(8)
    r = {u: {d: rng.randint(1, 5) for d in rng.sample(range(1, 30), 4)} for u in range(60)}
    r |= {u: {1: 5} for u in range(60, 260)}  # alike, so they offer each other nothing new
    rows = [(u, d, float(x), sum(y * y for y in m.values()) ** 0.5, x == 5) for u, m in r.items() for d, x in m.items()]
    entries = spark.createDataFrame(rows, "id long, dim long, weight double, norm double, offered boolean").localCheckpoint()
    found, related = vectors.offers(entries, 6, known=False, every=True, block_entries=150)
    sims, expected = brute.cosine_users(r), set()
    for u in r:
        near = [v for v in brute.walk_order(u, r, sims) if (u, v) in sims]
        new = [(d, p) for p, v in enumerate(near, 1) for d, x in r[v].items() if x == 5 and d not in r[u]]
        firsts = sorted({d: p for d, p in reversed(new)}.values())
        expected |= {(u, d, p) for d, p in new if len(firsts) < 6 or p <= firsts[5]}
    got = [tuple(x) for x in found.select("id", "dim", "p").collect()]
    assert set(got) == expected and len(got) == len(expected) < 260 * 40
    assert {x.id: x.related for x in related.collect()} == {u: sum(a == u for a, _ in sims) for u in r}


def _movies_of_many_sets(spark):
    """A movie for each three of twelve genres, so nearly as many genre sets as movies."""
    genres = {f"m{i:03}": set(c) for i, c in enumerate(itertools.combinations("ABCDEFGHIJKL", 3))} | {"z": {"A", "B", "C"}}
    return genres, spark.createDataFrame([(m, sorted(g)) for m, g in genres.items()], "movie_id string, genres array<string>")


def _nearest_movies(genres, seed, skipped, n):
    near = [(round(len(g & genres[seed]) / 3, 9) if m != seed else 0.0, m) for m, g in genres.items() if m not in skipped]
    return [m for _, m in sorted(near, reverse=True)[:n]]


def test_item_based_lists_store_no_pairs_of_genre_sets(spark, monkeypatch):
    genres, features = _movies_of_many_sets(spark)
    rated = {u: {f"m{7 * u:03}", f"m{7 * u + 1:03}"} for u in range(30)}
    r = spark.createDataFrame([(u, m, 5) for u, movies in rated.items() for m in movies],
                              "user_id bigint, movie_id string, rating int")
    stored = []

    def counted(df, store=recommenders.cut_lineage):
        stored.append((out := store(df)).count())
        return out

    monkeypatch.setattr(recommenders, "cut_lineage", counted)
    lists = {}
    for x in recommenders.recommend_item_based(r, features, 8).orderBy("user_id", "rank").collect():
        lists.setdefault(x.user_id, []).append(x.movie_id)
    assert lists == {u: _nearest_movies(genres, min(movies), movies, 8) for u, movies in rated.items()}
    assert max(stored) < 1000  # there are 30,000 pairs of sets that share a genre


def test_a_trained_model_is_stored_once(spark, monkeypatch):
    m = spark.range(1200).selectExpr("id % 40 AS user_id", "concat('m', id % 30) AS movie_id", "array('Drama') AS genres",
                                     "5 AS rating", "id AS ts", "0 AS kafka_partition", "id AS seq")
    stored = []

    def counted(df, store=models.cut_lineage):
        stored.append(df.columns)
        return store(df)

    for module in (models, similarity):
        monkeypatch.setattr(module, "cut_lineage", counted)
    users, items = models.fit_similarity(m)
    assert users.count() > 0 and items.count() == 30 * 29
    assert stored and not [c for c in stored if "neighbor_id" in c]  # pairs far outnumber ratings


def test_seeds_of_one_genre_set_share_a_ranking(spark, monkeypatch):
    genres, features = _movies_of_many_sets(spark)
    r = spark.createDataFrame([(u, m, 1) for u, m in enumerate(sorted(genres))], "user_id bigint, movie_id string, rating int")
    asked = []

    def similar(left, *args, find=vectors.similar, **options):
        asked.append(left.select("id").distinct().count())
        return find(left, *args, **options)

    monkeypatch.setattr(vectors, "similar", similar)
    lists = {}
    for x in recommenders.recommend_item_based_with_seen(r, features, 5).orderBy("user_id", "rank").collect():
        lists.setdefault(x.seed_movie_id, []).append(x.movie_id)
    assert lists == {m: _nearest_movies(genres, m, (), 5) for m in genres}
    assert asked == [220]  # sets, though 221 movies are seeds
