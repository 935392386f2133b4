"""Offline evaluation against a plain-Python version of its definition, and incident reports."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from reelflow.operators import incidents, ratings
from reelflow.plans import evaluation, models
from tests import brute


def latest(rows):
    out = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.ts, r.kafka_partition, r.seq)):
        if r.rating is not None:
            out[r.user_id][r.movie_id] = r.rating
    return dict(out)


def accuracy(listed, liked):
    hits = [i for i, movie in enumerate(listed, 1) if movie in liked]
    p, r = len(hits) / len(listed), len(hits) / len(liked)
    return p, r, 2 * p * r / (p + r) if hits else 0, 1 / hits[0] if hits else 0


def means(per_user):
    return (len(per_user), *(np.mean([*per_user.values()], axis=0) if per_user else [0] * 4))


def bracket(age):
    if age is None or age < 0:
        return "unknown"
    names = ["under_18", "18_to_25", "25_to_35", "35_to_50", "over_50"]
    return names[sum(age >= limit for limit in (18, 25, 35, 50))]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def split_rows(spark, folder):
    """The interaction rows, all and by split, and the genres of the movies in the train rows."""
    m = models.interactions(spark, folder)
    rows = m.collect()
    micros = lambda r: round(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
    low, high = np.quantile([micros(r) for r in rows], [0.6, 0.8])
    parts = defaultdict(list)
    for r in rows:
        parts["train" if micros(r) < low else "validation" if micros(r) < high else "test"].append(r)
    features = {r.movie_id: r.genres for r in ratings.item_features(
        spark.createDataFrame(parts["train"], m.schema)).collect()}
    return rows, parts, features


@pytest.fixture(scope="module")
def expected(split_rows):
    """Metrics of each evaluated user by (method, split), and all interaction rows."""
    rows, parts, features = split_rows
    known = latest(parts["train"])
    lists = {"user_based": brute.user_based_with_seen(known, brute.cosine_users(known), 40),
             "item_based": brute.item_based(known, features, brute.cosine_items(features), 1, False, 40)}
    found = {}
    for method, of in lists.items():
        for split in ("validation", "test"):
            found[method, split] = users = {}
            for user, rated in latest(parts[split]).items():
                liked = {i for i, x in rated.items() if x > 0}
                listed = [x[0] for x in of.get(user, []) if known[user].get(x[0], 0) <= 0][:20]
                if liked and listed:
                    users[user] = accuracy(listed, liked)
    return found, rows


def test_offline_evaluation_equals_plain_version(spark, folder, expected):
    found = {(r.method, r.split): r[2:] for r in evaluation.offline_evaluation(spark, folder).select(
        "method", "split", "users", "precision", "recall", "f1", "mrr").collect()}
    assert {*found} == {*expected[0]} and any(expected[0].values())
    for key, users in expected[0].items():
        assert found[key] == pytest.approx(means(users))


def test_split_and_segments_equal_plain_version(spark, folder, expected):
    for r in evaluation.evaluate_split(spark, folder).select("split", "users", "precision", "recall", "f1", "mrr").collect():
        assert r[1:] == pytest.approx(means(expected[0]["user_based", r.split]))
    first = defaultdict(dict)
    for r in sorted(expected[1], key=lambda r: (r.ts, r.kafka_partition, r.seq)):
        for name in ("gender", "occupation", "age"):
            if r[name] is not None:
                first[r.user_id].setdefault(name, r[name])
    groups = defaultdict(dict)
    for user, values in expected[0]["user_based", "test"].items():
        known = first[user]
        for name, value in (("gender", known.get("gender")), ("occupation", known.get("occupation")),
                            ("age_bracket", bracket(known.get("age")))):
            if value is not None:
                groups[name, value][user] = values
    found = {(r.attribute, r.segment): r[2:] for r in evaluation.evaluate_by_segment(spark, folder).select(
        "attribute", "segment", "users", "precision", "recall", "f1", "mrr").collect()}
    assert {*found} == {*groups}
    assert all(found[g] == pytest.approx(means(users)) for g, users in groups.items())


def test_served_models_equal_plain_version(spark, folder, split_rows):
    _, parts, features = split_rows
    known = latest(parts["train"])
    votes = {r.movie_id: (-(r.vote_average or 0), -(r.vote_count or 0)) for r in parts["train"]}
    top = sorted(votes, key=lambda i: (*votes[i], i))[:20]
    lists = {"user_based": brute.user_based(known, brute.cosine_users(known)),
             "item_based": brute.item_based(known, features, brute.cosine_items(features), 4, True),
             "popular": {u: [(i,) for i in top] for u in known}}
    found = {(r.method, r.split): r for r in evaluation.compare_served_models(spark, folder).collect()}
    assert len(found) == 8
    for method, of in lists.items():
        for split in ("validation", "test"):
            scores, movies = {}, set()
            for user, rated in latest(parts[split]).items():
                liked = {i for i, x in rated.items() if x > 0}
                if liked and user in known:
                    listed = [x[0] for x in of.get(user, [])]
                    scores[user] = accuracy(listed, liked) if listed else (0, 0, 0, 0)
                    movies |= {*listed}
            r = found[method, split]
            assert (r.users, r.precision, r.recall, r.f1, r.mrr) == pytest.approx(means(scores))
            assert r.movies == len(movies)


def test_incident_worked_case(spark):
    at = lambda minute, second=0: dt.datetime(2025, 2, 1, 12, minute, second)
    alerts = spark.createDataFrame([(at(10), at(12), at(20)), (at(50), at(52), at(53))],
                                   "started_at timestamp, fired_at timestamp, ended_at timestamp")
    requests = spark.createDataFrame(
        [(at(5), 1, "b", 500), (at(12), 1, "b", 500), (at(19, 59), None, "a", 504), (at(13), 2, "a", 500),
         (at(14), 3, "c", 200), (at(4, 59), 4, "c", 500), (at(20), 5, "c", 500), (at(15), 6, "c", None)],
        "ts timestamp, user_id long, host string, status int")
    busy = spark.createDataFrame([("x", at(1), at(10)), ("x", at(12), at(40)), ("y", at(21), at(30))],
                                 "instance string, started_at timestamp, ended_at timestamp")
    rows = incidents.incident_report(alerts, requests, busy).orderBy("started_at").collect()
    assert [r[3:] for r in rows] == [(5, 4, 2, "a", 2), (0, 0, 0, None, 0)]
