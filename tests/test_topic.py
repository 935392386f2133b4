"""Broker records, offset ranges, journalled lookups and the uptake of served lists."""

import datetime as dt
import json
import os
import random
import time

import pytest

from reelflow.operators import lookups, recommenders, similarity, uptake
from reelflow.plans import lookups as lookup_jobs
from reelflow.plans import models, monitoring
from reelflow.sources import journal
from reelflow.streaming import  seen
from tests.support import compare_with_sql, diff, spark_rows


def test_offset_ranges_know_every_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "_MERGED", 3)
    monkeypatch.setattr(seen, "_BLOCK", 16)
    rng, known, folder = random.Random(4), set(), str(tmp_path / "taken")
    for batch_id in range(8):
        rows = [(rng.randrange(2), rng.randrange(60)) for _ in range(25)]
        batch = spark.createDataFrame([*rows, *rows[:3]], "kafka_partition int, seq long")
        for _ in range(1 + (batch_id in (2, 4))):  # some batches are replayed
            got = sorted(map(tuple, seen.new_records(batch, folder, batch_id).collect()))
            assert got == sorted({*rows} - known)
            seen.mark_taken(batch, folder, batch_id)
        known |= {*rows}
    dense = spark.range(0, 16 * 50).selectExpr("5 AS kafka_partition", "id AS seq")
    seen.mark_taken(dense, folder, 8)
    ranges = seen._ranges(dense, folder, 9).where("kafka_partition = 5")
    assert ranges.count() == 50 and seen.new_records(dense, folder, 9).isEmpty()


def test_lookups_are_made_once(spark, tmp_path):
    """A made-up service: ids that end in 0 are unknown, and "7" fails on the first day."""
    day = {"failing": True}

    def service(key):
        if key == "7" and day["failing"]:
            return None, None
        return (404, "unknown") if key.endswith("0") else (200, f"found {key}")

    keys = spark.createDataFrame([("user", str(i)) for i in range(30)] + [("user", "3"), ("user", None), ("movie", "3")],
                                 "source string, key string")
    folder = str(tmp_path / "journal")
    ask = lambda some: {(r.source, r.key): (r.status_code, r.body) for r in journal.look_up(
        some, folder, {"user": service, "movie": service}, per_second=200, at_a_time=12).collect()}
    began = time.monotonic()
    first = ask(keys)
    assert time.monotonic() - began > (31 - spark.sparkContext.defaultParallelism) / 200
    assert len(first) == 31 and first["user", "7"] == (None, None) and first["user", "10"] == (404, "unknown")
    asked = lambda: spark.read.parquet(folder).count()
    assert asked() == 31
    day["failing"] = False
    assert ask(keys)["user", "7"] == (200, "found 7") and asked() == 32
    assert ask(keys.where("source = 'movie'")) == {("movie", "3"): (200, "found 3")} and asked() == 32


def test_uptake_of_lists(spark, sf001):
    """The lists [a, b] and [a]; the watches c, a, a between them and b after both."""
    at = lambda minute: dt.datetime(2025, 2, 1, 9 + minute // 3, minute)
    watches = spark.createDataFrame([(0, s, at(s), 1, m) for s, m in ((0, "a"), (2, "c"), (3, "a"), (4, "a"), (6, "b"))],
                                    "kafka_partition int, seq long, ts timestamp, user_id long, movie_id string")
    requests = spark.createDataFrame([(0, 1, at(1), 1, "h", 200, ["a", "b"]), (0, 5, at(5), 1, "h", 200, ["a"]),
                                      (0, 6, at(6), None, "h", 200, ["b"]), (0, 7, at(7), 1, "h", 500, None)],
                                     "kafka_partition int, seq long, ts timestamp, user_id long, host string, status int, items array<string>")
    row = uptake.recommendation_uptake(watches, requests).first()
    assert (row.day, row.host, row.lists, row.taken_up, row.uptake) == (dt.date(2025, 2, 1), "h", 2, 1, 0.5)
    assert uptake.recommendation_uptake(watches, requests.where("false")).count() == 0
    assert compare_with_sql(monitoring.recommendation_uptake(spark, sf001), monitoring.RECOMMENDATION_UPTAKE_SQL, sf001) == ""


def test_user_lists_from_stored_inputs(spark, sf001, tmp_path):
    """Stored inputs are partitioned otherwise than those a job has just made."""
    r = models.latest(spark, sf001)
    r.write.parquet(str(tmp_path / "ratings"))
    similarity.user_similarity(r).write.parquet(str(tmp_path / "similar"))
    got = recommenders.recommend_user_based(spark.read.parquet(str(tmp_path / "ratings")),
                                            spark.read.parquet(str(tmp_path / "similar")))
    assert diff(spark_rows(got), spark_rows(models.recommend_user_based(spark, sf001))) == ""


def test_replies_keep_their_text(spark):
    """Made-up replies: numbers as written, and objects that name a key twice."""
    bodies = ['{"id":"x","title":"A","genres":[],"popularity":12.340,"budget":1E+2,"vote_average":-0.0,"runtime":90}',
              '{"id":"x","title":"A","title":"B","genres":[{"name":"Drama","name":"War"}]}', '{"id":"x","id":"y"}}',
              '{"id":1,"id":2']
    fetches = spark.createDataFrame([(f"m{i}", dt.datetime(2025, 3, 1), 200, b) for i, b in enumerate(bodies)],
                                    "movie_id string, fetched_at timestamp, status_code int, body string")
    reasons = {r.movie_id: r.reason for r in lookups.reply_validity(fetches, lookups.MOVIE_REQUIRED).collect()}
    assert reasons == {"m0": None, "m1": None, "m2": "not_json", "m3": "not_json"}
    flat = {r.movie_id: r for r in lookups.flatten_catalog(fetches).collect()}
    assert (flat["m0"].popularity, flat["m0"].budget, flat["m0"].vote_average, flat["m0"].runtime) == ("12.340", "1E+2", "-0.0", "90")
    assert (flat["m1"].title, flat["m1"].genres) == ("B", "War")
