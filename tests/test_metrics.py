"""Evaluation, drift, monitoring and experiment arithmetic on small inputs
made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelflow.functions.stats import chi_square_upper_tail, student_t_two_sided
from reelflow.operators import drift, experiments, monitoring


def test_js_divergence_bounds(spark):
    base = spark.createDataFrame([(1, 0.5), (2, 0.5)], "rating int, share double")
    same = spark.createDataFrame([("m", 1, 0.5), ("m", 2, 0.5)],
                                 "period string, rating int, share double")
    apart = spark.createDataFrame([("m", 3, 1.0)], "period string, rating int, share double")
    assert drift.js_against(same, base, "rating").first().js == pytest.approx(0.0)
    assert drift.js_against(apart, base, "rating").first().js == pytest.approx(math.log(2))


def test_activity_change_worked_case(spark):
    rows = []
    for period, n_rows, n_users in (("b", 390, 95), ("c", 225, 57)):
        for i in range(n_rows):
            rows.append((period, i % n_users, "m", 3))
    ev = spark.createDataFrame(rows, "period string, user_id bigint, movie_id string, rating int")
    p = {r.period: r for r in drift.activity_profile(ev, F.col("period")).collect()}
    assert p["c"].rows / p["b"].rows == pytest.approx(0.576923, abs=1e-6)
    change = abs(p["c"].activity_mean - p["b"].activity_mean) / p["b"].activity_mean
    assert change == pytest.approx(0.038462, abs=1e-6)


def test_recall_worked_case(spark):
    t = [dt.datetime(2025, 2, 1, 0, i) for i in range(4)]
    watches = spark.createDataFrame(
        [(1, t[0], 0, 1, "a"), (1, t[2], 0, 3, "c"), (1, t[3], 0, 4, "b")],
        "user_id bigint, ts timestamp, kafka_partition int, seq bigint, movie_id string")
    requests = spark.createDataFrame([(1, t[1], 0, 2, ["a", "b"])],
                                     "user_id bigint, ts timestamp, kafka_partition int, "
                                     "seq bigint, items array<string>")
    got = monitoring.scoped_recall(watches, requests, ["user_id"],
                                   ["ts", "kafka_partition", "seq"],
                                   F.date_trunc("hour", "ts"))
    assert [r.recall for r in got.orderBy("ts").collect()] == \
        pytest.approx([0.0, 0.5, 2 / 3])


def test_sustained_runs(spark):
    base = dt.datetime(2025, 2, 1)
    ticks = [(base + dt.timedelta(seconds=15 * i), i not in (3, 20)) for i in range(40)]
    df = spark.createDataFrame(ticks, "tick timestamp, breach boolean")
    runs = monitoring.sustained_runs(df, [], 120).orderBy("started_at").collect()
    assert [(r.started_at, r.fired_at, r.ended_at) for r in runs] == [
        (base + dt.timedelta(seconds=60), base + dt.timedelta(seconds=180),
         base + dt.timedelta(seconds=285)),
        (base + dt.timedelta(seconds=315), base + dt.timedelta(seconds=435),
         base + dt.timedelta(seconds=585))]


def test_p_values(spark):
    r = spark.range(1).select(
        chi_square_upper_tail(F.lit(3.841459), F.lit(1)).alias("c"),
        student_t_two_sided(F.lit(2.228139), F.lit(10)).alias("t")).first()
    assert r.c == pytest.approx(0.05, abs=1e-6) and r.t == pytest.approx(0.05, abs=1e-6)


def test_weighted_assignment_laws(spark):
    arms = experiments.arm_rows(spark.createDataFrame(
        [("A", "a", 0.7), ("B", "b", 0.3), ("C", "c", 0.0)],
        "variant string, backend string, weight double"))
    req = spark.range(20000).select(F.lit(0).alias("kafka_partition"),
                                    F.col("id").alias("seq"), F.lit(1).alias("user_id"))
    got = {r.variant: r["count"] for r in
           experiments.assign_weighted(req, arms).groupBy("variant").count().collect()}
    assert "C" not in got and abs(got["A"] / 20000 - 0.7) < 0.02
