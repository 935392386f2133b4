"""Whole-job reports: audit, drift by genre, model comparison and experiments."""

import math
import os
import statistics

import pytest

from reelflow.plans import drift, evaluation, experiments, ingest, interactions


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_experiment_report_on_worked_trials(spark, tmp_path):
    """Made-up trials: 6 for arm A, 4 for B, one logged twice, one of no arm, and an idle arm C."""
    d = str(tmp_path)
    a, b = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [4.0, 6.0, 8.0, 10.0]
    trials = [(i, "a:1" if i < 6 else "b:1", x) for i, x in enumerate(a + b)]
    spark.createDataFrame([*trials, trials[0], (99, None, 50.0)], "trial_id long, backend string, duration_s double"
                          ).selectExpr("*", "200 AS http_status").write.parquet(f"{d}/ab_trials.parquet")
    spark.createDataFrame([("A", "a:1", 0.5), ("B", "b:1", 0.5), ("C", "c:1", 0.0)],
                          "variant string, backend string, weight double").write.parquet(f"{d}/arms.parquet")
    rows = {r.variant: r for r in experiments.ab_test_report(spark, d).collect()}
    pooled = (5 * statistics.variance(a) + 3 * statistics.variance(b)) / 8
    t = (3.5 - 7.0) / math.sqrt(pooled * (1 / 6 + 1 / 4))
    for r in rows.values():
        assert (r.chi2, r.t_stat) == (pytest.approx(0.4), pytest.approx(t))
        assert r.chi2_p == pytest.approx(math.erfc(math.sqrt(0.2)))  # one degree of freedom
        assert 0.01 < r.t_p < 0.05  # 2.306 and 3.355 are the bounds with 8 degrees
    assert [(r.trials, r.mean_s, r.median_s) for _, r in sorted(rows.items())] == [
        (6, 3.5, 3.5), (4, 7.0, 7.0), (0, None, None)]


def test_genre_drift_of_equal_and_disjoint_mixes(spark):
    catalog = spark.createDataFrame([("w", ["War", "War", "Unlisted"]), ("d", ["Drama"])],
                                    "movie_id string, genres array<string>")
    amounts = spark.createDataFrame(
        [("w", "2025-01", 7), ("w", "2025-02", 300), ("d", "2025-03", 100), ("d", "2025-04", 99), ("gone", "2025-05", 500)],
        "movie_id string, month string, amount long")
    found = {r.month: (r.baseline_month, r.amount, round(r.genre_js, 6), r.drift_detected)
             for r in drift.genre_drift(amounts, catalog).collect()}
    assert found == {"2025-02": ("2025-01", 300, 0.0, False), "2025-03": ("2025-01", 100, 0.693147, True),
                     "2025-05": ("2025-01", 500, 0.0, False)}
    assert drift.genre_drift(amounts.where("false"), catalog).count() == 0


def test_audit_accounts_for_every_rating(spark, small):
    key = ["kafka_partition", "seq"]
    audit = interactions.audit_interactions(spark, small)
    found = [tuple(r) for r in audit.select(*key).collect()]
    assert sorted(found) == sorted(tuple(r) for r in ingest.parse_rating_events(spark, small).select(*key).collect())
    kept = audit.where("outcome = 'kept'").select(*key)
    assert sorted(map(tuple, kept.collect())) == sorted(
        map(tuple, interactions.merge_interactions(spark, small).select(*key).collect()))


def test_models_are_compared_on_the_same_users(spark, small):
    rows = evaluation.compare_served_models(spark, small).collect()
    assert {(r.method, r.split) for r in rows} == {
        (m, s) for m in ("user_based", "item_based", "popular", "hybrid") for s in ("validation", "test")}
    assert len(rows) == 8 and len({(r.split, r.users) for r in rows}) == 2
    for r in rows:
        assert all(0 <= x <= 1 for x in (r.precision, r.recall, r.f1, r.mrr))
        assert r.method != "popular" or r.movies <= 20
