"""The rating model and the value of retraining, against plain-Python versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from reelflow.operators import prediction
from reelflow.plans import evaluation, interactions
from reelflow.plans.prediction import predict_ratings
from tests import brute
from tests.test_evaluation import accuracy, latest

COLUMNS = "user_id long, movie_id string, vote_average double, rating int"


def made_up_ratings(n, seed=3):
    """Users and movies with a taste and a quality of their own (made up for the test)."""
    rng = np.random.default_rng(seed)
    taste, quality = rng.normal(0, .7, 40), rng.normal(0, .7, 30)
    rows = []
    for u, m in zip(rng.integers(0, 40, n).tolist(), rng.integers(0, 30, n).tolist()):
        rating = round(float(np.clip(3.3 + taste[u] + quality[m] + rng.normal(0, .5), 1, 5)))
        rows.append((u, f"m{m}", None if m % 7 == 0 else 6 + 1.5 * float(quality[m]), rating))
    return rows


def plain_model(rows, strength):
    rows = [r for r in rows if r[3] is not None and 1 <= r[3] <= 5]
    mean = np.mean([r[3] for r in rows])
    slope, intercept = np.polyfit(*zip(*((r[2], r[3]) for r in rows if r[2] is not None)), 1)
    line = lambda vote: mean if vote is None else intercept + slope * vote
    movies, users = defaultdict(list), defaultdict(list)
    for u, m, vote, rating in rows:
        movies[m].append(rating - line(vote))
    effect = {m: sum(x) / (len(x) + strength) for m, x in movies.items()}
    for u, m, vote, rating in rows:
        users[u].append(rating - line(vote) - effect[m])
    habit = {u: sum(x) / (len(x) + strength) for u, x in users.items()}
    return lambda u, m, vote: min(5, max(1, line(vote) + effect.get(m, 0) + habit.get(u, 0)))


def test_predictions_equal_plain_version_and_beat_the_mean(spark, tmp_path):
    rows = made_up_ratings(1500)
    past, check, later = rows[:900] + [(1, "m1", 6.0, 10), (2, "m2", 6.0, None)], rows[900:1200], rows[1200:]
    later += [(99, "m1", 6.0, 3), (1, "new", None, 4), (None, None, None, None)]
    frame = lambda x: spark.createDataFrame(x, COLUMNS)
    model = prediction.fit(frame(past))
    errors = {s: np.mean([(plain_model(past, s)(*r[:3]) - r[3]) ** 2 for r in check]) for s in prediction.STRENGTHS}
    best = prediction.best_strength(model, frame(check))
    assert best == min(errors, key=errors.get)
    model.only(best).save(str(tmp_path))
    found = prediction.load(spark, str(tmp_path)).predict(frame(later)).collect()
    plain = plain_model(past, best)
    assert len(found) == len(later)
    assert all(r.predictions == [pytest.approx(plain(*r[:3]))] for r in found)
    rated = [r for r in found if r.rating is not None]
    error = lambda of: math.sqrt(np.mean([(of(r) - r.rating) ** 2 for r in rated]))
    assert error(lambda r: r.predictions[0]) < .8 * error(lambda r: model.mean)


def test_without_ratings_the_middle_is_expected(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    model = prediction.fit(nothing)
    strength = prediction.best_strength(model, nothing)
    rows = model.only(strength).predict(spark.createDataFrame([(1, "a", 7.0, 2), (1, "a", None, 2)], COLUMNS))
    assert model.mean is None and [r.predictions for r in rows.collect()] == [[3.0], [3.0]]


def test_weekly_accuracy_equals_plain_version(spark):
    start = dt.datetime(2025, 2, 8, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(5)
    rows = [(0, i, start + dt.timedelta(days=float(rng.uniform(-7, 28))), int(rng.integers(1, 25)),
             f"m{rng.integers(0, 60)}", int(rng.choice([0, 3, 4, 5, 5])), float(rng.integers(1, 9)), 10)
            for i in range(260)]
    rows = [(*r[:6], float(int(r[4][1:]) % 9), 10) for r in rows if not 14 <= (r[2] - start).days < 21]
    m = spark.createDataFrame(rows, "kafka_partition int, seq long, ts timestamp, user_id long, movie_id string, "
                                    "rating int, vote_average double, vote_count long")
    kept = m.collect()
    naive = start.replace(tzinfo=None)

    def lists(until):
        known = latest([r for r in kept if r.ts < until])
        votes = {r.movie_id: r.vote_average for r in kept if r.ts < until}
        top = sorted(votes, key=lambda i: (-votes[i], i))[:20]
        based = brute.user_based(known, brute.cosine_users(known))
        return lambda u: [x[0] for x in based.get(u, [])] if u in known else top

    expected = {}
    for week in range(4):
        opens = naive + dt.timedelta(weeks=week)
        truth = latest([r for r in kept if opens <= r.ts < opens + dt.timedelta(weeks=1)])
        truth = {u: {i for i, x in rated.items() if x > 0} for u, rated in truth.items()}
        for name, of in (("fixed", lists(naive)), ("retrained", lists(opens))):
            scores = [accuracy(of(u), liked) if of(u) else (0, 0, 0, 0) for u, liked in truth.items() if liked]
            if scores:
                expected[opens.date(), name] = (len(scores), *np.mean(scores, axis=0))
    found = {(r.week_start, r.model): r[2:] for r in evaluation.weekly_accuracy(m, start).collect()}
    assert {*found} == {*expected} and len(found) == 6
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert evaluation.weekly_accuracy(m.limit(0), start) is None
