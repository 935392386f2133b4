"""Language identification, phrases and whitening against plain versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelflow.llm import language_id, phrases, whitening
from tests.llm.test_corpus import lower, workers_find_library

# Invented syllables that stand for three languages; "b" has two scripts.
SYLLABLES = {"a": ["ka", "to", "mi", "re"], "b": ["schl", "ung", "ei", "ör"], "c": ["да", "но", "ли", "во"]}


def prose(rng, lang, n):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, "abc"[i % 3], rng.randint(3, 60)), "abc"[i % 3], 0.5) for i in range(300)]
    rows += [(900 + i, "λόγος και φως εν αρχή ην", "b", 0.5) for i in range(20)] + [rows[0], (None, "kato mire", None, 0.5)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    centroids = language_id.fit(train)
    assert {*centroids.languages} == {"a", "b", "c"}
    odd = [None, "", " 12 $ ", "ΛΌΓΟΣ και φως εν αρχή ην", "WXQ ZZYX QQW", "12 KATO mire " * 200_000]
    tests = [prose(rng, "abc"[i % 3], 20) for i in range(90)]
    found = language_id.predict(spark.createDataFrame(
        [(i, t, "x", -1.0) for i, t in enumerate([*tests, *odd])], "doc_id long, text string, lang string, score double"),
        centroids)
    assert found.columns == ["doc_id", "text", "lang", "language", "score", "rejected"]
    rows = sorted(found.collect())
    assert [r.language for r in rows[:90]] == [*"abc"] * 30 and all(0 < r.score <= 1 for r in rows[:90])
    assert sum(r.rejected for r in rows[:90]) < 5
    assert [(r.language, r.rejected) for r in rows[90:]] == [
        (None, False), (None, False), (None, False), ("b", False), (rows[94].language, True), ("a", rows[95].rejected)]
    nothing = language_id.fit(train.where("false"))
    assert {r.language for r in language_id.predict(train, nothing).collect()} == {None}
    assert language_id.predict(train.where("false"), centroids).count() == 0


def test_counts_do_not_depend_on_blocks(monkeypatch):
    import pyarrow as pa
    texts = pa.array(["Über die Brücke, 12 mal " * 9, "", "a b", None])
    whole = language_id._counts(texts)
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    assert (language_id._counts(texts) == whole).all()


def expected_phrases(rows, least, most, covered, longest):
    f, n = Counter(), Counter()
    for lang, t in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                     for i in range(len(words) - k + 1))
    frequent = [(lang, p, a) for (lang, p), a in f.items() if a >= least and len(p) > 1]
    around = defaultdict(int)
    for lang, p, a in frequent:
        for i in range(len(p)):
            for j in range(i + 1, len(p) + (i > 0)):
                around[lang, p[i:j]] = max(around[lang, p[i:j]], a)
    ranked = defaultdict(list)
    for lang, p, a in frequent:
        if 100 * around[lang, p] < covered * a:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)}


@pytest.mark.parametrize("least, most, covered, longest, shards", [(6, 1000, 100, 5, 4), (5, 7, 80, 3, 2), (3, 40, 100, 4, 1)])
def test_phrases_equal_a_full_count(spark, least, most, covered, longest, shards):
    rng = random.Random(least)
    words = ["red", "Red", "fox", "runs", "at", "night", "é", "a,", "b.", "c\td", "e\n", "x\x1cy", "f  g"]
    rows = [(rng.choice(["p", "q", None]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("p", "one two three four five six seven")] * 9 + [("q", None), (None, ""), ("und", "red fox"), ("p", "w " * 3000)]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (lang, t) in enumerate(rows)],
                                 "key long, text string, lang string, n int").repartition(5)
    found = phrases.collocations(docs, longest=longest, least=least, most=most, covered=covered, shards=shards,
                                 table_bits=15)
    assert {tuple(r) for r in found.collect()} == expected_phrases(rows, least, most, covered, longest)


def test_few_tasks_spell_a_frequent_phrase(spark, monkeypatch):
    made = []
    spelled = phrases._spelled
    monkeypatch.setattr(phrases, "_spelled", lambda *args: made.append(spelled(*args).localCheckpoint()) or made[-1])
    rng = random.Random(5)
    rows = [("p", " ".join(f"w{i}" for i in range(k, k + 6))) for k in range(0, 240, 6) for _ in range(rng.randint(90, 400))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(64)
    monkeypatch.setattr(phrases.tx, "small_batches", lambda spark: None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = phrases.collocations(docs, table_bits=18)
        assert {tuple(r) for r in found.collect()} == expected_phrases(rows, 100, 2000, 100, 5)
        tasks = made[0].rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    n_phrases = made[0].unionAll(made[1]).select("key").distinct().count()
    assert tasks > 60 and sum(m.count() for m in made) < 15 * n_phrases


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string"), table_bits=15).count() == 0


def test_jacobi_davidson_finds_the_largest_eigenvalues():
    rng = np.random.default_rng(4)
    factor = rng.standard_normal((150, 150))
    factor[:, 0] = factor[:, 1]  # one eigenvalue is 0
    matrix = factor @ factor.T
    matrix[:2] = matrix[:, :2] = 0
    matrix[0, 0] = matrix[1, 1] = 1e4  # the largest one occurs twice
    values, vectors = whitening.jacobi_davidson(lambda b: matrix @ b, 150, 6)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-9
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def test_minres_solves_each_column():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 12))
    matrix, right = matrix + matrix.T, rng.standard_normal((12, 3))
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 12), right)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((400, 9)) @ rng.standard_normal((9, 9)) / 3).tolist()
    vectors += [vectors[0], None, [1.0] * 8 + [None], [float("nan")] * 9, [float("inf")] * 9, [], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, v array<float>, n int")
    rows = whitening.usable(table, "v")
    found = whitening.fit(rows, 4)
    x = np.floor(np.array(vectors[:401], np.float32).astype(float) * 64).astype(int) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    got = whitening.whiten(rows, found, ["vec_id", "n"]).collect()
    assert len(got) == 401 * 4 and got[0].identity_error < 1e-10 and {r.n for r in got} == {401}
    table = np.zeros((401, 4))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum(int(d) ** 2 for d in 401 * x[r.vec_id] - x.sum(axis=0))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    assert np.allclose(np.cov(table.T, bias=True), np.eye(4), atol=1e-9)
    back = table * np.sqrt(found.values) @ found.directions.T
    assert np.allclose(back @ found.directions, (x - x.mean(axis=0)) @ found.directions)


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    for part in (table, table.where("false")):
        rows = whitening.usable(part, "v")
        assert whitening.whiten(rows, whitening.fit(rows), ["vec_id"]).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e11]) for i in range(5)], "vec_id long, v array<double>")
    rows = whitening.usable(line, "v")
    assert {r.component for r in whitening.whiten(rows, whitening.fit(rows), ["vec_id"]).collect()} == {1}


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[10**12, 5], [-10**12, 7]])
    sums = x.sum(axis=0).tolist()
    assert whitening._deviations(x, 10**4, sums) == [
        sum((10**4 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
