"""The stages of corpus preparation on small made-up tables."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus import TOKENIZER, workers_find_library

# The extra columns have names that the stages use for their own.
SCHEMA = "doc_id long, text string, score string, N_WORDS string, failures string, fingerprint string"

CLEAN = 300


def prose(rng, n=90):
    """Invented sentences; ``n`` words are enough for the rule on length."""
    words = "tree house river night stone bread cloud window garden letter music winter".split()
    return ". ".join(" ".join(rng.choices([f"{w}{i}" for w in words for i in "abcdefgh"], k=9)) for _ in range(n // 9)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    clean = [prose(rng) for _ in range(CLEAN)]
    question = " ".join(prose(rng, 27).split())
    rows = [*enumerate(clean), (950, clean[3]), (951, clean[4] + " End"), (5, clean[5]), (None, clean[6]),
            (None, prose(rng)), (None, prose(rng)), (960, "too short"), (961, None), (962, ""),
            (963, clean[7] + " " + question), *((i, f"{prose(rng)} vile slur{i % 5}.") for i in range(1000, 1100))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "s", "n", "f", "p") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i, _ in rows if i is not None], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def run_stage(spark, tables, name):
    folder, docs = tables
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {(r.score, r.N_WORDS, r.failures, r.fingerprint) for r in rows} == {("s", "n", "f", "p")}
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i or 0))


def test_toxic_documents_go(spark, tables):
    kept = run_stage(spark, tables, "toxicity")
    assert not any(i is not None and i >= 1000 for i in kept) and kept.count(None) == 3 and {*range(CLEAN), 961, 962} <= {*kept}


def test_low_quality_goes(spark, tables):
    kept = run_stage(spark, tables, "quality rules")
    assert not {960, 961, 962} & {*kept} and kept.count(None) == 3 and {*range(CLEAN), 963, 1000} <= {*kept}


def test_one_of_each_group_stays(spark, tables):
    kept = run_stage(spark, tables, "near-duplicates")
    # Of the three documents without an id, one is a copy of document 6.
    assert len({*kept}) == len(kept) - 1 and kept.count(None) == 2
    assert {*range(CLEAN)} <= {*kept} and not {950, 962} & {*kept}


def test_benchmark_passages_go(spark, tables):
    kept = run_stage(spark, tables, "decontamination")
    assert 963 not in kept and kept.count(None) == 3 and {*range(CLEAN), 961} <= {*kept}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_whole_run(spark, tables):
    rows = corpus_pipeline.run(spark, tables[0]).collect()
    packed = {r.doc_id for r in rows}
    assert packed - {951} == {*range(CLEAN), None}
    # The texts can be read back from the ids, also those of documents without an id.
    tokenizer, texts, ids = Tokenizer.from_file(TOKENIZER), {(r.doc_id, r.text) for r in tables[1].collect()}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids.setdefault((r.row, r.doc_id), []).extend(r.ids)
    assert {(doc_id, tokenizer.decode(found[:-1])) for (_, doc_id), found in ids.items()} <= texts
    assert sum(doc_id is None for _, doc_id in ids) == 2


def test_stages_take_empty_tables(spark, tables):
    folder, docs = tables
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
