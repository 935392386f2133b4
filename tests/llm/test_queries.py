"""The corpus queries over stored tables, against plain-Python versions of what they return."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reelflow.llm import queries
from tests.llm.test_corpus import TOKENIZER, lower, words, workers_find_library
from tests.llm.test_statistics import expected_phrases


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def by_id(frame, docs):
    rows = frame.collect()
    assert len(rows) == len(docs) and {r.doc_id for r in rows} == {*docs}
    return {r.doc_id: r for r in rows}


def test_likelihood_learns_from_nine_tenths(spark, folder, docs):
    tokens = {i: [*words(lower(d.text)), None] for i, d in docs.items()}
    counts = Counter(t for i in docs if fold(i, 10) for t in tokens[i])
    total = sum(counts.values())
    for i, r in by_id(queries.score_likelihood(spark, folder), docs).items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 10) == 0, len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_quality_verdicts(spark, folder, docs):
    for r in by_id(queries.judge_quality(spark, folder), docs).values():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed) and r.kept == (r.kept and not r.base_failed)


def test_contamination_by_share_of_words(spark, folder, docs):
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(s))
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = split(item.text)
        for k in range(max(len(w) - 13, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(item.item_id))
    lengths = {len(w) for w in windows}
    for i, r in by_id(queries.find_benchmark_passages(spark, folder), docs).items():
        w, hit, items = split(docs[i].text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit |= {*range(k, k + n)}
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(items))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packed_pieces(spark, folder, docs):
    tokenizer, sequences = Tokenizer.from_file(TOKENIZER), {}
    rows = queries.pack_documents(spark, folder).collect()
    ids = {i: tokenizer.encode(d.text or "", add_special_tokens=False).ids + [2] for i, d in docs.items()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and (r.piece > 0) == (r.start > 0)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 1024 + 3


def test_fingerprints_and_their_groups(spark, folder, docs):
    prints = {}
    for i, d in docs.items():
        w = words(lower(d.text))
        shingles = [" ".join(w[k:k + 4]) for k in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    links = [(i, j) for i in docs for j in docs if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    for _ in docs:
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    for i, r in by_id(queries.group_near_duplicates(spark, folder), docs).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])


def test_shards_hold_all_bytes(spark, folder, docs):
    rows, slots, where = by_id(queries.shard_documents(spark, folder), docs), {}, {}
    for i, r in rows.items():
        text = (docs[i].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
        assert where.setdefault(text, r.shard) == r.shard
    assert {*slots} <= {*range(16)} and all(sorted(s) == [*range(len(s))] for s in slots.values())


@pytest.mark.parametrize("query, folds, out, threshold, label, least", [
    (queries.score_quality, 3, 1, 0.5, "quality", 0.9), (queries.score_toxicity, 4, 2, 0.3, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, query, folds, out, threshold, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = query(spark, folder).collect()
    assert all(r.held_out == (fold(r.doc_id, folds) == out) and 0 <= r.score <= 1
               and r.predicted == int(r.score >= threshold) for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 1000 and sum(judged) >= least * len(judged)


def test_languages(spark, docs, folder):
    right = []
    for i, r in by_id(queries.identify_languages(spark, folder), docs).items():
        letters = any(c.isalpha() for c in docs[i].text or "")
        assert r.held_out == (fold(i, 3) == 1) and (r.lang_pred == "und") == (not letters) and 0 <= r.score <= 1
        right += [r.lang_pred == docs[i].lang] * (r.held_out and letters)
    assert sum(right) >= 0.95 * len(right)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {html: max(i for i in pages if pages[i] == html) for html in pages.values()}
    rows = queries.archive_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r.page_id]
        revisit = len(html) >= 1000 and last[html] != r.page_id
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None)


def test_phrases_and_components(spark, folder, docs):
    found = {tuple(r) for r in queries.mine_phrases(spark, folder).collect()}
    assert found == expected_phrases([(d.lang, d.text) for d in docs.values()], 100, 2000, 100, 5)
    rows = queries.whiten_embeddings(spark, folder).collect()
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert len(rows) == 32 * vectors and {r.n for r in rows} == {vectors} and rows[0].identity_error < 1e-9
