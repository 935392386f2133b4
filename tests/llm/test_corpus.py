"""The corpus operators against plain-Python versions, on small made-up rows."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelflow.llm import (decontamination, packing, quality_classifier, quality_rules, sharding, simhash,
                          suffix_tree, text, tool_calls, toxicity, warc)
from reelflow.llm.components import connected_components
from reelflow.llm.learning import labelled_sample

SCHEMA = "doc_id long, text string, score string, N_WORDS string"  # with names that clash
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(autouse=True, scope="module")
def workers_find_library():
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [os.path.dirname(os.path.dirname(os.path.dirname(__file__))), os.environ.get("PYTHONPATH", "")])


def made_up_texts():
    """Invented texts with odd ones among them: null, empty, blank, long, repeated."""
    rng = random.Random(5)
    words = ["Tree", "house", "the", "of", "river,", "Ünder", "night.", "a", "12", "|", "go\n", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    return [*texts, None, "", " \n\t ", texts[3], texts[3], "one two", "word " * 30_000, "<|endoftext|> a  b\n\n c ",
            "\x1f\x85z \x0b　 w", "no.spaces!here?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "n") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", "s", "n"), rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s or "")


def words(s):
    return re.findall(r"[^\x20\x09-\x0D]+", s or "")


def test_suffix_tree_base_scores_and_normalised_states(docs, nothing):
    tree = suffix_tree.fit(docs, min_evidence=0.5)
    counts = Counter(w for r in docs.collect() for w in [*words(lower(r.text)), None])
    n, v = sum(counts.values()), len(counts)
    assert (tree.tokens, tree.distinct) == (n, v)
    for row in suffix_tree.score(docs, tree).collect():
        tokens = [*words(lower(row.text)), None]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), len(tokens))
        assert row.base_score == pytest.approx(base)
    # In each state, given followers and the share left to the suffix state make 1.
    for level, longer in zip(tree.levels, tree.levels[1:]):
        given = np.bincount(longer.keys // len(tree.words), longer.share, len(level.keys))
        states = ~np.isnan(level.back)
        assert np.allclose((given + level.back)[states], 1)
    assert sum(np.nansum(~np.isnan(x.back)) for x in tree.levels) > 0
    empty = suffix_tree.fit(nothing)
    assert suffix_tree.score(docs, empty).agg({"n_known": "sum"}).first()[0] == 0
    assert suffix_tree.score(nothing, tree).count() == 0


def test_suffix_tree_prefers_familiar_order(spark):
    train = spark.createDataFrame([(i, "red fox runs home at night " * 5) for i in range(40)]
                                  + [(i, "at home red night runs fox") for i in range(3)], "doc_id long, text string")
    tree = suffix_tree.fit(train)
    known, odd = suffix_tree.score(spark.createDataFrame(
        [(1, "red fox runs home"), (2, "home runs fox red")], "doc_id long, text string"), tree).orderBy("doc_id").collect()
    assert known.score > odd.score and known.score > known.base_score


def test_rare_contexts_equal_plain_counts():
    rng = random.Random(3)
    size, uniform = 6, 1 / 6
    learnt = [(rng.randrange(4), rng.randrange(2), min(rng.randrange(9), size - 1)) for _ in range(150)]
    asked = [(c, b, w) for c in range(5) for b in range(2) for w in range(size)]
    spots = np.zeros(len(learnt) + len(asked), suffix_tree._SPOT)
    for i, (context, before, word) in enumerate([*learnt, *asked]):
        spots[i] = (context, word, (before,), uniform, i < len(learnt))

    def chance(p, history, word, evidence):
        """``p``: each word's chance in the suffix state."""
        follows = Counter(w for *h, w in learnt if tuple(h[:len(history)]) == history)
        n = max(follows.total(), 1)
        given = {w: (k - 0.75) / n for w, k in follows.items() if k > 1}
        new = [given.get(w, 0) + (1 - sum(given.values())) * p[w] for w in range(size)]
        gain = sum(k * math.log(new[w] / p[w]) for w, k in follows.items())
        return new if gain >= evidence else p

    for evidence in (0.5, 3):
        found = suffix_tree.rare_states(spots, evidence)
        for (context, before, word), p in zip([*learnt, *asked], found):
            short = chance([uniform] * size, (context,), word, evidence)
            assert p == pytest.approx(chance(short, (context, before), word, evidence)[word], rel=1e-5)
        assert np.allclose(found[len(learnt):].reshape(-1, size).sum(axis=1), 1)
    back = suffix_tree.unpack(suffix_tree.pack(spots).tobytes())
    assert all((back[f] == spots[f]).all() for f in ("context", "word", "before"))
    assert np.allclose(back["chance"], uniform, rtol=3e-4)


def test_texts_that_occur_twice_are_likelier(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([*texts, *texts[:20]])] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tree = suffix_tree.fit(docs)
    for tokens in (1 << 21, 500):  # in one part, and in many
        found = {r.doc_id: r for r in suffix_tree.score(docs, tree, learn=F.lit(True), part_tokens=tokens).collect()}
        assert len(found) == len(rows)
        assert all(found[i].score == pytest.approx(found[120 + i].score) for i in range(20))
        assert min(found[i].score for i in range(20)) > max(found[i].score for i in range(20, 120)) + 50


def test_quality_measures_and_ablation(docs, nothing):
    rows = quality_rules.ledger(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        w, seen, hit = words(row.text), set(), set()
        windows = Counter(zip(w, w[1:], w[2:]))
        for i in range(len(w) - 2):
            hit |= {i, i + 1, i + 2} if windows[tuple(w[i:i + 3])] > 1 else set()
        lines = [x for x in (row.text or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(w), sum(map(len, w)), len(hit), len(lines) - len({*lines}),
            len(re.findall(r"[#*$%&|<>]", row.text or ""))), seen
    found = {r["rule"]: r for r in quality_rules.ablation(quality_rules.ledger(docs), "web-1").collect()}
    for i, name in enumerate(quality_rules.RULES):
        assert found[name].n_failed == sum(r.failures >> i & 1 for r in rows)
        assert found[name].n_only == sum(r.failures == 1 << i for r in rows)
    assert quality_rules.ledger(nothing).count() == 0


@pytest.mark.parametrize("block_bytes", [500_000, 60])
def test_passages(spark, docs, nothing, block_bytes):
    texts = made_up_texts()
    items = [(1, " ".join(words(texts[0])[2:22])), (2, "No id"), (3, None), (4, "?!"), (2, "one, TWO"), (None, texts[1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(s))
    windows = [(tuple(w[k:k + 13]), item) for item, t in items for w in [split(t)]
               for k in range(max(len(w) - 13, 0) + 1) if w]
    for row in decontamination.find_passages(docs, table, block_bytes=block_bytes).collect():
        w, hit, names = split(row.text), set(), set()
        for window, item in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    names |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(names))
        for span in row.passages:
            a = span.first_word
            assert split(row.text[span.start:span.end]) == w[a:a + span.words]
    assert decontamination.find_passages(nothing, table).count() == 0
    assert decontamination.find_passages(docs, nothing, id_col="doc_id").agg({"n_hit": "sum"}).first()[0] == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packing_keeps_every_id(docs, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.packed(docs, TOKENIZER, length=64, with_ids=True, keep=["doc_id", "text"]).collect()
    by_text, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length <= 64
        by_text.setdefault((r.doc_id, r.text), {})[r.piece] = r
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for (_, t), pieces in by_text.items():
        ids = [i for k in sorted(pieces) for i in pieces[k].ids]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert all(pieces[k].length == 64 for k in pieces if k)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.packed(nothing, TOKENIZER).count() == 0
    # One document of many pieces is dealt to several groups.
    long = docs.where("doc_id = 66")
    groups = {r.sequence_id >> 32 for r in packing.packed(long, TOKENIZER, length=64, group_rows=100).collect()}
    assert len(groups) > 1


def test_sum_of_squares_chooses_the_smallest_sum():
    rng = random.Random(1)
    sizes = [rng.randint(1, 20) for _ in range(300)]
    gaps, squares = [], lambda g: sum(n * n for gap, n in Counter(g).items() if gap)
    for size, chosen in zip(sizes, packing.sum_of_squares(sizes, 20)):
        options = [squares([*gaps[:i], g - size, *gaps[i + 1:]]) for i, g in enumerate(gaps) if g >= size]
        options.append(squares([*gaps, 20 - size]))
        if chosen == len(gaps):
            gaps.append(20)
        gaps[chosen] -= size
        assert gaps[chosen] >= 0 and squares(gaps) == min(options)


def test_fingerprints_and_trees(docs, nothing):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    flips = np.array([np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, rng.integers(0, 7))) if i else 0
                      for i in range(400)], np.int64)
    points = np.unique(np.append(rng.choice(base, 400) ^ flips, [0, 15, -1]))
    shard = np.zeros(len(points), np.int64)
    found = {tuple(sorted(p)) for a, b in simhash.tree_links(shard, points, 4) for p in zip(a.tolist(), b.tolist())}
    unsigned = points.view(np.uint64)
    expected = {(i, int(j)) for i in range(len(points))
                for j in np.flatnonzero(np.bitwise_count(unsigned ^ unsigned[i]) <= 4) if i < j}
    assert found == expected
    frame = docs.sparkSession.createDataFrame([(int(p), i) for i, p in enumerate(points)], "fingerprint long, id long")
    root = [*range(len(points))]
    for _ in points:
        for a, b in expected:
            root[a] = root[b] = min(root[a], root[b])
    assert {r.id: r.component_id for r in simhash.components(frame, "id").collect()} == dict(enumerate(root))
    prints = simhash.fingerprints(docs)
    assert {r.doc_id for r in prints.where("fingerprint = 0").collect()} == {60, 61, 62}
    assert simhash.components(prints, "doc_id").count() == docs.count()
    assert simhash.components(simhash.fingerprints(nothing), "doc_id").count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 901: 900}


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing):
    rows = sharding.assign(docs.where("doc_id <> 66"), shards=4).collect()
    where, slots, sizes = {}, {}, Counter()
    for r in rows:
        assert where.setdefault(r.text or "", r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32((r.text or "").encode())
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert sharding.assign(nothing).count() == 0


def test_no_shard_is_empty_beside_a_large_group(spark):
    """Made-up texts: one that repeats makes up a third of all bytes."""
    texts = ["the same text " * 8] * 500 + [f"text {i} " * 12 for i in range(1000)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sizes = Counter()
    for r in sharding.assign(table).collect():
        sizes[r.shard] += r.size
    largest, *others = sorted(sizes.values(), reverse=True)
    assert len(sizes) == 16 and largest == 500 * (len(texts[0]) + 1)
    assert others[0] < 1.05 * others[-1]


def test_shards_keep_to_a_small_capacity(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUNDLES", 10)
    table = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    sizes = Counter()
    for r in sharding.assign(table, capacity=500).collect():
        sizes[r.shard] += r.size
    assert max(sizes.values()) <= 500 and len(sizes) <= 1.1 * sum(sizes.values()) / 500


def test_even_bins_of_few_items():
    for sizes, expected in [([4] * 17, [4] * 15 + [8]), ([90, 5, 5], [5, 5, 90]), ([], []),
                            ([50, 30, *[1] * 28], [2] * 14 + [30, 50])]:
        held = Counter()
        for size, chosen in zip(sizes, sharding.even_bins(sizes, 16)):
            held[chosen] += size
        assert sorted(held.values()) == expected


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(2)
    sizes, room = [rng.randint(1, 90) for _ in range(3000)], []
    placed = sharding.best_fit_decreasing(sizes, 100)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[i]]
        if placed[i] == len(room):
            room.append(100)
        assert room[placed[i]] == min(fits, default=100)
        room[placed[i]] -= sizes[i]


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80
    pages = [(i, f"https://www.Site{i % 3}.example:80/{i % 7}?q=é#x", long if i % 4 == 0 else f"page {i}") for i in range(50)]
    pages += [(50, None, None), (51, "no scheme\n", "page 1"), (None, "http://a.example/", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.capture_histories(spark, warc.write_archives(table, file_records=7, part_rows=10)).collect()
    bounded = warc.capture_histories(spark, warc.write_archives(table, file_records=7, file_bytes=4000, part_rows=10)).collect()
    same = lambda found: sorted(str((r.page_id, r.url_key, r.payload_digest, r.record_type, r.refers_to)) for r in found)
    assert same(bounded) == same(rows)
    files = {}
    for r in bounded:
        files.setdefault(r.archive, []).append(r.payload_bytes if r.record_type == "response" else 0)
    assert all(len(sizes) <= 7 and (sum(sizes) <= 4000 or len(sizes) == 1) for sizes in files.values())
    assert len(rows) == len(pages)
    for r in rows:
        html = (dict((p, h) for p, _, h in pages)[r.page_id] or "").encode()
        copy = html == long.encode() and r.page_id != 48
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 48) if copy else ("response", None))
    ordered = sorted(rows, key=lambda r: (r.part, r.place))
    keys = [(r.url_key, r.captured_at) for r in ordered]
    assert keys == sorted(keys) and len({r.part for r in rows}) > 1


def test_merge_of_any_number_of_runs():
    rng = random.Random(4)
    for n in range(6):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 9))) for _ in range(n)]
        capture = lambda k: {"url_key": f"{k:03}", "captured_at": "", "page_id": k}
        merged = warc.merge([[capture(k) for k in run] for run in runs])
        assert [c["page_id"] for c in merged] == sorted(k for run in runs for k in run)


def test_classifiers_on_held_out_texts(spark, docs, nothing):
    """Made-up texts: bad ones are full of marks, toxic ones hold one marked sentence."""
    rng = random.Random(6)
    def one(i):
        bad, toxic = i % 3 == 0, i % 4 == 0
        sentences = [" ".join(rng.choices("sun moon star sky cloud rain wind".split(), k=6)) for _ in range(8)]
        if toxic:
            sentences[5] += f" vile{rng.choice('abcdefgh')}"
        return i, ". ".join(s + " ###" * bad for s in sentences), int(not bad), int(toxic)
    rows = spark.createDataFrame([one(i) for i in range(600)], "doc_id long, text string, quality int, toxic int")
    train, held_out = rows.where("doc_id < 400"), rows.where("doc_id >= 400")
    good = quality_classifier.fit(labelled_sample(train, train, "quality"))
    assert all((r.score >= 0.5) == r.quality for r in quality_classifier.score(held_out, good).collect())
    harm = toxicity.fit(labelled_sample(train, train, "toxic"))
    for r in toxicity.score(held_out, harm).collect():
        assert (r.score >= 0.3) == r.toxic
        assert ["vile" in r.text[x.start:x.end] for x in r.offending] == [True] * r.toxic
    for score, weights in ((quality_classifier.score, good), (toxicity.score, harm)):
        assert all(0 <= r.score <= 1 for r in score(docs, weights).collect())
        assert score(nothing, weights).count() == 0


def test_tool_calls(spark):
    """Made-up calls: a long chain, a cycle, and one for each kind of fault."""
    calls = [(1, i, f"c{i}", "add", '{"b": 1, "a": 2}', f"c{i - 1}") for i in range(20)]
    calls += [(2, 1, "x", "add", '{"a":1}', "y"), (2, 2, "y", "add", '{"a":1}', "x"), (2, 3, None, "add", "{}", None),
              (2, 4, "u", "fly", "{}", None), (2, 5, "v", "add", "{", None), (2, 6, "w", "add", '{"a":true}', None),
              (2, 7, "n", "add", '{"a":1}', None), (2, 8, "n", "add", "again", None)]
    results = [(1, i, f"c{i}", f"r{i}") for i in range(20)] + [(2, 9, "x", None), (2, 9, "y", "")]
    rows = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", '{"type":"object","required":["a"],"properties":{"a":{"type":"integer"}}}')],
                              "name string, schema string")).collect()
    assert len(rows) == len(calls)
    assert {(r.call_id, r.turn): r.status for r in rows if r.conv_id == 2} == {
        ("x", 1): "cyclic", ("y", 2): "cyclic", (None, 3): "no_id", ("u", 4): "unknown_tool",
        ("v", 5): "bad_arguments", ("w", 6): "bad_arguments", ("n", 7): "no_result", ("n", 8): "bad_arguments"}
    assert {r.turn: (r.depth, r.status) for r in rows if r.conv_id == 1} == {i: (i, "ok") for i in range(20)}
    message = next(r.message for r in rows if r.call_id == "c3")
    assert message == '{"call":{"arguments":{"a":2,"b":1},"id":"c3","name":"add"},"result":"r3"}'
    assert json.loads(message)["result"] == "r3"


def test_repeated_call_ids(spark):
    """Made-up calls that all have the same id, some in conversations without one."""
    calls = [(c, t, "call_0", "add", f'{{"a":{t}}}', "call_0" if t > 1 else None) for c in (1, None) for t in (1, 3, 5)]
    calls += [(1, 5, "call_0", "add", '{"a":6}', None), calls[0], (1, 6, "b", "add", "{}", "call_0")]
    results = [(1, 2, "call_0", "r2"), (1, 4, "call_0", "r4"), (1, 4, "call_0", "r5"), (1, 9, "call_0", None),
               (None, 4, "call_0", "n4"), (1, 5, "b", "early")]
    rows = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "{}")], "name string, schema string")).collect()
    found = [(r.conv_id or 0, r.turn, r.depth, r.status, json.loads(r.message)["result"]) for r in rows]
    assert sorted(found, key=str) == sorted([
        (1, 1, 0, "ok", "r2"), (1, 3, 1, "ok", "r4"), (1, 5, 2, "ok", None), (1, 5, 0, "repeated_id", None),
        (1, 6, 3, "ok", "early"), (0, 1, 0, "no_result", None), (0, 3, 1, "ok", "n4"), (0, 5, 2, "no_result", None)], key=str)


def test_key_counts_merge():
    keys = [np.array([1, 2, 2]), np.array([2, 9]), np.array([], np.int64), np.array([9, 9, 1])]
    total = Counter()
    for k, n in text.key_counts(keys, most=3):
        total.update(dict(zip(k.tolist(), n.tolist())))
    assert total == {1: 2, 2: 3, 9: 3}


def test_any_json_gets_a_status(spark):
    """Made-up calls and schemas with everything that JSON, or text in its place, may hold."""
    tools = [("list", '{"type":["object","null"],"properties":{"n":{"type":["integer","null"]}}}'), ("any", "true"),
             ("broken", '{"type":'), ("odd", '{"type":"date"}'), ("number", "7"), ("rest", '{"additionalProperties":{"type":"string"}}')]
    deep = lambda n: "[" * n + "]" * n
    cases = [("list", '{"n":null}', "no_result"), ("list", '{"n":true}', "bad_arguments"), ("list", "null", "no_result"),
             ("any", r'{"x":"\ud800"}', "no_result"), ("any", deep(100_000), "bad_arguments"), ("rest", deep(600), None),
             ("any", '{"x":NaN}', "bad_arguments"), ("any", "1e999", "bad_arguments"), ("any", None, "bad_arguments"),
             ("broken", "{}", "bad_schema"), ("odd", "{}", "bad_schema"), ("number", "{}", "bad_schema"),
             ("rest", '{"a":"b"}', "no_result"), ("rest", '{"a":1}', "bad_arguments"), ("any", "9" * 5000, "bad_arguments")]
    calls = spark.createDataFrame([(1, i, f"c{i}", name, arguments, None) for i, (name, arguments, _) in enumerate(cases)],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    found = {r.turn: r for r in tool_calls.link_calls(calls, results, spark.createDataFrame(
        tools, "name string, schema string")).collect()}
    assert [(i, found[i].status) for i, c in enumerate(cases) if c[2]] == [(i, c[2]) for i, c in enumerate(cases) if c[2]]
    assert r'"x":"\ud800"' in found[3].message and json.loads(found[3].message)["call"]["arguments"] == {"x": "\ud800"}
    assert tool_calls.link_calls(calls.where("false"), results, spark.createDataFrame(tools, "name string, schema string")).count() == 0


def test_long_harmless_texts_stay_harmless(spark):
    """Made-up texts: toxic ones hold one marked sentence; the long ones hold hundreds without."""
    rng = random.Random(3)
    words = [a + b for a in "bcdfghklmn" for b in ("at", "en", "ill", "orm")]
    sentence = lambda: " ".join(rng.choices(words, k=8))
    def text(n, toxic):
        found = [sentence() for _ in range(n)]
        if toxic:
            found[rng.randrange(n)] += " vile slur"
        return ". ".join(found) + "."
    rows = spark.createDataFrame([(i, text(12, i % 5 == 0), int(i % 5 == 0)) for i in range(500)], "doc_id long, text string, toxic int")
    weights = toxicity.fit(labelled_sample(rows, rows, "toxic"))
    long = spark.createDataFrame([(i, text(3000, i == 0) + " bat" * 3000) for i in range(6)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(long, weights).collect()}
    assert scores.pop(0) >= 0.3 and max(scores.values()) < 0.3
