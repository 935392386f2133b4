"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import (decontamination, language_id, packing, phrases, quality_classifier,
                          quality_rules, sharding, simhash, suffix_tree, toxicity, warc, whitening)
from reelflow.llm import text as tx
from reelflow.llm.learning import labelled_sample
from reelflow.sources.tables import read_table


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a suffix tree that learns from nine
    tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learn = fold("doc_id", 10) != 0
    tree = suffix_tree.fit(docs.where(learn))
    return suffix_tree.score(docs, tree, keep=["doc_id"], learn=learn).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = quality_rules.ledger(docs)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base-1")).alias("base_failed"),
                       quality_rules.passes("web-1").alias("kept"), "failures")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents that lie in passages of benchmark items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"), "passages")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          keep=["doc_id"])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component it belongs to."""
    prints = tx.stored(simhash.fingerprints(read_table(spark, data_dir, "documents"), keep=["doc_id"]))
    return simhash.components(prints, "doc_id").select(
        "doc_id", simhash.hexadecimal().alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    dealt = sharding.assign(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from two thirds of
    the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    weights = quality_classifier.fit(labelled_sample(docs, labels, "quality"))
    return quality_classifier.score(docs, weights, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from three quarters of the
    labelled ones, and its offending sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    weights = toxicity.fit(labelled_sample(docs, labels, "toxic"))
    return toxicity.score(docs, weights, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back as merged capture histories."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.capture_histories(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "part", "place")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    centroids = language_id.fit(docs.where(fold("doc_id", 3) != 1))
    return language_id.predict(docs.select("doc_id", "text"), centroids, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
        F.coalesce("language", F.lit("und")).alias("lang_pred"), "score", "rejected")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 principal components, each scaled to unit variance."""
    rows = whitening.usable(read_table(spark, data_dir, "embeddings"), "embedding")
    return whitening.whiten(rows, whitening.fit(rows), keep=["vec_id"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
