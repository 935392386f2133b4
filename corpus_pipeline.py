"""Prepare documents for training: drop toxic and low-quality texts, near-duplicates and
texts with test passages, then pack the rest into sequences.

Each stage takes (spark, documents, data_dir) and returns a DataFrame; ``run`` writes every
stage's result as Parquet beside the checkpoints before the next one reads it.

The filters return the columns of the documents unchanged, whatever their names. A null text
counts as empty. A document without an id is judged like any other, and of repeated rows
the near-duplicate stage keeps one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import decontamination, packing, quality_rules, simhash, toxicity
from reelflow.llm.learning import labelled_sample
from reelflow.llm.text import stored
from reelflow.sources.tables import read_table


def _filtered(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps. It gets the documents with columns numbered, so that
    none clashes with those it adds, and the name of the text column."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    kept = judge(docs.toDF(*names), names[docs.columns.index("text")])
    return kept.select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are toxic with a probability below 0.3, learnt from all labels."""
    sample = labelled_sample(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels"), "toxic")
    weights = toxicity.fit(sample)
    return _filtered(docs, lambda rows, text: toxicity.score(rows, weights, text, below=0.3))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return _filtered(docs, lambda rows, text: quality_rules.ledger(rows, text).where(
        quality_rules.passes("web-1")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each component of linked fingerprints: that with the smallest id."""
    place = docs.columns.index("doc_id")

    def first_of_each(rows: DataFrame, text: str) -> DataFrame:
        # Row numbers depend on the partitioning, so they are written before they are used.
        rows = stored(simhash.fingerprints(rows.withColumn("_row", F.monotonically_increasing_id()), text))
        doc_id = F.col(f"_{place}")
        prints = rows.select("fingerprint", F.struct(doc_id.isNull(), doc_id, "_row").alias("_order"))
        first = simhash.components(prints, "_order").where("_order = component_id")
        return rows.join(first.select("_order._row"), "_row", "left_semi")

    return _filtered(docs, first_of_each)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 lies in a benchmark passage."""
    items = read_table(spark, data_dir, "benchmark")
    return _filtered(docs, lambda rows, text: decontamination.find_passages(rows, items, text).where(
        ~decontamination.contaminated()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1024 tokens.
    ``row`` tells documents apart whose ids are null or repeated."""
    return packing.packed(docs.withColumn("row", F.monotonically_increasing_id()),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          keep=["row", "doc_id", "lang", "source"], with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
