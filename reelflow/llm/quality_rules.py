"""Quality rules kept as a ledger of failure bits.

Every text is measured and every rule evaluated once; the ledger holds the
measurements and a bitmask with a bit for each rule that the text fails. A policy is
a named, versioned set of rules, so applying another version, or asking what a policy
would keep without one of its rules, is bit arithmetic on the ledger and never reads
the texts again. Everything here runs as Spark's own column functions.

Words lie between ASCII white space. A null or empty text has no words and fails the
rule on length. Repeated rows are judged alike, each for itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.text import without

_SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letterless", "n_capitals")

# Failure conditions. A rule's bit is its place here: add new rules at the end only.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "mostly_repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "many_duplicate_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "odd_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"),
                                                           20 * F.col("n_words")),
    "many_letterless_words": lambda: 10 * F.col("n_letterless") > 3 * F.col("n_words"),
    "mostly_capitals": lambda: 2 * F.col("n_capitals") > F.col("word_chars"),
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "mostly_repeated_words"),
    "web-1": tuple(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more.

    Each window's hash gives its upper bits, and its position the lower bits, of one
    number; after sorting, equal windows are neighbours.
    """
    def of(words, hashes, bits):
        keys = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width)))
            .bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), bits)).bitwiseOR(i.cast("long")))
        upper = lambda key: F.call_function("shiftright", key, bits)
        place = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        twice = lambda keys: F.filter(keys, lambda key, i: (
            (upper(key) == upper(F.get(keys, i - 1))) | (upper(key) == upper(F.get(keys, i + 1)))))
        covered = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(width).cast("long"), F.get(at, i + 1) - p)),
            F.lit(0).cast("long"), lambda a, b: a + b)
        return _let(F.sort_array(keys), lambda keys: _let(
            F.sort_array(F.transform(twice(keys), place)), covered))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        F.length(F.bin(F.size(words).cast("long"))), lambda bits: of(words, hashes, bits)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``MEASURES``, all long; columns so named give way."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: ~x.rlike(r"\p{L}"))).alias("n_letterless"))).alias("w"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))
    place = {"n_lines": "l.", "n_dup_lines": "l.", "n_symbols": "", "n_capitals": ""}
    kept = without(docs, (*MEASURES, "_found"))
    return docs.select(*kept, found.alias("_found")).select(*kept, *(
        F.col(f"_found.{place.get(m, 'w.')}{m}").cast("long").alias(m) for m in MEASURES))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``, the mask of failed rules."""
    bits = sum((F.when(rule(), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())),
               F.lit(0)).cast("long")
    measured = measure(docs, text_col)
    return measured.select(*without(measured, ["failures"]), bits.alias("failures"))


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """True where a row of a ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """A row for each rule of a policy: ``n_failed`` texts fail it, ``n_only`` of them
    no other rule, so that these would be kept without it.

    The ledger is counted by mask, of which there are at most 2 to the number of
    rules, whatever the number of texts.
    """
    masks = (ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask"))
             .agg(F.count("*").alias("n")))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]))
    both = masks.select("mask", "n", F.explode(rules).alias("r"))
    count = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return both.groupBy("r.rule").agg(
        count(F.col("mask").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        count(F.col("mask") == F.col("r.bit")).alias("n_only"))
