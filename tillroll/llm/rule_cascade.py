"""Quality rules as a short-circuit cascade of column expressions.

Each rule's cost and share of rejected documents are measured on a sample. The rule
that rejects most for its cost comes first, and a document that fails a rule skips all
later ones. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

SAMPLE_ROWS = 2_000
_GAP = r"[\x20\x09-\x0D]+"

Expression = Callable[[Column], Column]


def _let(value: Column, use: Expression) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def word_chars(text: Column) -> Column:
    """Characters that are not white space."""
    return F.length(F.regexp_replace(text, _GAP, ""))


def count_characters(text: Column, kind: str) -> Column:
    """Characters of a regular expression's class, from what is left without them."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))


def symbols(text: Column) -> Column:
    return count_characters(text, "[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of three words which the text has twice or more."""

    def covered(at: Column) -> Column:
        # Runs start at sorted places; each one adds the words behind the end of the one before.
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

        def add(s: Column, p: Column) -> Column:
            return F.struct((p + 3).alias("end"), (s["total"] + p + 3 - F.greatest(p, s["end"])).alias("total"))

        return F.aggregate(at, start, add, lambda s: s["total"])

    def places(runs: Column) -> Column:
        def same(k: Column, other: Column) -> Column:
            return F.coalesce(F.get(runs, k)["run"] == F.get(runs, other)["run"], F.lit(False))

        twice = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.array_sort(F.transform(twice, lambda k: F.get(runs, k)["at"]))

    def count(hashes: Column) -> Column:
        runs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(_let(runs, places)))

    def of(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(_let(hashes, count))

    return _let(tokens, of)


def _share_above(kind: str, share: float) -> Expression:
    return lambda text: count_characters(text, kind) > share * F.length(text)


#: What a document is rejected for. Each expression is true for a text that fails.
RULES: Mapping[str, Expression] = {
    "symbols": _share_above(r"[#*$%&|<>{}\\^~]", 0.05),
    "capitals": _share_above(r"\p{Lu}", 0.4),
    "few letters": lambda text: F.length(F.regexp_replace(text, r"[\p{L}\p{M}\x20\x09-\x0D]+", "")) > 0.4 * word_chars(text),
    "long words": lambda text: F.length(text) > 30 * F.size(F.split(text, _GAP)),
    # One repeated line says little in a short text.
    "repeated lines": lambda text: duplicate_lines(text) > 1 + 0.3 * F.size(F.split(text, "\n")),
}


def order_rules(docs: DataFrame, rules: Mapping[str, Expression] = RULES, text: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejected documents for each second of work, measured on about ``rows`` documents; ties by name."""
    share = min(1.0, rows / max(1, docs.count()))
    sample = cut_lineage(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).sample(share, seed=5), "rule-sample")
    sample.agg(F.count_if(F.length("text") > 0)).first()
    gain = {}
    for name, fails in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails(F.col("text")))).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(gain, key=lambda name: (-gain[name], name))


def passes(text: Column, order: list[str], rules: Mapping[str, Expression] = RULES) -> Column:
    """Whether a text passes all rules, tried in this order up to the first failure. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return reduce(lambda later, name: F.when(rules[name](text), F.lit(False)).otherwise(later), reversed(order), F.lit(True))


def document_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Basic counts and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    order = order_rules(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        _let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated"))).alias("words"),
        word_chars(text).cast("long").alias("word_chars"),
        symbols(text).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        "text",
    )
    n, repeated = F.col("words.n"), F.col("words.repeated")
    failed = (n < 50) | (100 * repeated > 50 * n)
    return counted.select(
        "doc_id",
        n.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(passes(F.col("text"), order)).alias("kept"),
    )
