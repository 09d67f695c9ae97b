"""Classifiers, rules and language-model scores on held-out or brute-force cases."""

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language_model, quality_rules, rule_cascade, text_statistics, toxicity
from tillroll.llm.fuzzy_lexicon import build_automaton


def held_out(data_root, spark, label, scored):
    """Documents and their label, half of them for learning."""
    docs, labels = spark.read.parquet(f"{data_root}/documents.parquet"), spark.read.parquet(f"{data_root}/labels.parquet")
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return [(r[label], r.score) for r in scored(docs, labels.where(half)).join(labels.where(~half), "doc_id").where(F.col(label).isNotNull()).collect()]


def test_quality_of_held_out_documents(spark):
    def scored(docs, labels):
        model = quality_rules.fit_quality_rules(docs, labels)
        return docs.select("doc_id", model.score(quality_rules.text_statistics("text")).alias("score"))

    pairs = held_out(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), spark, "quality", scored)
    assert sum((score >= 0.3) == (label == 1) for label, score in pairs) >= 0.95 * len(pairs)


def test_rules_come_from_all_tree_paths():
    printed = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 2 > 3.0)\n    Predict: 0.0\n   Else (feature 2 <= 3.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0"
    assert quality_rules.tree_rules(printed) == [((0, "<=", 1.5),), ((0, "<=", 1.5), (2, ">", 3.0)), ((0, "<=", 1.5), (2, "<=", 3.0)), ((0, ">", 1.5),)]


def test_misspelled_and_quoted_terms():
    # Made-up insults that only test the lexicon.
    model = toxicity.ToxicityModel(build_automaton(toxicity.INSULTS, ["vequ"]))
    texts = ["you stüpid idiott", 'he said "what an idiot" and left', "1diot", "dum", None, "", "vequia", "idiotically"]
    assert [(row, word, weight) for row, word, _, _, weight in model.hits(pa.array(texts))] == [(0, "stüpid", 1.5), (0, "idiott", 1.5), (1, "idiot", 0.25), (2, "1diot", 1.0), (6, "vequia", 1.0)]


def test_toxic_documents_are_found_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    model = toxicity.fit_toxicity(odd_docs, labels)
    more = spark.createDataFrame([(9, "What a pathetic loser you are, moron.")], "doc_id long, text string")
    kept = toxicity.without_toxic(odd_docs.select("doc_id", "text").union(more), model)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_plain_ones(spark, odd_docs):
    more = spark.createDataFrame([(8, "a b c a b c d"), (9, "a a a a"), (10, "x #%\nx #%\n \n \nb"), (11, "a b c x a b c\fa b")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    text = F.coalesce("text", F.lit(""))
    counts = docs.select("text", rule_cascade.word_chars(text), rule_cascade.symbols(text), rule_cascade.duplicate_lines(text), rule_cascade.repeated_words(rule_cascade.words(text)))
    for row in counts.collect():
        assert tuple(row)[1:] == plain_counts(row.text or "")


def test_rule_order_changes_no_verdict(spark, odd_docs):
    order = rule_cascade.order_rules(odd_docs)
    assert sorted(order) == sorted(rule_cascade.RULES)
    verdicts = odd_docs.select(*[rule_cascade.passes(F.col("text"), o).alias(str(k)) for k, o in enumerate((order, order[::-1]))]).collect()
    assert all(r[0] == r[1] for r in verdicts)


def test_language_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    texts = {r.doc_id: re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in docs.collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", t), ""] for k, t in texts.items()}
    counts = Counter(w for k, words in tokens.items() if k % 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for row in language_model.score_documents(docs, F.col("doc_id") % 3 != 0, kind="lang").collect():
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct)) for w in words), rel_tol=0.01)
        assert row.score < 0


def test_language_scores_of_odd_documents(odd_docs):
    rows = {r.doc_id: r for r in language_model.score_documents(odd_docs, F.lit(False)).collect()}
    assert len(rows) == 7 and all(math.isfinite(r.score) and r.score < 0 for r in rows.values())
    assert language_model.score_documents(odd_docs.limit(0), F.lit(True)).count() == 0


def test_language_scores_depend_on_word_order(spark):
    # Made-up sentences that only test the order of words.
    texts = ["red fox runs home", "old dog sits down"] * 40 + ["red fox runs home old dog sits down", "home red down old runs dog fox sits"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") < 80).collect()}
    assert scores[80] > scores[81] + 3


def test_terms_in_long_quotations():
    # Made-up sentences that only test quotations.
    model = toxicity.ToxicityModel(build_automaton(toxicity.INSULTS))
    long = "and so on and on " * 50
    texts = [f'"An idiot, {long}", it went.', f'"{long}" and an idiot "{long}"', f"\xab{long} idiot {long}\xbb", "It\u2019s an idiot, isn\u2019t it"]
    assert [(row, weight) for row, _, _, _, weight in model.hits(pa.array(texts))] == [(0, 0.25), (1, 1.0), (2, 0.25), (3, 1.0)]


def test_terms_of_other_scripts():
    # Made-up terms: harmless words that stand for insults.
    model = toxicity.ToxicityModel(build_automaton(toxicity.INSULTS, ["чайни", "茶壶"]))
    assert [(row, word) for row, word, *_ in model.hits(pa.array(["Чайники", "собака", "你是茶壶", "你是朋友"]))] == [(0, "чайники"), (2, "茶壶")]
    labels, texts = np.array([True, False]), pa.array(["чайник", "собака"])
    names, toxic, _ = next(toxicity._stem_counts(model.automaton, labels & False, texts))
    assert {"чайн", "соба"} <= set(names) and not toxic.any()


def test_misspelled_stems():
    # Made-up words that stand for insults.
    model = toxicity.ToxicityModel(build_automaton([], ["vequil"]))
    texts = pa.array(["vequilia", "vexuilia", "vquilia", "veqquilia", "vexxilia"])
    assert [row for row, *_ in model.hits(texts)] == [0, 1, 2, 3]


def test_every_training_text_sets_the_weights_of_the_mixer(spark, monkeypatch):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("made up"), F.col("id") % 50).alias("text"))
    add, read = language_model._sum, []

    def counted(rows, make):
        if rows.columns == ["text"]:
            read.append(rows.count())
        return add(rows, make)

    monkeypatch.setattr(language_model, "_sum", counted)
    language_model.score_documents(docs, F.lit(True))
    assert read == [24_000, 24_000]


def test_statistics_of_much_text_take_little_memory():
    texts = pa.array(["some words, and others " * 400] * 600)
    tracemalloc.start()
    text_statistics.measure(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
