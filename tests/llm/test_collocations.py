"""Phrase counts and scores against plain counting in memory."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tillroll.llm.collocations import find_collocations
from tillroll.llm.count_automata import Automaton, build, count_rows, union


@pytest.mark.parametrize("size", [1, 2, 4])
def test_united_automata_add_up_counts(size):
    draw, total, parts = random.Random(size), Counter(), []
    for n in (1, 60, 900):
        phrases = [tuple(draw.choices(["a", "b", "é", "zz", "日", ""], k=size)) for _ in range(n)]
        total.update(phrases)
        coded = pa.array([w for p in phrases for w in p], pa.large_string()).dictionary_encode()
        counts = count_rows(coded.dictionary, coded.indices.to_numpy().reshape(-1, size))
        parts.append(Automaton.from_bytes(build(counts).to_bytes()).expand())
    counts = union(parts)
    words = counts.words.to_pylist()
    assert {tuple(words[i] for i in row): n for row, n in zip(counts.rows, counts.counts, strict=True)} == total
    asked = [tuple(draw.choices(["a", "b", "é", "日", "no"], k=size)) for _ in range(200)]
    assert build(counts).look_up([pa.array(column) for column in zip(*asked, strict=True)]).tolist() == [total[p] for p in asked]


def brute_force(rows, most, least, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in frequent.items():
        longer = [b for (other, *more), b in frequent.items() if other == lang and len(more) > len(words) and f" {' '.join(words)} " in f" {' '.join(more)} "]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize(("most", "ranges"), [(3, None), (4, 3)])
def test_phrases_equal_plain_counting(spark, most, ranges):
    draw = random.Random(5)
    words = ["The", "new", "york", "CITY", "of", "é", "日本", " ", "\x1c", "x", *(f"w{i}" for i in range(60))]
    weights = [30, 8, 8, 8, 30, 3, 3, 2, 2, 5, *([1] * 60)]
    ends = [" ", "  ", "\t", " ", " ", ". ", "\n", "\r\n", ","]
    rows = []
    for _ in range(250):
        text = "".join(w + draw.choice(ends) for w in draw.choices(words, weights, k=60))
        rows.append((text + "new york city hall. " * draw.randint(0, 2), draw.choice(["en", "en", "en", None, "und", "fr"])))
    rows += [(None, "en"), ("", None), (" \n ", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase").repartition(7)
    found = find_collocations(docs, most=most, least=5, top=40, ranges=ranges).collect()
    want = brute_force(rows, most, 5, 40)
    assert len(want) > 60
    assert sorted(map(tuple, found)) == want


def test_no_texts_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert find_collocations(spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")).collect() == []
