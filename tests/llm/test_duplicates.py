"""Near-duplicates and containment against plain comparisons of all pairs."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm import decontamination, licenses, simhash
from tillroll.llm.components import connected_components
from tillroll.llm.words import text_bytes


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two three four five two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b" One  two\nthree FOUR five two three four", 3) % (1 << 64) == wanted
    assert simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"Two words", 3) % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)


def test_tree_links_every_near_pair():
    random = np.random.default_rng(3)
    flip = lambda x: x ^ (np.uint64(1) << random.integers(0, 64, len(x)).astype(np.uint64))
    base = random.integers(0, 2**63, 4000).astype(np.uint64)
    points = np.unique(np.concatenate((base, flip(base[:500]), flip(flip(np.repeat(base[:1], 800))))))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    label = np.arange(len(points))
    while not ((least := np.where(near, label, len(points)).min(axis=1)) == label).all():
        label = least
    parent = {int(p): int(p) for p in points}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in zip(*(x.tolist() for x in simhash.link(points, 2)), strict=True):
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    assert [root(int(p)) for p in points] == points[label].tolist()


def test_near_duplicates_of_odd_documents(odd_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs, 3, 2).collect()}
    assert {k: r.component_id for k, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 3, 7: 7}
    kept = simhash.without_near_duplicates(odd_docs, 3, 2)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 5, 7}
    assert simhash.near_duplicates(odd_docs.limit(0), 3, 2).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (500, 499), (499, 500)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 140)}, 499: 499, 500: 499}


def test_contained_items(spark, odd_docs):
    item = "One two three four five six seven eight nine ten, eleven twelve thirteen fourteen fifteen."
    items = spark.createDataFrame([("a", item), ("b", None), ("c", "too short"), ("a2", item)], "item_id string, text string")
    filler = " ".join(f"w{k}" for k in range(5000))
    docs = spark.createDataFrame([(1, f"{filler} {item.upper()} {filler}"), (2, filler), (3, None), (4, re.sub("seven", "x", item)), (5, re.sub("fifteen", "x", item))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, "a"): 1.0, (1, "a2"): 1.0, (5, "a"): 10 / 11, (5, "a2"): 10 / 11}
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == {2, 3, 4}
    assert decontamination.without_contaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_license_lines(spark):
    text = "x\nreleased under the MIT license\nLicensed under the Apache License, version 2.0!\nunder the license of birds"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.dice) for r in found] == [(1, "MIT", 1.0), (1, "Apache-2.0", 1.0)]
    assert text.encode()[found[0].start :][: found[0].n_bytes] == b"released under the MIT license\n"


def names_found(*texts):
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.MATCH)
    found = [set() for _ in texts]
    for row, _, _, name, _ in index.scan(*text_bytes(pa.array(texts))):
        found[row].add(name)
    return found


def test_license_notices_among_other_words():
    # Made-up copyright lines.
    mit = licenses.TEMPLATES["MIT"][1].split()
    wrapped = [" ".join(mit[i : i + 9]) for i in range(0, len(mit), 9)]
    apache = "Copyright 2019 Foo Inc. Licensed under the Apache License, Version 2.0."
    texts = [apache, "Copyright 2020 Acme. All rights reserved.", "x y\r\n\r\n" + "\r\n".join(wrapped) + "\r\n\r\nz", "# a b\n#\n# " + "\n# ".join(wrapped) + "\n#\n# c"]
    assert names_found(*texts) == [{"Apache-2.0"}, {"all-rights-reserved"}, {"MIT"}, {"MIT"}]


def test_whole_license_texts():
    whole = ["AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    assert names_found(*["\n\n".join(licenses.TEMPLATES[name]) for name in whole]) == [{name} for name in whole]


def test_short_items_are_found_as_a_whole():
    index = decontamination.index_items([("a", "What is Love, baby?"), ("b", "ok"), ("c", " ?! ")], 0.8)
    texts = pa.array(["so WHAT is love baby", "what is love", "love baby what is", "not ok.", "okay", ""])
    assert [(row, item) for row, item, _ in decontamination.find_items(index, texts, 0.8)] == [(0, "a"), (3, "b")]


def test_contained_items_without_spaces():
    # Made-up questions in Chinese and Thai.
    items = [(1, "中国最长的河流是哪一条?"), (2, "แม่น้ำที่ยาวที่สุด")]
    index = decontamination.index_items(items, 0.8)
    texts = pa.array(["请问,中国最长的河流是哪一条?谢谢", "ok แม่น้ำที่ยาวที่สุด ok", "中国的河流很多,最长的是长江", None])
    assert [(row, item, share) for row, item, share in decontamination.find_items(index, texts, 0.8)] == [(0, 1, 1.0), (1, 2, 1.0)]
