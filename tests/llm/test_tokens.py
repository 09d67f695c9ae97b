"""Encodings, token files and token counts against the tokenizers library."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, marked_words, simple8b, token_counts, token_files
from tillroll.session import scratch_path

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = ["", "a", "  two  spaces \n\n x", "it's I'LL don't'", "İstanbul ΑΣ Σ", "x  y z", "a<|endoftext|>b", "\x1c \x1d a\x1fb \x85 c", "é x", "日本語 123 ４５", "aaaaaaaaaaa aaaa aaa", "\n\n\n", "!!!???..."]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_ids_and_decoded_texts_equal_the_library(name):
    library = Tokenizer.from_file(path(name))
    ids, offsets = bpe.encode_array(bpe.load_tokenizer(path(name)), pa.array([*TEXTS, None]))
    lists = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert lists == [library.encode(t, add_special_tokens=False).ids for t in [*TEXTS, ""]]
    decoded = bpe.decode_array(path(name), pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [*(library.decode(x, skip_special_tokens=False) for x in lists), None]


@pytest.mark.parametrize("ids", [[], [0], [1] * 500, [2**63], [2**60, 1, 2**60 - 1, 5] * 40, list(range(50_000)), [1 << k for k in range(64)]])
def test_packed_ids_come_back(ids):
    words, starts = simple8b.pack(np.array(ids, np.uint64))
    assert simple8b.unpack(words, starts, len(ids)).tolist() == ids


def test_token_files_hold_documents_in_order(spark, odd_docs):
    library, at = Tokenizer.from_file(path(FILES[1])), 0
    out = scratch_path(spark, "test-token-files")
    token_files.write_token_files(odd_docs, out, path(FILES[1]), end_id=0)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, out).collect()}
    for row in odd_docs.orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, zlib.crc32(got.ids)) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_each_token_counts_in_one_line(spark):
    docs = spark.createDataFrame([(1, "", "x"), (2, None, None), (3, "a\n", "b\n\n\n  \n c"), (4, "é\n日", "")], "doc_id long, a string, b string")
    library = Tokenizer.from_file(path(FILES[1]))
    rows = token_counts.count_section_tokens(docs, path(FILES[1]), fields=("a", "b")).collect()
    for doc in docs.collect():
        own, text = [r for r in rows if r.doc_id == doc.doc_id], f"{doc.a or ''}\n{doc.b or ''}"
        assert sum(r.n_tokens for r in own) == len(library.encode(text, add_special_tokens=False).ids)
        assert sum(r.n_chars for r in own) == len(text)
        assert len(own) == text.count("\n") + 1
    assert token_counts.count_section_tokens(docs.limit(0), path(FILES[1]), fields=("a", "b")).count() == 0


def test_encoding_keeps_other_columns(odd_docs):
    coded = bpe.add_decoded_text(bpe.add_token_ids(odd_docs, path(FILES[0])), path(FILES[0]))
    assert set(coded.columns) == {*odd_docs.columns, "decoded"}
    assert {r.doc_id: r.decoded for r in coded.where("doc_id in (3, 4)").collect()} == {3: "", 4: ""}


PIECES = "piece_bpe_32k.model"


def test_pieces_and_joined_texts_equal_the_library(spark, odd_docs):
    table = marked_words.WordTable(path(PIECES))
    texts = [*TEXTS, " ", "  ", "▁", "a▁ b ", "<s>x</s> <0x41>", "ﬁ\x00", "word\tword  " * 1000]
    for _ in range(2):  # the second time all words are in the table
        ids, offsets = marked_words.encode_array(table, pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == table.model.encode([*texts, ""])
    coded = marked_words.add_joined_text(marked_words.add_piece_ids(odd_docs, path(PIECES)), path(PIECES))
    assert set(coded.columns) == {*odd_docs.columns, "decoded"}
    for row in coded.collect():
        assert row.ids == table.model.encode(row.text or "") and row.decoded == (row.text or "")
    assert marked_words.add_piece_ids(odd_docs.limit(0), path(PIECES)).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [1, 259], [259, 2, 300], [230, 35, 3], [35, 300], [28705, 28705]])
def test_any_ids_decode_as_in_the_library(ids):
    pieces = marked_words.piece_bytes(path(PIECES))
    assert pieces.decode(np.array(ids, np.int64)) == pieces.model.decode(ids)
