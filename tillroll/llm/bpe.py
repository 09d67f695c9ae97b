"""Byte-pair encoding and decoding of whole text columns.

Texts are cut at white space into chunks that no token can span. Each batch encodes
its distinct chunks once, through the pair index, and puts every text together from
them. Ids and decoded texts equal those of the tokenizers library with the same file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words as W
from tillroll.llm.pair_index import MergeTable, byte_alphabet, encode_words, load_merges

BATCH_BYTES = 12 << 20
#: How byte-level vocabularies without a pattern of their own split a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Tokenizer:
    merges: MergeTable
    pieces: Callable[[str], list[str]]  # the parts of a chunk that are encoded on their own
    special: regex.Pattern | None
    byte_decoder: bool


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Reads a byte-level BPE file in the tokenizers library's JSON format; once in each process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
    kinds = {s["type"] for s in steps.get("normalizers", [steps])}
    if unknown := kinds - {"NFC", "Lowercase", "Replace"}:
        raise ValueError(f"{path}: unknown normalizers {unknown}")
    split = spec["pre_tokenizer"]
    own = [s["pattern"]["Regex"] for s in split.get("pretokenizers", []) if s["type"] == "Split"]
    find = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN).findall

    def pieces(chunk: str) -> list[str]:
        if "NFC" in kinds:
            chunk = unicodedata.normalize("NFC", chunk)
        if "Lowercase" in kinds:
            chunk = chunk.replace("Σ", "σ").lower()  # the library lowers each character by itself
        return find(chunk)

    merges = load_merges(path)
    names = sorted(merges.specials, key=len, reverse=True)
    special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
    return Tokenizer(merges, pieces, special, (spec["decoder"] or {}).get("type") == "ByteLevel")


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where an ASCII white space follows another character, and the starts of texts."""
    gap = W.WHITE_SPACE[data]
    at = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # After these, white space may go on: separators 1C to 1F, and the ends of U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
    open_end = (last >= 0x1C) & (last <= 0x1F)
    open_end |= (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    open_end |= ((third == 0xE1) | (third == 0xE2) | (third == 0xE3)) & (last >= 0x80) & (second >= 0x80) & (second <= 0x9A)
    return np.union1d(at[~open_end], offsets[:-1][np.diff(offsets) > 0])


def encode_array(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts, and the offset at which each text's ids start, and the end."""
    data, offsets = W.text_bytes(texts)
    if len(data) == 0:
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _chunk_starts(data, offsets)
    chunks = W.string_array(data, starts, np.append(starts[1:], len(data))).dictionary_encode()
    pieces: list[str] = []
    ends = []
    special = tokenizer.special
    for chunk in chunks.dictionary.to_pylist():
        if special and "<" in chunk and special.search(chunk):
            for part in special.split(chunk):
                pieces += [part] if part in tokenizer.merges.specials else tokenizer.pieces(part)
        else:
            pieces += tokenizer.pieces(chunk)
        ends.append(len(pieces))
    coded = pa.array(pieces, pa.large_string()).dictionary_encode()
    ids, at = encode_words(tokenizer.merges, *W.text_bytes(coded.dictionary))
    for name, number in tokenizer.merges.specials.items():
        k = pc.index(coded.dictionary, pa.scalar(name, pa.large_string())).as_py()
        if k >= 0:
            ids = np.concatenate((ids[: at[k]], np.array([number], np.int32), ids[at[k + 1] :]))
            at = np.concatenate((at[: k + 1], at[k + 1 :] + 1 - (at[k + 1] - at[k])))
    ids, at = _gather(ids, at, coded.indices.to_numpy(), np.array([0, *ends]))
    return _gather(ids, at, chunks.indices.to_numpy(), np.searchsorted(starts, offsets))


def _gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the picked runs of values; groups: which picks make up each new run."""
    lengths = np.diff(offsets)[picks]
    total = np.concatenate(([0], np.cumsum(lengths)))
    return values[W.spans(offsets[:-1][picks], lengths)], total[groups]


@cache
def _token_array(path: str) -> pa.Array:
    """What each id adds to a decoded text."""
    tokenizer = load_tokenizer(path)
    tokens = tokenizer.merges.tokens
    if not tokenizer.byte_decoder:
        return pa.array(tokens, pa.string())
    number = {c: b for b, c in enumerate(byte_alphabet())}
    special = set(tokenizer.merges.specials)
    return pa.array([t.encode() if t in special else bytes(number[c] for c in t) for t in tokens], pa.binary())


def decode_array(path: str, ids: pa.Array) -> pa.Array:
    """The texts that lists of ids stand for; a null list gives a null text."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    parts, at = [], 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (4 << 20), side="right")))
        parts.append(_decode_slice(_token_array(path), ids.slice(at, to - at)))
        at = to
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _decode_slice(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), tokens.take(ids.flatten()))
    if pa.types.is_string(tokens.type):
        texts = pc.binary_join(lists, " ")
    else:
        joined = pc.binary_join(lists, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _with_column(df: DataFrame, name: str, kind: T.DataType, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Adds or replaces a column that is made from Arrow batches."""
    schema = T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            kept = [n for n in whole.schema.names if n != name]
            # Small batches keep the memory of tasks low, however long the texts are.
            rows = max(1, len(whole) * BATCH_BYTES // max(1, whole.nbytes))
            for batch in (whole.slice(at, rows) for at in range(0, len(whole), rows)):
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), make(batch)], names=[*kept, name])
            W.give_back()

    return df.mapInArrow(run, schema)


def add_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as an array of ints.

    A null or empty text has an empty array. Strings of special tokens in a text
    become those tokens. A column that is already called ``ids`` is replaced.
    ``tokenizer_file`` has to be readable on every executor.
    """

    def make(batch: pa.RecordBatch) -> pa.Array:
        parts = []
        for _, texts in W.slices(batch.column(text), 16 << 20):
            values, offsets = encode_array(load_tokenizer(tokenizer_file), texts)
            parts.append(pa.ListArray.from_arrays(offsets.astype(np.int32), values))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return _with_column(docs, ids, T.ArrayType(T.IntegerType()), make)


def add_decoded_text(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each array of token ids decodes to, special tokens included; null for a null array."""
    return _with_column(docs, text, T.StringType(), lambda batch: decode_array(tokenizer_file, batch.column(ids)))


def default_tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document and returns digests of both, to compare tokenizations across runs and tools."""
    path = default_tokenizer("word_bpe_49k.json")
    docs = add_token_ids(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), path)
    docs = add_decoded_text(docs.drop("text"), path)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
