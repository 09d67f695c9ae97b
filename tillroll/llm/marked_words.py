"""SentencePiece encoding and decoding of whole text columns through a table of distinct marked words.

The library writes each space as a mark and puts one more mark before the text. No piece
of the vocabulary has a mark behind another character, so a text falls into marked words,
runs of marks with what follows them, that are segmented alike wherever they stand. Each
task keeps a table of the marked words it has met, segments each of them once, and puts
the ids of every text together by position. Ids and decoded texts equal the library's.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tillroll.llm import words as W
from tillroll.llm.bpe import _gather, _with_column, default_tokenizer

MARK = "▁"
#: A table that holds so many words or bytes starts anew, so that memory stays bounded.
TABLE_WORDS, TABLE_BYTES = 400_000, 32 << 20
SLICE_BYTES = 4 << 20


class WordTable:
    """Distinct marked words and their ids, segmented once each."""

    def __init__(self, model_file: str) -> None:
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        for piece in pieces:
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"{model_file}: the piece {piece!r} crosses a marked word")
        if self.model.normalize("a  ﬁ ") != f"{MARK}a{MARK}{MARK}ﬁ{MARK}":
            raise ValueError(f"{model_file}: only models that keep texts as they are can be used")
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.offsets, self.size = np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def look_up(self, distinct: list[str]) -> np.ndarray:
        """The number of each word in the table; new words are segmented and added."""
        if len(self.numbers) > TABLE_WORDS or self.size > TABLE_BYTES:
            self.clear()
        new = [word for word in distinct if word not in self.numbers]
        if new:
            # The library sets the first mark itself. A mark alone would be an empty text to it.
            lists = self.model.encode([word[1:] for word in new], num_threads=1)
            alone = self.model.piece_to_id(MARK)
            lists = [ids or [alone] for ids in lists]
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            ends = np.cumsum([len(ids) for ids in lists]) + self.offsets[-1]
            self.ids = np.concatenate((self.ids, np.concatenate([np.array(ids, np.int32) for ids in lists])))
            self.offsets = np.concatenate((self.offsets, ends))
            self.size += sum(map(len, new)) + 4 * int(ends[-1] - self.offsets[-len(new) - 1])
        return np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))


@cache
def word_table(model_file: str) -> WordTable:
    """The table of this worker."""
    return WordTable(model_file)


def encode_array(table: WordTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and the offset at which each text's ids start, and the end."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), MARK, " ")
    marked = pc.if_else(pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " "))
    data, offsets = W.text_bytes(marked)
    if len(data) == 0:
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    found = W.string_array(data, starts, np.append(starts[1:], len(data))).dictionary_encode()
    numbers = table.look_up(found.dictionary.to_pylist())
    return _gather(table.ids, table.offsets, numbers[found.indices.to_numpy()], np.searchsorted(starts, offsets))


class PieceBytes:
    """What each id adds to a decoded text, as runs of one byte array."""

    def __init__(self, model_file: str) -> None:
        model = self.model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        parts = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(map(model.id_to_piece, range(n)))]
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.marked = np.array([model.id_to_piece(i).startswith(MARK) for i in range(n)])
        self.special = np.array([model.is_control(i) or model.is_unknown(i) for i in range(n)])

    def decode(self, ids: np.ndarray) -> str:
        if len(ids) == 0:
            return ""
        if not self.special[ids].any():
            text = self.data[W.spans(self.starts[ids], self.lengths[ids])].tobytes()
            try:
                return text.decode()[int(self.marked[ids[0]]) :]
            except UnicodeDecodeError:
                pass
        # Ids that no text gives: control pieces, unknown pieces and broken characters follow the library's own rules.
        return self.model.decode(ids.tolist())


@cache
def piece_bytes(model_file: str) -> PieceBytes:
    """The pieces as this worker keeps them."""
    return PieceBytes(model_file)


def add_piece_ids(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the ids of each whole text as an array of ints, without begin or end ids.

    A null or empty text has an empty array. A column that is already called ``ids`` is
    replaced; all others, and repeated rows, stay. ``model_file`` has to be readable on
    every executor.
    """

    def make(batch: pa.RecordBatch) -> pa.Array:
        parts = []
        for _, texts in W.slices(batch.column(text), SLICE_BYTES):
            values, offsets = encode_array(word_table(model_file), texts)
            parts.append(pa.ListArray.from_arrays(offsets.astype(np.int32), values))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return _with_column(docs, ids, T.ArrayType(T.IntegerType()), make)


def add_joined_text(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each array of ids decodes to; null for a null array."""

    def make(batch: pa.RecordBatch) -> pa.Array:
        column = batch.column(ids)
        pieces = piece_bytes(model_file)
        return pa.array([None if row.values is None else pieces.decode(row.values.to_numpy(zero_copy_only=False)) for row in column], pa.string())

    return _with_column(docs, text, T.StringType(), make)


def document_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document with pieces and returns digests of both, to compare tokenizations across runs and tools."""
    path = default_tokenizer("piece_bpe_32k.model")
    docs = add_piece_ids(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), path)
    docs = add_joined_text(docs.drop("text"), path)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
