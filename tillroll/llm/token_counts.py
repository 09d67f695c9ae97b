"""Token counts of the lines or fields of documents, from one encoding of each whole document.

Tokens are laid over the text by their lengths, and each one is counted in the section
that it lies in. A token that crosses a boundary counts where most of its characters
are; on a tie, in the earlier section. So the counts of a document always add up to the
length of its encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.bpe import default_tokenizer, encode_array, load_tokenizer

_COUNTS = "doc_id {}, field int, line int, n_chars long, n_tokens long"
_END = "\n"


@cache
def token_lengths(tokenizer_file: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level vocabulary stands for."""
    tokenizer = load_tokenizer(tokenizer_file)
    if not tokenizer.byte_decoder:
        raise ValueError(f"{tokenizer_file} changes texts before it encodes them, so its tokens have no exact places")
    special = tokenizer.merges.specials
    return np.array([len(t.encode()) if t in special else len(t) for t in tokenizer.merges.tokens])


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Tokens in each section. Both cover the same bytes without gaps; chars: characters that begin before each byte."""
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    crossing = np.flatnonzero(first != last)
    if not len(crossing):
        return np.bincount(first, minlength=len(section_ends))
    pieces = last[crossing] - first[crossing] + 1
    token = np.repeat(crossing, pieces)
    section = W.spans(first[crossing], pieces)
    low = np.maximum(starts[token], np.where(section > 0, section_ends[section - 1], 0))
    share = chars[np.minimum(token_ends[token], section_ends[section])] - chars[low]
    order = np.lexsort((section, -share, token))
    begins = np.cumsum(pieces) - pieces
    first[crossing] = section[order][begins]
    return np.bincount(first, minlength=len(section_ends))


def count_section_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", fields: Sequence[str] = ("text",)) -> DataFrame:
    """One row for each line of each field: document, field number, line number, characters and tokens.

    The fields of a document are encoded together, with a line end between two of them.
    A line includes its line end. A null or empty field is one line without characters,
    but for the end that parts it from the next field.
    """
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    ends = F.array(*[F.octet_length(p).cast("long") + 1 for p in parts])
    joined = docs.select(F.col(doc_id).alias("doc_id"), F.concat_ws(_END, *parts).alias("text"), ends.alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                yield _count(tokenizer_file, batch.column(0).slice(at, len(texts)), texts, batch.column(2).slice(at, len(texts)))

    return joined.mapInArrow(run, _COUNTS.format(joined.schema["doc_id"].dataType.simpleString()))


def _count(tokenizer_file: str, names: pa.Array, texts: pa.Array, field_sizes: pa.Array) -> pa.RecordBatch:
    data, offsets = W.text_bytes(texts)
    n, fields = len(texts), len(field_sizes.flatten()) // max(1, len(texts))
    breaks = np.flatnonzero(data == 10) + 1
    ends = np.concatenate((breaks, offsets[1:]))
    doc = np.concatenate((np.searchsorted(offsets, breaks - 1, side="right") - 1, np.arange(n)))
    final = np.arange(len(ends)) >= len(breaks)
    order = np.lexsort((final, ends, doc))
    ends, doc, final = ends[order], doc[order], final[order]

    field_ends = np.cumsum(field_sizes.flatten().to_numpy().reshape(n, fields), axis=1) + offsets[:-1, None]
    field = np.where(final, fields - 1, np.searchsorted(field_ends.reshape(-1), ends) - doc * fields)
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (field[1:] != field[:-1])))
    index = np.arange(len(ends))
    line = index - np.maximum.accumulate(np.where(new, index, 0))

    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    ids, _ = encode_array(load_tokenizer(tokenizer_file), texts)
    tokens = attribute(np.cumsum(token_lengths(tokenizer_file)[ids]), ends, chars)
    n_chars = np.diff(np.concatenate(([0], chars[ends])))
    columns = [names.take(pa.array(doc)), field.astype(np.int32), line.astype(np.int32), n_chars.astype(np.int64), tokens.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "field", "line", "n_chars", "n_tokens"])


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and characters of every line of every document, for budgets and for finding lines that cost many tokens."""
    return count_section_tokens(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer("byte_bpe_50k.json"))
