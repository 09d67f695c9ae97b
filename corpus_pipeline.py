"""From raw documents to tokens: filters, near-duplicates, benchmark leaks, then encoding.

Each stage takes (spark, docs, root) and returns a DataFrame. All but the last return
the columns of documents. Every result is written and read again before the next stage,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, decontamination, quality_rules, simhash, toxicity
from tillroll.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are toxic go. The labels of ``root`` teach the model."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of bad quality go. The labels of ``root`` teach the model."""
    return quality_rules.keep_good(docs, quality_rules.fit_quality_rules(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds each text's token ids, and the text that they decode to."""
    path = bpe.default_tokenizer("word_bpe_49k.json")
    return bpe.add_decoded_text(bpe.add_token_ids(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Takes the documents of ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name)
    return docs
