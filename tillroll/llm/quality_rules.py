"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents. Every way from a root to a node is a rule,
a conjunction of bounds on statistics. A lasso logistic regression keeps the few rules
that matter, and those become one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_statistics import text_statistics
from tillroll.session import cut_lineage

TRAINING_ROWS = 20_000
THRESHOLD = 0.3

Rule = tuple[tuple[int, str, float], ...]  # (statistic, "<=" or ">", bound), all of which have to hold


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; documents get the logistic function of the weights of all rules that hold."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1, from the array of statistics."""
        total = reduce(lambda a, b: a + b, [F.when(_holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules], F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _holds(rule: Rule, statistics: Column) -> Column:
    bounds = [statistics[k] <= v if sign == "<=" else statistics[k] > v for k, sign, v in rule]
    return reduce(lambda a, b: a & b, bounds)


def tree_rules(printed: str) -> list[Rule]:
    """The conditions of every node but the root, from a printed MLlib tree or forest."""
    rules, path = [], []
    for line in printed.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.append(tuple(sorted({condition for _, condition in path})))
    return rules


def bounded_sample(labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows at most, chosen by the hash of their key, so that every run takes the same."""
    share = min(1.0, rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key, F.lit(6)), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS, seed: int = 11) -> RuleModel:
    """Learns from at most about ``rows`` labelled documents; rows without a label don't count.

    With labels of one kind only, or none, every document gets the smoothed share of label 1.
    """
    labels = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label")), rows)
    training = docs.select("doc_id", "text").join(labels, "doc_id")
    training = cut_lineage(training.select("label", text_statistics("text").alias("statistics")), "quality-training")
    count, ones = training.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = RuleModel(math.log((ones + 1) / (count - ones + 1)), ())
    if ones in (0, count):
        return base
    vectors = training.select("label", "statistics", array_to_vector("statistics").alias("vector"))
    forest = RandomForestClassifier(featuresCol="vector", numTrees=24, maxDepth=3, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = sorted(set(tree_rules(forest.toDebugString)))
    if not rules:
        return base
    held = F.array(*[_holds(r, F.col("statistics")).cast("double") for r in rules])
    lasso = LogisticRegression(featuresCol="held", elasticNetParam=1.0, regParam=0.0005, maxIter=60)
    fitted = lasso.fit(training.select("label", array_to_vector(held).alias("held")))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(float(fitted.intercept), tuple((r, w) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents. A fifth of the documents, chosen by their id, never takes part in learning."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_rules(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_statistics("text").alias("statistics"))
    scored = scored.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: RuleModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(model.score(text_statistics("text")) >= threshold)
