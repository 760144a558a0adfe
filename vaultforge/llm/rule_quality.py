"""Score text quality with a sparse ensemble of rules over text statistics.

Small trees are grown on labelled texts; every path from a root becomes a
rule, a conjunction of limits on statistics.  A lasso logistic regression
weighs the rules and sets most weights to zero.  The rest are compiled into
one Spark column expression, so scoring runs inside the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.labelled import held_out, learning_texts

Rule = tuple[tuple[str, str, float], ...]

CHARACTERS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#*$%&<>", "bars": "|", "shouts": "!?", "stops": ".,", "blanks": " \t\r\n"}


def parts(text: Column) -> Column:
    """A text with its words and lines, so that it is split once however many statistics read them."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(text.alias("text"), F.split(text, r"[ \t\r\n]+").alias("words"), F.split(text, "\n").alias("lines"))


def statistics(of: Column) -> dict[str, Column]:
    """Numbers about the ``parts`` of a text: length, character shares, word length, repeated words and lines."""
    text, words, lines = of["text"], of["words"], of["lines"]
    size = F.greatest(F.length(text), F.lit(1))
    shares = {name: F.lit(1.0) - F.length(F.translate(text, chars, "")) / size for name, chars in CHARACTERS.items()}
    return shares | {
        "length": F.length(text).cast("double"),
        "word_length": size / F.size(words),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": size / F.size(lines),
    }


def measured(text: Column) -> Column:
    """All statistics of a text as a struct."""
    return F.transform(F.array(parts(text)), lambda of: F.struct(*(c.alias(n) for n, c in statistics(of).items())))[0]


@dataclass(frozen=True)
class RuleModel:
    """Rules with weights; the score is the logistic function of the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """The score of a text; its statistics are bound once, however many rules read them."""
        held = lambda row: [F.when(holds(rule, row.getField), w).otherwise(0.0) for rule, w in self.weights.items()]
        return F.transform(F.array(measured(text)), lambda row: 1 / (1 + F.exp(-reduce(add, held(row), F.lit(self.intercept)))))[0]


def holds(rule: Rule, statistic: Callable[[str], Column] = F.col) -> Column:
    """Whether all limits of a rule are kept."""
    return reduce(and_, (statistic(c) <= v if op == "<=" else statistic(c) > v for c, op, v in rule))


def rules_of(trees: str, names: list[str]) -> list[Rule]:
    """Every path from a root in the text form of a tree ensemble."""
    rules, path = {}, []
    for indent, feature, op, value in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", trees, re.M):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], op, float(value)))]
        rules[tuple(step for _, step in path)] = None
    return list(rules)


def fit_rules(texts: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learn from ``text, label``; without both labels every text scores the share of label 1, or 0.5."""
    spark = texts.sparkSession
    path = run_dir(spark, "quality-statistics")
    texts.select(F.col("label").cast("double").alias("label"), measured(F.col("text")).alias("text")).select("label", "text.*").write.parquet(path)
    table = spark.read.parquet(path)
    seen = table.agg(F.min("label"), F.max("label")).first()
    if seen[0] is None or seen[0] == seen[1]:
        return RuleModel(0.0 if seen[0] is None else (4.0 if seen[0] else -4.0), {})
    names = table.drop("label").columns
    weighted = table.withColumn("weight", F.when(F.col("label") == 0, 3.0).otherwise(1.0))
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(weighted)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=2, featureSubsetStrategy="onethird", seed=7, weightCol="weight").fit(assembled)
    rules = rules_of(forest.toDebugString, names)
    held = F.array(*(holds(rule).cast("double") for rule in rules))
    binary = weighted.select("label", "weight", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False, weightCol="weight").fit(binary)
    return RuleModel(float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if abs(w) > 1e-6})


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; NULL texts score as empty ones."""
    model = fit_rules(learning_texts(docs, labels, "quality"))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is at least 0.5, with their columns."""
    model = fit_rules(learning_texts(docs, labels, "quality"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels table."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
