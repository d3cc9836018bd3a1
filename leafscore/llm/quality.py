"""Text quality by a sparse ensemble of rules.

Shallow trees are grown over statistics of labelled texts.  Every path in a tree is a
rule, a conjunction of bounds on statistics.  A logistic regression with a lasso penalty
weighs the rules and sets most weights to zero; the rules left are compiled into one
Spark column that scores any text column without leaving the JVM.

Training reads at most ``SAMPLE_ROWS`` labelled documents, picked by a hash of their id,
so its cost does not grow with the corpus; scoring reads every whole text once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import load, materialise

SAMPLE_ROWS = 20_000
TREES = 20
TREE_DEPTH = 3
LASSO = 0.002
ACCEPT_SCORE = 0.3
HELD_OUT_FOLDS = 5  # fold 0 of the id hash is never learned from

Bounds = tuple[tuple[str, float, float], ...]  # (statistic, above, up to), sorted by statistic


def statistics(text: Column) -> Column:
    """Struct of the statistics rules may test; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def char_count(char: str) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))).cast("double")

    chars, words = F.greatest(F.length(text), F.lit(1)), char_count(" ") + 1
    return F.struct(
        F.log1p(F.length(text)).alias("log_length"),
        (chars / words).alias("word_length"),
        (count(r"\p{Lu}") / chars).alias("capitals"),
        (count(r"[0-9]") / chars).alias("digits"),
        (count(r"[#$%&*+/<=>@\\^_`{|}~\[\]]") / chars).alias("symbols"),
        (char_count("|") / words).alias("bars"),
        (count(r"[!?]") / words).alias("exclamations"),
        (count(r"[.,;:]") / words).alias("punctuation"),
        (count(r"[.!?](?!\S)") / words).alias("sentence_ends"),
        (count(r"(?<!\S)(\S++)\s\1(?!\S)") / words).alias("repeated_words"),
        (char_count("\n") / words).alias("line_breaks"),
    )


def _paths(debug_string: str, names: list[str]) -> set[Bounds]:
    """The conjunctions that lead to each node of a printed decision tree, root left out."""
    found, path = set(), []
    for indent, feature, sign, value in re.findall(
        r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", debug_string, re.MULTILINE
    ):
        del path[len(indent) - 2 :]
        path.append((names[int(feature)], sign, float(value)))
        bounds = {}
        for name, sign, value in path:
            low, high = bounds.get(name, (-math.inf, math.inf))
            bounds[name] = (max(low, value), high) if sign == ">" else (low, min(high, value))
        found.add(tuple((name, *bounds[name]) for name in sorted(bounds)))
    return found


def _holds(rule: Bounds, value: Callable[[str], Column]) -> Column:
    tests = F.lit(True)
    for name, low, high in rule:
        if low > -math.inf:
            tests &= value(name) > low
        if high < math.inf:
            tests &= value(name) <= high
    return tests


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[Bounds, float]

    def score(self, text: Column) -> Column:
        """The score of a text column, between 0 and 1."""

        def logistic(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total += F.when(_holds(rule, stats.getField), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        # As a lambda's argument the statistics are computed once, however many rules read them.
        return F.element_at(F.transform(F.array(statistics(text)), logistic), 1)


def held_out(id_: Column) -> Column:
    """Whether a document is kept from training; rows without an id always are."""
    return F.coalesce(F.crc32(id_.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> RuleEnsemble:
    """Rules for the 0/1 column ``quality`` of ``labels``, learned outside the held-out fold.

    Without labelled rows of both kinds there is nothing to tell apart: every text then
    scores the share of label 1 (smoothed, so one half without any labels).
    """
    usable = labels.where(~held_out(labels[id_col]) & labels["quality"].isin(0, 1))
    sample = usable.select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_ROWS)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    # At most SAMPLE_ROWS pairs of numbers are broadcast.
    rows = materialise(
        texts.join(F.broadcast(sample), "id").select("label", statistics(F.col("text")).alias("stats")), "quality-sample"
    )
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        good, all_ = kinds.get(1.0, 0), sum(kinds.values())
        return RuleEnsemble(math.log((good + 1) / (all_ - good + 1)), {})
    names = rows.schema["stats"].dataType.fieldNames()
    vectors = rows.select("label", array_to_vector(F.array(*[F.col("stats")[n] for n in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=1).fit(vectors)
    rules = sorted(set().union(*[_paths(tree.toDebugString, names) for tree in forest.trees]))
    if not rules:
        return RuleEnsemble(math.log(kinds[1.0] / kinds[0.0]), {})
    marks = F.transform(
        F.array("stats"), lambda s: F.array(*[_holds(rule, s.getField).cast("double") for rule in rules])
    )
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(F.element_at(marks, 1)).alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleEnsemble(float(fitted.intercept), weights)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score under ``ACCEPT_SCORE``, columns unchanged."""
    return docs.where(train(docs, labels, id_col, text_col).score(docs[text_col]) >= ACCEPT_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the decision on it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        train(docs, load(spark, data_dir, "labels")).score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))
