"""Quality scores from a sparse ensemble of rules.

Statistics of each text are Spark column expressions.  A small forest, fitted
on labelled texts, proposes rules: every path from a root to a node is a
conjunction of thresholds on the statistics.  A logistic regression with an L1
penalty then keeps few of them, each with a weight, and the weighted rules
become one column expression again, so scoring needs neither Python nor a model
on the executors.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: A rule: conditions (statistic, whether it must be above, threshold) that all hold.
Rule = tuple[tuple[str, bool, float], ...]

_WORD = r"[^\x20\x09-\x0D]+"


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({_WORD})"))
    n_chars, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n_chars

    return {
        "n_words": F.size(words).cast("double"),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(n_words),
        "new_words": F.size(F.array_distinct(words)) / n_words,
        "upper_case": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "symbols": share(r"[#*$%&|<>{}=_~^\\]"),
        "exclaims": share(r"[!?]"),
        "stops": share(r"[.,;:]"),
        "lines": share(r"\n"),
    }


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The paths of a forest, read from Spark's description of its trees."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree"):
            path = []
        if found := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[1])], found[2] == ">", float(found[3]))))
            rules[tuple(condition for _, condition in path)] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule))


def lasso_logistic(held: np.ndarray, labels: np.ndarray, penalty: float,
                   steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty on the
    weights, by accelerated proximal gradient steps.  ``held`` says for each
    row which rules hold."""
    inputs = np.column_stack([held, np.ones(len(held))]).astype(np.float32)
    size = 4 * len(inputs) / np.linalg.norm(inputs.T @ inputs, 2)
    least = np.full(inputs.shape[1], size * penalty, np.float32)
    least[-1] = 0
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    momentum = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-inputs @ ahead)) - labels
        moved = ahead - size * (inputs.T @ error) / len(inputs)
        following = np.sign(moved) * np.maximum(np.abs(moved) - least, 0)
        faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = following + (momentum - 1) / faster * (following - weights)
        weights, momentum = following, faster
    return weights[:-1], float(weights[-1])


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 20, depth: int = 3,
              penalty: float = 0.0005) -> Column:
    """Learn from rows of statistics and a 0/1 ``label`` and return the
    probability of label 1 as a column expression over the statistics.  With a
    single label, or none, it is that label, or one half.

    The rows are gathered for the second fit, so there must be a bound on them.
    """
    rows = labelled.select("label", *names).orderBy("label", *names).toPandas()
    labels = rows["label"].to_numpy(np.float32)
    if len(np.unique(labels)) < 2:
        return F.lit(float(labels[0]) if len(labels) else 0.5)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="sqrt")
    rules = tree_rules(forest.fit(vectors.select("features", "label")).toDebugString, names)
    held = np.ones((len(rows), len(rules)), bool)
    for place, rule in enumerate(rules):
        for name, above, limit in rule:
            held[:, place] &= (rows[name] > limit) == above
    weights, intercept = lasso_logistic(held, labels, penalty)
    total = F.lit(intercept)
    for rule, weight in zip(rules, weights.tolist(), strict=True):
        if weight:
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """Score every document for the quality that ``labels`` marks as 1.

    Returns a row per input row: the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of one half).  A third of the ids, where
    ``crc32(id) % 3 = 1``, is held out: their labels are never learned from.
    About ``max_labelled`` labelled documents, drawn by a hash of the id, are
    enough for a model of this size; every document is scored.

    Null and empty texts get the score of a text without words.  Rows with a
    null id are scored; null labels and repeated labels of an id count as given.
    """
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False))
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    measured = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                           .select("id", held_out.alias("held_out"),
                                   *[column.alias(name) for name, column in statistics.items()]))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0) & ~held_out)
    share = max_labelled / max(marks.count(), max_labelled)
    drawn = marks.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = materialize(measured.where("NOT held_out").join(drawn, "id"))
    score = fit_rules(labelled, names)
    return (measured.withColumn("score", score)
            .select(F.col("id").alias(id_col), "held_out", "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of ``documents``, learned from ``labels``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
