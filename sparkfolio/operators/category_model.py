"""Probability of a yes/no outcome from categories known beforehand.

A logistic regression with one coefficient per category value.  Every coefficient is
drawn towards 0, as if ``strength`` rows had spoken for the average, so rare values
stay near it; the strength is chosen on rows left out of the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize

# Strengths to choose from, in rows.
STRENGTHS = (1.0, 10.0, 100.0, 1000.0)
# Parts that the rows are dealt into; one of them is left out to choose the strength.
PARTS = 4
# Most combinations of categories that one task reads in each pass of the fit.
CELLS_PER_TASK = 100_000


def outcome_probability(known: DataFrame, asked: DataFrame, categories: dict[str, Column], outcome: Column,
                        key: str, name: str, strengths: Sequence[float] = STRENGTHS) -> DataFrame:
    """``key`` and the probability ``name`` of each row of ``asked``, learned from ``known``.

    ``categories`` are expressions over both frames, ``outcome`` (1 or 0, never NULL)
    one over ``known``.  A missing value is a category of its own, which values that
    ``known`` lacks share.  Without any known row the probability is 0.5.

    Rows of equal categories are counted together first, so the passes of the fit read
    no more rows than there are combinations.  The driver holds the distinct values of
    each category, so these must be few: no names or numbers of single things.
    """
    texts = [value.cast("string").alias(column) for column, value in categories.items()]
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("_part")
    cells = materialize(known.select(*texts, outcome.cast("double").alias("_outcome"), part)
                        .groupBy(*categories, "_outcome", "_part").agg(F.count(F.lit(1)).cast("double").alias("_rows")))
    rows, yes, size = cells.agg(F.sum("_rows"), F.sum(F.col("_rows") * F.col("_outcome")), F.count(F.lit(1))).first()
    asked = asked.select(key, *texts)
    if not rows or yes in (0, rows):
        return asked.select(key, F.lit(yes / rows if rows else 0.5).alias(name))

    used = [column for column in categories if cells.where(F.col(column).isNotNull()).take(1)]
    if not used:
        return asked.select(key, F.lit(yes / rows).alias(name))
    numbers, flags = [f"_{column}_number" for column in used], [f"_{column}_flags" for column in used]
    # The order of values does not depend on their counts.
    indexer = StringIndexer(inputCols=used, outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc").fit(cells)
    numbered = indexer.transform(cells)
    encoder = OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False).fit(numbered)
    encode = PipelineModel([indexer, encoder, VectorAssembler(inputCols=flags, outputCol="_features")])
    encoded = encode.transform(cells.repartition(size // CELLS_PER_TASK + 1)).select("_features", "_outcome", "_part", "_rows").cache()

    def fit(sample: DataFrame, size: float, strength: float):
        return LogisticRegression(featuresCol="_features", labelCol="_outcome", weightCol="_rows", probabilityCol="_p",
                                  regParam=strength / size, standardization=False, maxIter=50).fit(sample)

    def error(strength: float) -> float:
        rated = fit(learned, size, strength).transform(left_out)
        miss = F.pow(vector_to_array("_p")[1] - F.col("_outcome"), 2)
        return rated.agg(F.sum(miss * F.col("_rows"))).first()[0] or 0.0

    learned, left_out = encoded.where("_part > 0"), encoded.where("_part = 0")
    size, some = learned.agg(F.sum("_rows"), F.sum(F.col("_rows") * F.col("_outcome"))).first()
    best = min(strengths, key=error) if size and 0 < some < size else max(strengths)
    model = fit(encoded, rows, best)
    encoded.unpersist()
    return model.transform(encode.transform(asked)).select(key, vector_to_array("_p")[1].alias(name))
