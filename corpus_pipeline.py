"""Preparing ``documents`` for training, from raw texts to packed sequences.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps, with the columns of ``documents``; the last returns their places in the
packed sequences.  ``run`` writes each stage's result as Parquet and reads it
again for the next one, so a later stage never recomputes an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.near_duplicates import near_duplicates
from sparkfolio.llm.packing import pack_documents
from sparkfolio.llm.quality import quality_scores
from sparkfolio.llm.repeated_passages import remove_repeated_passages
from sparkfolio.llm.repetition import repetition_rules
from sparkfolio.session import run_id, work_dir
from sparkfolio.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not rejected; null ids never are."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier predicts to be bad."""
    return _without(docs, quality_scores(docs, read_table(spark, folder, "labels")).where("predicted = 0"))


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return _without(docs, repetition_rules(docs).where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left empty."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words OR n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token ids of the documents in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("repetition rules", drop_repetitive),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus", run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
