"""From raw documents to a training mix, in five stages.

Each stage takes the documents the one before it kept, decides on them with one
operator and returns what stays. Between stages the documents are written as
Parquet, so that a stage starts from a stored table and not from a long plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.llm.decontamination import decontaminate
from postventa.llm.language import keep_identified
from postventa.llm.lines import drop_repeated_lines
from postventa.llm.mixture import mixed_documents
from postventa.llm.simhash import keep_one_per_group
from postventa.llm.texts import read
from postventa.session import shared_dir


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars`` brought in line with the text."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a recognisable language."""
    return keep_identified(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that repeat an earlier line."""
    return measured(drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages, and leave out documents that mostly consist of them."""
    return measured(decontaminate(docs, read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix at the sources' target weights."""
    return measured(mixed_documents(docs))


STAGES = [
    ("language", identify_language),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the documents in ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
