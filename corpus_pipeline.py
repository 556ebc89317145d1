"""From raw documents to packed training sequences, one stage after another.

Each stage takes all that the one before has kept, and its decisions take effect:
documents without a language go, repeated lines go, one document of each group
of near copies stays, documents that hold benchmark text go, and the rest is
tokenized and packed. All stages but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncosieve.llm import contamination, language, line_dedup, near_documents, packing
from oncosieve.llm.common import read_table, stored


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


# Python workers of earlier stages idle on beside later ones. With these settings they give freed memory back.
WORKER_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "2",
                 "MALLOC_TRIM_THRESHOLD_": "1000000", "MALLOC_MMAP_THRESHOLD_": "1000000"}


def with_small_workers(spark: SparkSession) -> None:
    """Keep Python workers small for the rest of the session.

    They get 1,000 texts at a time: ten times as many take much memory on both sides.
    """
    spark.conf.set(BATCH_ROWS, "1000")
    spark.sparkContext.environment.update(WORKER_MEMORY)


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and those in none of the languages that the labelled ones are in."""
    with_small_workers(spark)
    return language.in_learned_languages(docs)


def lines_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops repeated lines, and documents of which nothing is left."""
    with_small_workers(spark)
    return line_dedup.unique_lines(docs)


def documents_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    with_small_workers(spark)
    return near_documents.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that share ten words in a row, or a whole shorter item, with a benchmark."""
    return contamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their places in training sequences."""
    with_small_workers(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language", in_a_language),
    ("lines", lines_once),
    ("near copies", documents_once),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
