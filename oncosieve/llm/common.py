"""Helpers that several text operators share: keys, stored steps, connected components."""

from __future__ import annotations

import string
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.session import scratch_path
from oncosieve.sources.sinks import hadoop_fs

LOWEST_LONG = -(1 << 63)
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has lambdas that read it again and again."""
    return F.get(F.transform(F.array(value), use), 0)


def row_key(docs: DataFrame) -> list[Column]:
    """Two columns, ``key_id`` and ``key_hash``, that tell documents apart.

    Rows that repeat an id with another text are documents of their own; rows
    that repeat both are one document. A missing id gets the lowest long.
    """
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(LOWEST_LONG)).alias("key_id"),
            F.xxhash64(docs["text"]).alias("key_hash")]


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the written files, so a lost executor costs them
    no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``build`` returns, stored; the steps that it stored on the way are removed, since nothing reads them again."""
    steps: list[str] = []
    outside = _steps.set(steps)
    try:
        result = stored(build(), label)
    finally:
        _steps.reset(outside)
    for path in steps[:-1]:
        files, folder = hadoop_fs(result.sparkSession, path)
        files.delete(folder, True)
    return result


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in ``links(a, b)``: ``node``, ``component`` (its smallest node).

    Every pass first points each node's larger neighbours, then its smaller
    ones, at its smallest neighbour, until all point at the smallest node of
    their component. Neighbour lists are never gathered: a pass takes minima,
    which Spark combines before it shuffles, and joins them back.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a")
        edges = stored(down.select("a", F.col("low").alias("b")).union(
            down.where("b <> low").select("b", "low")).distinct(), "links")
