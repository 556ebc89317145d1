"""Exact copies among documents that keep arriving.

A stream keeps one entry per digest of normalised text: how many documents had
it, the largest doc_id among them, and where that document lies (file and row).
The entries live in Spark's RocksDB state store, on disk, and never expire, so a
copy is found however long after the first. Documents with the same digest are
combined before they are shuffled; a text with very many copies is one row per
task.

A digest seen twice is a hit, not yet a copy. The full texts of hits are compared
byte by byte, and texts that differ under one digest get groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import ascii_lower, read_table, stored
from oncosieve.session import holds_at_most, scratch_path
from oncosieve.streaming.common import epoch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # An open store holds some MB of disk however little it keeps, so each is closed when its task is done.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
HIT_BROADCAST_ROWS = 500_000
LARGE_GROUPS = 1_000  # more groups can't each hold over a thousandth of all documents


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Normalised text, its digest, and ``place``: the id and, to tell repeated rows apart, file and row."""
    text = ascii_lower(F.coalesce(docs["text"], F.lit("")))
    place = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), text.alias("text")).withColumn("digest", digest(F.col("text")))


def document_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the documents table in ``folder``, also those that arrive later."""
    schema = read_table(spark, folder, "documents").schema
    return spark.readStream.schema(schema).parquet(f"{folder}/documents.parquet*")


def update_groups(stream: DataFrame, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in the documents that ``stream`` has now; groups of all documents so far by digest.

    Returns digest, copies, last (the place of the largest doc_id). Calling again
    with the same ``state`` folder goes on from where the last call ended.
    """
    spark = stream.sparkSession
    groups = _located(stream, digest).groupBy("digest").agg(F.count("*").alias("copies"), F.max("place").alias("last"))

    def keep(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(epoch_path(f"{state}/groups", epoch))

    with _settings(spark, STATE_SETTINGS):
        (groups.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{state}/progress")
         .trigger(availableNow=True).start().awaitTermination())
    # Both values only ever grow, so the latest ones are the largest.
    return spark.read.schema(groups.schema).parquet(f"{state}/groups").groupBy("digest").agg(
        F.max("copies").alias("copies"), F.max("last").alias("last"))


def _with_groups(rows: DataFrame, groups: DataFrame, *key: str) -> DataFrame:
    """``rows`` with the group of each; groups with over a thousandth of all rows are joined without a shuffle."""
    least = rows.count() / LARGE_GROUPS
    large = F.broadcast(groups.where(F.col("copies") > least))
    return rows.join(large, list(key)).unionByName(
        rows.join(large, list(key), "left_anti").join(groups.where(F.col("copies") <= least), list(key)))


def copies_of_documents(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each row of ``docs``, a table read from files that ``groups`` has taken in, with its group of equal texts.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal
    when they are identical after A-Z are lower-cased; missing texts count as
    empty. The row with the largest doc_id stays, missing ids being smallest; of
    rows that repeat this id and text, the last by file and row. No documents
    give no rows. Other columns are not read.
    """
    found = _located(docs, digest)
    rows = stored(found.select("place", "digest", sha256(F.col("text")).alias("text_sha256")), "digests")
    groups = stored(groups, "digest-groups")
    hits = groups.where("copies > 1").select("digest")
    texts = found.join(F.broadcast(hits), "digest", "left_semi") if holds_at_most(hits, HIT_BROADCAST_ROWS) else found
    clashes = stored(texts.groupBy("digest", "text").agg(F.count("*")).groupBy("digest").agg(F.count("*").alias("texts"))
                     .where("texts > 1").select("digest"), "digest-clashes")
    if clashes.isEmpty():
        grouped = _with_groups(rows, groups, "digest")
    else:
        apart = found.join(clashes, "digest", "left_semi").select("place", "digest", "text")
        by_text = apart.groupBy("digest", "text").agg(F.count("*").alias("copies"), F.max("place").alias("last"))
        grouped = _with_groups(rows.join(clashes, "digest", "left_anti"), groups, "digest").unionByName(
            _with_groups(apart, by_text, "digest", "text").withColumn("text_sha256", sha256(F.col("text"))).drop("text"))
    return grouped.select(
        "place.doc_id", F.col("last.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("place").eqNullSafe(F.col("last")).alias("kept"), "text_sha256")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the documents of ``folder`` through a fresh state; every document with its group of exact copies."""
    groups = update_groups(document_stream(spark, folder), scratch_path(spark, "exact-copies"))
    return copies_of_documents(read_table(spark, folder, "documents"), groups)
