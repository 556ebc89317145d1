"""Write a corpus as compressed token-id files, and read it back.

A file set holds the documents in ascending doc_id order. Each row is a
segment of whole documents with about ``SEGMENT`` ids: a directory (ids and
lengths of its documents), its id frequencies, and blocks that decode on their
own, each with a checksum. Spark writes the rows as Parquet, so the files land
in any store that Spark reaches and a lost task leaves nothing half written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table
from oncosieve.llm.hashing import slices
from oncosieve.llm.id_coding import decode, encode
from oncosieve.llm.tokens import SLICE_BYTES, default_tokenizer, word_ids
from oncosieve.session import scratch_path

END_ID = 2
SEGMENT = 2_000_000

_SEGMENTS = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()), ("blocks", pa.list_(pa.binary())),
    ("checks", pa.list_(pa.int64()))])
_SEGMENTS_DDL = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, frequencies binary, "
                 "blocks array<binary>, checks array<long>")
_DOCUMENTS = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("doc_id", pa.int64()),
                        ("ids", pa.binary())])


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize all documents and write their ids, each document ending in ``end_id``.

    A missing text counts as empty. Missing doc_ids come first; rows with
    equal ids are ordered by text.
    """
    tokenizer = tokenizer or default_tokenizer()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            row = [part, number, len(ids), doc_ids, [len(x) for x in texts], *encode(ids)]
            return pa.record_batch([pa.array([x], t) for x, t in zip(row, _SEGMENTS.types)], schema=_SEGMENTS)

        for batch in batches:
            for some in slices(batch, most=SLICE_BYTES):
                ids, starts = words.encode_column(some.column("text"), end_id)
                for doc_id, text in zip(some.column("doc_id").to_pylist(), np.split(ids, starts[1:-1])):
                    doc_ids.append(doc_id)
                    texts.append(text)
                    held += len(text)
                    if held >= SEGMENT:
                        yield segment()
                        number += 1
                        doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield segment()

    order = F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", order)
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
     .mapInArrow(segments, _SEGMENTS_DDL).write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: part, segment, start within the segment, doc_id, ids (binary, 32 bits each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode(row["n_ids"], row["frequencies"], row["blocks"], row["checks"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                n = len(ends)
                yield pa.record_batch([
                    pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                    pa.array(starts), pa.array(row["doc_ids"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    schema=_DOCUMENTS)

    return spark.read.schema(_SEGMENTS_DDL).parquet(path).mapInArrow(
        documents, "part int, segment int, start long, doc_id long, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids before each segment: sums over parts first, then within each part."""
    sizes = spark.read.schema(_SEGMENTS_DDL).parquet(path).select("part", "segment", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(parts, "part").select(
        "part", "segment",
        (F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("segment_start"))


def coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the written files."""
    path = scratch_path(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), path)
    found = read_ids(spark, path).select("part", "segment", "start", "doc_id",
                                         (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                         F.crc32("ids").alias("ids_crc32"))
    return found.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
