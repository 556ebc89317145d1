"""Remove every passage of a given length that occurs more than once in the corpus.

A passage of ``PASSAGE`` bytes is assigned to the smallest hash among its 64-byte
spans, so equal passages meet under the same hash. Neighbouring passages mostly
share theirs: a document becomes a short list of pieces, each a few hundred bytes
long. Pieces whose hash turns up once hold no repeat. Equal pieces are repeats in
full. Only hashes with different pieces, at the edges of what is copied, need a
closer look: their distinct pieces go into run-compressed indexes (``run_index``)
that tell which of their passages occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, row_key, stored
from oncosieve.llm.hashing import SpanHashes, slices, text_bytes
from oncosieve.llm.run_index import repeat_lengths

PASSAGE = 400
SPAN = 64
INDEX_BYTES = 1 << 19
INDEX_PIECES = 50_000

KEY = ["key_id", "key_hash"]
_KEY_DDL = "key_id long, key_hash long"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key(docs), F.coalesce("text", F.lit("")).alias("text"))


def pieces(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Key columns, anchor (smallest hash), piece (hash), start and size of the pieces of each text, in bytes."""
    width = passage - SPAN + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                data, rows = text_bytes(some.column("text"))
                if len(data) < passage:
                    continue
                hashes = SpanHashes(data)
                place = np.arange(len(data) - SPAN + 1)
                spans = hashes.of(place, place + SPAN)
                # Smallest hash, leftmost on ties, of each run of ``width`` spans, by doubling.
                low = (spans & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
                reach = 1
                while 2 * reach <= width:
                    low = np.minimum(low[:-reach], low[reach:])
                    reach *= 2
                if width > reach:
                    low = np.minimum(low[:reach - width], low[width - reach:])
                row = np.repeat(np.arange(len(some)), np.diff(rows))[:len(low)]
                inside = np.arange(len(low)) + passage <= rows[row + 1]
                first = inside & np.concatenate(([True], (low[1:] != low[:-1]) | (row[1:] != row[:-1])))
                last = inside & np.concatenate(((low[1:] != low[:-1]) | (row[1:] != row[:-1]) | ~inside[1:], [True]))
                start, end = np.flatnonzero(first), np.flatnonzero(last) + passage
                at = pa.array(row[start])
                yield pa.record_batch([
                    some.column("key_id").take(at), some.column("key_hash").take(at),
                    pa.array(spans[(low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64)),
                    pa.array(hashes.of(start, end).view(np.int64)),
                    pa.array((start - rows[row[start]]).astype(np.int32)), pa.array((end - start).astype(np.int32))],
                    names=[*KEY, "anchor", "piece", "start", "size"])

    return _texts(docs).mapInArrow(cut, f"{_KEY_DDL}, anchor long, piece long, start int, size int")


def indexed_repeats(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Parts (begin, end) of distinct pieces ``(anchor, piece, bytes)`` that some other place repeats."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def marked() -> pa.RecordBatch:
            longest, starts = repeat_lengths([x[2] for x in held])
            where = np.flatnonzero(longest >= passage)
            owner = np.searchsorted(starts, where, side="right") - 1
            new = np.concatenate(([True], (where[1:] > where[:-1] + passage) | (owner[1:] != owner[:-1]))) \
                if len(where) else np.zeros(0, bool)
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(where))[:len(begin)] - 1
            own = owner[begin]
            return pa.record_batch([
                pa.array([held[i][0] for i in own], pa.int64()), pa.array([held[i][1] for i in own], pa.int64()),
                pa.array((where[begin] - starts[own]).astype(np.int32)),
                pa.array((where[end] + passage - starts[own]).astype(np.int32))],
                names=["anchor", "piece", "begin", "end"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > INDEX_BYTES and row[0] != last:
                    yield marked()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
                last = row[0]
        if held:
            yield marked()

    return texts.select("anchor", "piece", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        index, "anchor long, piece long, begin int, end int")


def counted_repeats(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The same parts for anchors with very many distinct pieces, too many for one index: passages are counted."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, data in zip(*(c.to_pylist() for c in batch.columns)):
                begin = np.arange(len(data) - passage + 1)
                found = SpanHashes(np.frombuffer(data, np.uint8)).of(begin, begin + passage)
                yield pa.record_batch([pa.array([anchor] * len(begin)), pa.array([piece] * len(begin)),
                                       pa.array(begin.astype(np.int32)), pa.array(found.view(np.int64))],
                                      names=["anchor", "piece", "begin", "passage"])

    found = texts.select("anchor", "piece", "bytes").mapInArrow(
        passages, "anchor long, piece long, begin int, passage long")
    several = found.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    return found.join(several, "passage").select("anchor", "piece", "begin", (F.col("begin") + passage).alias("end"))


def repeated_parts(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Key columns, begin and end (bytes) of parts of texts made of repeated passages; parts may overlap."""
    # Rows that repeat id and text are told apart here, since each repeats the other.
    every = stored(pieces(docs, passage), "pieces")
    anchors = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("low"),
                                          F.max("piece").alias("high")).where("n > 1")
    met = stored(every.join(anchors.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "anchor"), "met")
    distinct = stored(met.where("NOT alike").groupBy("anchor", "piece").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "size")).alias("first")), "distinct-pieces")
    cuts = distinct.select("first.*", "anchor", "piece").groupBy(*KEY).agg(
        F.collect_list(F.struct("anchor", "piece", "start", "size")).alias("cuts"))
    bytes_of = F.substring(F.col("data"), F.col("cut.start") + 1, F.col("cut.size"))
    texts = stored(_texts(docs).join(cuts, KEY).select(
        F.col("text").cast("binary").alias("data"), F.explode("cuts").alias("cut")).select(
        "cut.anchor", "cut.piece", bytes_of.alias("bytes"))
        .dropDuplicates(["anchor", "piece"]), "piece-texts")
    large = stored(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > INDEX_PIECES)
                   .select("anchor"), "large-anchors")
    parts = indexed_repeats(texts.join(large, "anchor", "left_anti"), passage).union(
        counted_repeats(texts.join(large, "anchor", "left_semi"), passage))
    edges = met.where("NOT alike").join(parts, ["anchor", "piece"]).select(
        *KEY, (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    copied = distinct.where("n > 1").select("anchor", "piece")
    whole = met.where("alike").select(*KEY, "start", "size").union(
        met.where("NOT alike").join(copied, ["anchor", "piece"]).select(*KEY, "start", "size"))
    return whole.select(*KEY, F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")).union(edges)


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes (kept) of every row.

    A byte goes if it lies in a passage that also starts anywhere else, in the
    same text or another. A missing text counts as empty.
    """
    spans = repeated_parts(docs, passage).groupBy(*KEY).agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                kept, done, removed, n = [], 0, 0, 0
                for span in sorted(spans or [], key=lambda s: (s["begin"], s["end"])):
                    if span["begin"] > done or not n:
                        kept.append(data[done:span["begin"]])
                        n += 1
                        removed += span["end"] - span["begin"]
                    else:
                        removed += max(0, span["end"] - done)
                    done = max(done, span["end"])
                kept.append(data[done:])
                rows.append((doc_id, len(data), removed, n, b"".join(kept)))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(*row_key(docs), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a checksum."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
