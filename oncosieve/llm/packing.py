"""Pack tokenized documents into training sequences of a fixed length.

Documents go whole into sequences; only those longer than a sequence are cut.
Longest first, each piece goes where it leaves the open sequences' free places
spread most evenly over all sizes: where the sum of squared counts of open
sequences per free length becomes smallest. A spread of free lengths keeps an
exact fit at hand for the pieces still to come.

Only lengths are needed to place pieces. They are dealt at random into groups
of bounded size, packed side by side; token ids stay in the written pieces and
meet their places in one join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, stored
from oncosieve.llm.hashing import slices
from oncosieve.llm.tokens import SLICE_BYTES, default_tokenizer, word_ids

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 250_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, with ``end_id`` last, in pieces of at most ``most`` ids.

    Ids take two bytes each where all of a run of documents fit, else four; ``length`` tells which.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            for some in slices(batch, most=SLICE_BYTES):
                ids, starts = words.encode_column(some.column("text"), end_id)
                ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
                rows = []
                for doc_id, begin, end in zip(some.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    for piece, start in enumerate(range(begin, end, most)):
                        part = ids[start:min(start + most, end)]
                        rows.append((doc_id, piece, start - begin, len(part), part.tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def four_byte_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of pieces with four bytes for each of their ids."""
    for batch in batches:
        ids = [np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
               for ids, n in zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))


def spread_fit(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length.

    ``open_by_gap[g]`` lists the open sequences with ``g`` free places. Moving
    one from gap ``g`` to ``g - n`` changes the sum of squares by
    ``2 * (count[g - n] - count[g] + 1)``. Ties go to the smallest gap. A new sequence is opened only where none has room,
    which keeps their number low.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(most + 1)]
    count = np.zeros(most + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        there = np.flatnonzero(count[n:])
        if len(there):
            gap = n + int(there[np.argmin(count[there] - count[there + n])])
            place = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, place = most, used
            used += 1
        sequence[i], offset[i] = place, most - gap
        if gap > n:
            open_by_gap[gap - n].append(place)
            count[gap - n] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
                   most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset``.

    Returns doc_id, piece, start, length, ids (binary, little-endian unsigned
    32-bit), sequence_id, offset. A missing or empty text is the end id alone;
    repeated rows are packed once each; no documents give no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), end_id, most)
                    .withColumn("copy", F.monotonically_increasing_id()), "token-pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("copy")
        sequence, offset = spread_fit(pieces["length"].to_numpy(), most)
        return pd.DataFrame({"copy": pieces["copy"], "sequence_id": sequence * groups + pieces["part"],
                             "offset": offset})

    places = (pieces.select("copy", "length", F.pmod(F.xxhash64("copy"), F.lit(groups)).alias("part"))
              .groupBy("part").applyInPandas(place, "copy long, sequence_id long, offset long"))
    placed = pieces.join(places, "copy").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    return placed.mapInArrow(four_byte_ids, placed.schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
