"""Keep each line of a corpus once, at its earliest place, allowing for one edit.

Equal lines are counted as one first. Two different lines are one edit apart
only if taking one character out of either, or of one of them, can make them
equal: each line sends out the hashes of all its one-character deletions, lines
that share one are compared, and the earlier line of a pair stays.

A line goes only for an earlier one that stays. Thousands of short lines may share
a deletion. Lines that share it at the same place, and the line that equals what
the deletion leaves, are all one edit apart: of such a group at most one stays, so
lines are decided group by group, never pair by pair. In very short lines one edit
makes another word or number; these go for equal lines only.

A long line has many deletions, most of which nothing else shares. One edit
leaves the first or the second half of a line untouched, so only lines that
share a half with another line send out their deletions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, row_key, stored
from oncosieve.llm.hashing import BASE, SpanHashes, mix, powers, slices, text_bytes
from oncosieve.session import sized_broadcast

PLACE = ["key_id", "key_hash", "line"]
EDITED_CHARS = 6  # lines with fewer characters allow for no edit
IN_MEMORY = 500_000  # places of lines in groups that are decided in one go, at most


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its document and number; ``clean`` is without blanks at its ends."""
    return docs.where("text IS NOT NULL").select(
        *row_key(docs), F.posexplode(F.split("text", "\n")).alias("line", "clean")).withColumn(
        "clean", F.trim(F.col("clean")))


def _deletions(lines: DataFrame) -> DataFrame:
    """Hashes (variant) of what is left of each line after taking out the character at ``place``.

    The line itself has place -1.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "clean", 1 << 19):
                data, rows = text_bytes(some.column("clean"))
                hashes = SpanHashes(data)
                first = np.flatnonzero((data & 0xC0) != 0x80)  # where characters start
                row = np.searchsorted(rows, first, side="right") - 1
                end = np.minimum(np.append(first[1:], len(data)), rows[row + 1])
                # What follows the character moves up by the character's length.
                left = hashes.raw(rows[row], first)
                right = hashes.raw(end, rows[row + 1]) * powers(BASE, len(data) + 1)[first - rows[row]]
                whole = hashes.of(rows[:-1], rows[1:])
                at = np.concatenate((row, np.arange(len(some))))
                place = np.concatenate((first - rows[row], np.full(len(some), -1)))
                yield pa.record_batch([some.column("id").take(pa.array(at)),
                                       pa.array(np.concatenate((mix(left + right), whole)).view(np.int64)),
                                       pa.array(place.astype(np.int32))], names=["id", "variant", "place"])

    return lines.select("id", "clean").mapInArrow(emit, "id long, variant long, place int")


def _halves(line: Column) -> list[Column]:
    """Hashes of a line's first and second half, as split in it and in a line one character shorter."""
    size = F.length(line)
    half, less = F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")
    return [F.xxhash64(F.lit(0), F.left(line, half)), F.xxhash64(F.lit(0), F.left(line, less)),
            F.xxhash64(F.lit(1), F.right(line, size - half)), F.xxhash64(F.lit(1), F.right(line, size - 1 - less))]


def _decided_in_order(groups: DataFrame) -> DataFrame:
    """``later_members`` of few rows, one line after another."""
    rows = groups.orderBy("first", "id").select("group", "id").toArrow()
    group, ids = rows["group"].to_pylist(), rows["id"].to_numpy()
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))[:len(ids)].tolist()
    taken: set[int] = set()
    gone = []
    for start, end in zip(starts, [*starts[1:], len(ids)]):
        if taken.isdisjoint(group[start:end]):
            taken.update(group[start:end])
        else:
            gone.append(int(ids[start]))
    return groups.sparkSession.createDataFrame(pa.table({"id": pa.array(gone, pa.int64())}))


def later_members(groups: DataFrame, in_memory: int = IN_MEMORY) -> DataFrame:
    """Ids of the lines in ``groups(group, id, first)`` that share a group with an earlier line that stays.

    A line that is the earliest in all its groups stays, and the others in
    these groups go. That is repeated with the lines still open.
    """
    gone = groups.select("id").limit(0)
    while groups.count() > in_memory:
        lowest = groups.groupBy("group").agg(F.min(F.struct("first", "id"))["id"].alias("low"))
        groups = stored(groups.join(lowest, "group"), "line-groups")
        stay = stored(groups.groupBy("id").agg(F.bool_and(F.col("id") == F.col("low")).alias("stays")).where("stays")
                      .select("id"), "staying-lines")
        more = stored(groups.where("id <> low").join(stay.select(F.col("id").alias("low")), "low", "left_semi").select(
            "id").distinct(), "near-repeats")
        gone = gone.union(more)
        groups = stored(groups.join(stay.union(more), "id", "left_anti").select("group", "id", "first"), "line-groups")
    return gone.union(_decided_in_order(groups))


def near_repeats(first: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of the distinct lines that are a single edit away from an earlier one that stays.

    ``first(id, first, half0 .. half3)`` has a row for each distinct line,
    ``lines(id, key_id, key_hash, line, clean)`` has the texts.
    """
    keys = first.select("id", F.explode(F.array_distinct(F.array(*(f"half{i}" for i in range(4))))).alias("half"))
    shared = keys.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    some = keys.join(shared.select("half"), "half", "left_semi").select("id").distinct()
    places = stored(first.join(some, "id").select("first.*"), "near-places")
    near = stored(lines.join(sized_broadcast(places), PLACE).select(
        "id", "clean", F.struct(*PLACE).alias("first")).distinct(), "near-lines")
    variants = stored(_deletions(near), "deletions")
    several = variants.groupBy("variant").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    shared = stored(variants.join(several.select("variant"), "variant").join(near.select("id", "first"), "id"),
                    "shared-deletions")
    replaced = shared.where("place >= 0").select("variant", "place", "id", "first")
    whole = shared.where("place < 0").select("variant", "id", "first")
    added = replaced.select("variant", "place").distinct().join(whole, "variant")
    members = replaced.unionByName(added).select(F.xxhash64("variant", "place").alias("group"), "id", "first")
    several = members.groupBy("group").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    return later_members(stored(members.join(several.select("group"), "group", "left_semi"), "line-groups"))


def unique_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all other columns stay.

    Lines are compared without blanks at their ends; empty lines always stay.
    The earliest line is that of the lowest doc_id, then the lowest line
    number. A line goes if an earlier one equals it, or if one that stays is
    one edit away and both have ``EDITED_CHARS`` characters or more.
    Documents that lose all their lines go, others stay, also those whose
    text is missing or empty. Rows that repeat both id and text are one
    document and keep the same lines.
    """
    lines = _lines(docs)
    blank = lines.where("clean = ''").select(*PLACE)
    # Two hashes tell lines apart; the lines themselves are read again only where they may have a near match.
    keyed = lines.where("clean <> ''").withColumn("id", F.xxhash64("clean")).withColumn(
        "check", F.xxhash64(F.lit(7), "clean"))
    halves = [F.min(half).alias(f"half{i}") for i, half in enumerate(_halves(F.col("clean")))]
    first = stored(keyed.groupBy("id", "check").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.min(F.length("clean")).alias("chars"), *halves), "first-lines")
    gone = near_repeats(first.where(F.col("chars") >= EDITED_CHARS), keyed)
    kept = first.join(gone, "id", "left_anti").select("first.*").union(blank)
    kept = kept.groupBy("key_id", "key_hash").agg(F.array_sort(F.collect_set("line")).alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), *row_key(docs), F.split("text", "\n").alias("lines"))
    names = [F.col(f"row.`{c}`") if c != "text" else F.coalesce(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"), F.col("row.text")).alias("text")
        for c in docs.columns]
    return rows.join(kept, ["key_id", "key_hash"], "left").where(
        "kept IS NOT NULL OR lines IS NULL").select(*names)


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with each repeated line left at its earliest place only."""
    return unique_lines(read_table(spark, folder, "documents"))
