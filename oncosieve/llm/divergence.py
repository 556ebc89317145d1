"""How the words of each source differ from those of its language and of the other sources.

Only terms found in enough documents of a language are compared. Most distinct
terms of a large corpus are rare, so they are never counted in full: documents
are first counted by the first bytes of their terms, then by longer prefixes, but
only where the shorter one reached the threshold, and at last by whole terms.
Prefixes that reach it pass to the next level as a bitmap of bounded size. A
false hit there costs some counting and changes nothing, since whole terms are
held to the threshold too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, stored
from oncosieve.llm.hashing import lower, mix, slices, text_bytes

LEAST_DOCUMENTS = 30
PREFIX_BYTES = (3, 6)  # at most 8 each
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
BLOCK_CELLS = 1 << 15
FEWEST_BITS, MOST_BITS = 16, 28

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _groups(docs: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


@dataclass
class Terms:
    """Terms of a batch of texts: runs of letters, lower-cased, one after another."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """First ``size`` bytes of each term as one number; shorter terms end in zeros, which no term holds."""
        out = np.zeros(len(self.start), np.uint64)
        padded = np.concatenate((self.letters, np.zeros(8, np.uint8)))
        for i in range(size):
            byte = np.where(self.length > i, padded[self.start + i], 0).astype(np.uint64)
            out |= byte << np.uint64(8 * (7 - i))
        return out

    def only(self, keep: np.ndarray) -> Terms:
        length = self.length[keep]
        return Terms(self.letters[np.repeat(keep, self.length)], np.cumsum(length) - length, length, self.row[keep])

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each term, and the distinct terms that the numbers stand for."""
        ends = np.concatenate((self.start, [len(self.letters)])).astype(np.int64)
        found = pa.Array.from_buffers(pa.large_string(), len(self.start),
                                      [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(self.letters))])
        found = found.dictionary_encode()
        return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def terms(texts: pa.Array) -> Terms:
    data, rows = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTERS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True  # a term never runs on into the next text
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    length = np.flatnonzero(inside[:-1] & (edge | ~inside[1:])) - start
    return Terms(lower(data[inside[1:-1]]), np.cumsum(length) - length, length,
                 np.searchsorted(rows, start, side="right") - 1)


@dataclass
class PrefixFilter:
    """Bitmap of the prefixes of ``size`` bytes that enough documents of a language hold."""

    size: int
    bits: int
    words: np.ndarray

    @staticmethod
    def slots(langs: np.ndarray, prefixes: np.ndarray, bits: int) -> np.ndarray:
        return mix(prefixes ^ langs) >> np.uint64(64 - bits)

    def passes(self, langs: np.ndarray, found: Terms) -> np.ndarray:
        slot = self.slots(langs[found.row], found.prefixes(self.size), self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    return pd.util.hash_array(langs.to_numpy(zero_copy_only=False), categorize=True)


def _frequent_prefixes(docs: DataFrame, size: int, shorter: PrefixFilter | None, least: int) -> PrefixFilter:
    """Prefixes of ``size`` bytes in at least ``least`` documents of a language, of those whose shorter ones are."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, most=1 << 23):
                langs, found = _lang_hashes(some.column("lang")), terms(some.column("text"))
                if known.value is not None:
                    found = found.only(known.value.passes(langs, found))
                place, prefixes = pd.factorize(found.prefixes(size))
                once = pd.unique(found.row * max(len(prefixes), 1) + place)
                row, place = np.divmod(once, max(len(prefixes), 1))
                kinds, of_row = np.unique(langs, return_inverse=True)
                own, n = np.unique(of_row[row] * max(len(prefixes), 1) + place, return_counts=True)
                lang, place = np.divmod(own, max(len(prefixes), 1))
                yield pa.record_batch({"lang": kinds[lang].view(np.int64), "prefix": prefixes[place].view(np.int64),
                                       "n": n.astype(np.int64)})

    often = stored(docs.select("lang", "text").mapInArrow(count, "lang long, prefix long, n long")
                   .groupBy("lang", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                   .select("lang", "prefix"), "frequent-prefixes")
    bits = min(MOST_BITS, max(FEWEST_BITS, (16 * often.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, prefix = (c.to_numpy().view(np.uint64) for c in batch.columns)
            slot = PrefixFilter.slots(lang, prefix, bits)
            yield pa.record_batch({"word": (slot >> np.uint64(6)).astype(np.int64),
                                   "mask": (np.uint64(1) << (slot & np.uint64(63))).view(np.int64)})

    filled = often.mapInArrow(place, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(1 << bits - 6, np.uint64)
    words[filled["word"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return PrefixFilter(size, bits, words)


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """Occurrences of every term that ``least`` documents of its language hold, by language and source.

    Returns lang, source, term, n (1 or more) and total, the term's occurrences
    in the whole language.
    """
    texts = docs.select(*_groups(docs), F.coalesce("text", F.lit("")).alias("text"))
    often = None
    for size in prefix_bytes:
        often = _frequent_prefixes(texts, size, often, least)
    known = docs.sparkSession.sparkContext.broadcast(often)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, most=1 << 23):
                found = terms(some.column("text"))
                if known.value is not None:
                    found = found.only(known.value.passes(_lang_hashes(some.column("lang")), found))
                place, names = found.encoded()
                pair = pd.MultiIndex.from_arrays([some.column("lang").to_pandas(), some.column("source").to_pandas()])
                group, pairs = pd.factorize(pair)
                many = max(len(names), 1)
                own, n = np.unique(group[found.row] * many + place, return_counts=True)
                row, term = np.divmod(pd.unique(found.row * many + place), many)
                docs_with = np.unique(group[row] * many + term, return_counts=True)[1]
                group, place = np.divmod(own, many)
                yield pa.record_batch({
                    "lang": pa.array(pairs.get_level_values(0).to_numpy()[group], pa.string()),
                    "source": pa.array(pairs.get_level_values(1).to_numpy()[group], pa.string()),
                    "term": names.take(pa.array(place)).cast(pa.string()),
                    "n": n.astype(np.int64), "documents": docs_with.astype(np.int64)})

    counts = stored(texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                    "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= least).select("lang", "term", "total")
    return counts.drop("documents").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "total")


def _share(n: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among all ``total`` of ``terms`` kept ones, in billionths from 1."""
    above = (n + SMOOTHING).cast("decimal(20, 0)") * F.lit(UNIT)
    return 1 + F.call_function("div", above, F.col("total") + SMOOTHING * F.col("terms"))


def _summed_differences(key: tuple, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences of every two sources of a language, summed over one block of its terms."""
    names = sources["source"].to_numpy()
    place = pd.Series(np.arange(len(names)), names)
    term, found = pd.factorize(shares["term"])
    cells = np.repeat(sources["absent"].fillna(0).to_numpy(np.int64)[:, None], len(found), axis=1)
    cells[place[shares["source"]].to_numpy(), term] = shares["share"]
    sums = [np.abs(cells[i + 1:] - cells[i]).sum(1) for i in range(len(names) - 1)]
    one, other = np.triu_indices(len(names), 1)
    return pd.DataFrame({"lang": key[0], "source": names[one], "item": names[other],
                         "value": np.concatenate(sums) if sums else np.zeros(0, np.int64)})


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    return (rows if most is None else rows.where(F.col("rank") <= most)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES,
                      top: int = TOP_TERMS) -> DataFrame:
    """How far each source's words are from the other sources' of its language, and which words it has more than usual.

    Returns lang, source, part, item, value, rank. Part ``pair`` has every other
    source as its item, and how much the shares of all kept terms differ; part
    ``term`` has the ``top`` terms whose share in the source exceeds that in the
    language by most. Shares are whole billionths. Missing texts, languages and
    sources count as ''; repeated rows count each; a language without kept terms
    has differences of 0; no documents give no rows. Other columns are not read.
    """
    found = stored(frequent_terms(docs, least, prefix_bytes), "frequent-terms")
    of_lang = found.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    of_source = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(*_groups(docs)).distinct()
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(of_lang, "lang", "left")
    block_terms = F.greatest(F.lit(1), F.floor(BLOCK_CELLS / F.col("sources")))
    sources = stored(
        sources.join(of_source, ["lang", "source"], "left").join(sizes, "lang").fillna(0, ["total", "terms", "lang_total"])
        .withColumns({"absent": F.when(F.col("terms") > 0, _share(F.lit(0))),
                      "blocks": F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms))}), "sources")
    shares = found.withColumnRenamed("total", "everywhere").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n")).alias("share"), "everywhere", F.col("lang_total").alias("total"),
        "terms", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    more = (F.col("share") - _share(F.col("everywhere"))).alias("value")
    top_terms = _ranked(shares.select("lang", "source", F.col("term").alias("item"), more).where("value > 0"), "term", top)
    spread = sources.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                            .alias("block"))
    sums = (shares.select("lang", "source", "term", "share", "block").groupBy("lang", "block")
            .cogroup(spread.groupBy("lang", "block"))
            .applyInPandas(_summed_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return _ranked(both, "pair").unionByName(top_terms)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of every language, over all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
