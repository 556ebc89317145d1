"""Find benchmark text in training documents by winnowed fingerprints.

A benchmark item is a set of windows of ten words (one shorter window where it
has fewer). Of the seven 4-word grams in a window, the one with the smallest
hash is its fingerprint, so a document that holds the window selects the same
gram. Documents are reduced to the grams they select and joined with those of
the benchmark; in documents with a match, the hits are extended to full windows
and compared. No shared window is missed, and only whole ones count.

All steps are DataFrame functions. The fingerprints come from whole arrays that
are combined with shifted copies of themselves, a few steps per word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm.common import ascii_lower, let, read_table, row_key, stored
from oncosieve.session import sized_broadcast

WINDOW = 10
BLOCK_ANCHORS = 500_000

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), _BREAKS), "")


def _with_next(values: Column, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the one ``step`` places on, or with null at the end."""
    return let(values, lambda v: F.zip_with(
        v, F.slice(v, step + 1, F.size(v)), lambda a, b: combine(a, b)))


def fingerprints(words: Column) -> Column:
    """The smallest 4-gram hash of each window of ten words, each once.

    Incomplete grams at the end add fingerprints but never hide a window's own.
    """
    grams = _with_next(_with_next(words, 1, F.xxhash64), 2, F.xxhash64)
    return F.array_distinct(reduce(lambda low, step: _with_next(low, step, F.least), (1, 2, 3), grams))


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, by their place; empty for shorter arrays."""
    return F.when(F.size(words) >= length, let(words, lambda v: F.transform(
        F.sequence(F.lit(1), F.size(v) - length + 1), lambda i: F.xxhash64(F.slice(v, i, length)))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct (item_id, length, window, anchor): a window's hash and, for full windows, its fingerprint."""
    words = benchmark.select("item_id", F.explode(F.array(_words(F.col("text")))).alias("words"))
    cut = F.explode(let(F.col("words"), lambda v: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v) - WINDOW + 1, F.lit(1))), lambda i: F.slice(v, i, WINDOW))))
    windows = words.where(F.size("words") > 0).select("item_id", cut.alias("words"))
    return windows.select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("window"),
                          F.when(F.size("words") == WINDOW, F.get(fingerprints(F.col("words")), 0)).alias("anchor")
                          ).distinct()


def candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Key columns of the documents that share a fingerprint with a full window.

    The benchmark's fingerprints are sent to every task in blocks of bounded
    size, so those of the documents are never shuffled; another block costs
    another pass over the documents.
    """
    anchors = windows.where("anchor IS NOT NULL").select("anchor").distinct()
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    own = docs.where("text IS NOT NULL").select(
        *row_key(docs), F.explode(fingerprints(_words(F.col("text")))).alias("anchor"))
    return reduce(DataFrame.union, [
        own.join(F.broadcast(anchors.where(F.pmod("anchor", F.lit(blocks)) == block)), "anchor", "left_semi")
        for block in range(blocks)]).select("key_id", "key_hash").distinct()


def shared_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where documents hold a window: key columns, start (word), length, window; each once.

    Windows of short items have no fingerprint; each of their lengths is looked
    for in all documents.
    """
    texts = docs.where("text IS NOT NULL").select(*row_key(docs), "text")
    found = []
    for length in sorted(r[0] for r in windows.select("length").distinct().collect()):
        some = texts
        if length == WINDOW:
            some = texts.join(sized_broadcast(stored(candidates(docs, windows), "candidates")),
                              ["key_id", "key_hash"], "left_semi")
        own = windows.where(F.col("length") == length).select("length", "window").distinct()
        found.append(some.select("key_id", "key_hash", F.posexplode(_runs(_words(F.col("text")), length))
                                 .alias("start", "window")).join(sized_broadcast(own), "window"))
    if not found:
        found = [texts.select("key_id", "key_hash", F.lit(0).alias("start"), F.lit(0).cast("long").alias("window"),
                              F.lit(0).alias("length")).where("false")]
    return reduce(DataFrame.unionByName, found).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document: key columns, n_hit (words inside shared windows) and items (sorted ids as text).

    Missing or empty texts and items share nothing.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    found = stored(shared_windows(docs, windows), "shared-windows")
    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def reach(span: Column) -> Column:
        return span["start"] + span["length"]

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "length"))), begin,
        lambda acc, x: F.struct(F.greatest(acc["end"], reach(x)).cast("long").alias("end"),
                                (acc["n"] + F.greatest(reach(x) - F.greatest(acc["end"], x["start"]), F.lit(0)))
                                .cast("long").alias("n")), lambda acc: acc["n"])
    words = found.groupBy("key_id", "key_hash").agg(covered.alias("n_hit"))
    items = (found.select("key_id", "key_hash", "window").distinct()
             .join(windows.select("window", "item_id").distinct(), "window")
             .groupBy("key_id", "key_hash")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return words.join(items, ["key_id", "key_hash"])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, unchanged."""
    found = contamination(docs, benchmark).select("key_id", "key_hash")
    kept = docs.select(F.struct("*").alias("row"), *row_key(docs))
    return kept.join(found, ["key_id", "key_hash"], "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark text, and of which items."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination(docs, benchmark)
    sizes = docs.select("doc_id", *row_key(docs),
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(found, ["key_id", "key_hash"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
