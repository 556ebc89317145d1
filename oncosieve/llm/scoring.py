"""Score every document with a word model learned from the training part of the corpus.

Words are counted over all training documents. The counts of the most frequent
ones, a bounded number, go to every task; the few other words of a document meet
their counts in a join. The bit statistics of the mixing model (``bit_model``)
have a fixed size; each task gathers its own, and Spark adds them up in blocks.
Every training document is counted, and every one also helps to fit the weights
that the contexts are mixed with: each half is predicted from the other half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.llm import bit_model
from oncosieve.llm.common import read_table, stored
from oncosieve.llm.hashing import slices, word_hashes
from oncosieve.llm.language import held_out

HEAD_WORDS = 1 << 20
CODED_WORDS = 1 << 14
BLOCKS = 256


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, each followed by the end, and where each row starts."""
    hashes, first = word_hashes(column)
    return np.insert(hashes, first[1:], bit_model.END), (first + np.arange(len(first)))[:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends of documents included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            words, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(words)
            words, counts = words[order], counts[order]
            first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            return pa.record_batch([pa.array(words[first].view(np.int64)), pa.array(np.add.reduceat(counts, first))],
                                   names=["word", "n"])

        for batch in batches:
            for some in slices(batch):
                held.append(np.unique(_words(some.column("text"))[0], return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = HEAD_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most ``most`` words, the most frequent first, down to a level of counts that all fit."""
    level = F.floor(F.log2("n") * 8).cast("int")
    lowest, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    top = counts.where(level >= lowest if lowest is not None else F.lit(False)).select("word", "n").toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((words, -n))
    return words[order], n[order]


def _halves() -> Column:
    """0 or 1, the same for equal texts: a copy must not be predicted from its copies."""
    return F.pmod(F.xxhash64("text"), F.lit(2)).cast("byte").alias("half")


def _coded(some: pa.RecordBatch, book: bit_model.CodeBook) -> tuple[bit_model.Bits, np.ndarray]:
    """Bits of the texts, and the half that each bit's document is in."""
    words, starts = _words(some.column("text"))
    found = bit_model.bits(book, words, starts)
    return found, np.repeat(some.column("half").to_numpy(), np.diff(np.append(starts, len(words))))[found.word]


def bit_counts(docs: DataFrame, book: bit_model.CodeBook) -> np.ndarray:
    """Zeros and ones in every context slot over all texts, for each half of them."""
    shared = docs.sparkSession.sparkContext.broadcast(book)
    shape = (2, bit_model.CONTEXTS, 2 << bit_model.SLOT_BITS)

    def blocks(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, counts in held.items():
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([counts.tobytes()])],
                                  names=["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.uint32)
        for batch in batches:
            for some in slices(batch, most=1 << 19):
                bit_model.count_bits(*_coded(some, shared.value), total)
        yield from blocks(dict(enumerate(total.reshape(BLOCKS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.uint32)
                held[block] = held[block] + counts if block in held else counts
        yield from blocks(held)

    parts = docs.select("text", _halves()).mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(
        add, "block int, counts binary")
    total = np.zeros(shape, np.uint32)
    for row in parts.toLocalIterator():
        total.reshape(BLOCKS, -1)[row["block"]] = np.frombuffer(bytes(row["counts"]), np.uint32)
    return total


def fit_weights(docs: DataFrame, book: bit_model.CodeBook, counts: np.ndarray) -> np.ndarray:
    """Weights that suit all texts, each predicted from the counts of the half that it is not in."""
    odds = np.stack([bit_model.log_odds(half).astype(np.float16) for half in counts])
    shared = docs.sparkSession.sparkContext.broadcast((book, odds))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((bit_model.GATES, bit_model.CONTEXTS + 1, bit_model.CONTEXTS + 2))
        for batch in batches:
            for some in slices(batch, most=1 << 19):
                found, half = _coded(some, shared.value[0])
                terms += bit_model.weight_terms(found, half, shared.value[1])
        yield pa.record_batch([pa.array(range(terms.size), pa.int32()), pa.array(terms.reshape(-1))], names=["place", "term"])

    terms = np.zeros((bit_model.GATES, bit_model.CONTEXTS + 1, bit_model.CONTEXTS + 2))
    for row in docs.select("text", _halves()).mapInArrow(add, "place int, term double").groupBy("place").agg(
            F.sum("term").alias("term")).collect():
        terms.reshape(-1)[row["place"]] = row["term"]
    shared.unpersist()
    return bit_model.fitted_weights(terms)


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of each row's text by a plain word count and by the mixing model.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score. A
    missing text counts as empty: its only token is the end. Words that
    training never saw share the probability of a word seen half a time.
    """
    counts = stored(word_counts(training), "word-counts")
    n_all, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    head, head_counts = frequent_words(counts)
    coded = min(CODED_WORDS, len(head))
    book = bit_model.CodeBook.of(head[:coded], head_counts[:coded], n_all - int(head_counts[:coded].sum()))
    seen = bit_counts(training, book)
    weights = fit_weights(training, book, seen)
    odds = bit_model.log_odds(seen.sum(0))

    order = np.argsort(head)
    # What the words without a code of their own sum up to, each with half a count more, and one unseen word.
    others = n_all - int(head_counts[:coded].sum()) + 0.5 * (n_words - coded + 1)
    shared = docs.sparkSession.sparkContext.broadcast(
        (book, odds.astype(np.float16), weights, head[order], head_counts[order]))
    every = n_all + 0.5 * (n_words + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, odds, weights, known, known_counts = shared.value
        for batch in batches:
            for some in slices(batch, most=1 << 19):
                words, starts = _words(some.column("text"))
                n = np.diff(np.append(starts, len(words)))
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                there = known[at] == words if len(known) else np.zeros(len(words), bool)
                logs = np.where(there, np.log10(known_counts[at] + 0.5) if len(known) else 0, 0)
                found = bit_model.bits(book, words, starts)
                total = bit_model.read(found, odds, weights, starts, len(words))[0] / np.log(10)
                plain = book.find(words) == len(book.hashes)
                total += np.add.reduceat(np.where(plain, logs - np.log10(others), 0), starts)
                base = np.add.reduceat(logs, starts) - n * np.log10(every)
                far = ~there
                rest = [w[f].view(np.int64) for w, f in zip(np.split(words, starts[1:]), np.split(far, starts[1:]))]
                yield pa.record_batch([some.column("row"), some.column("doc_id"), pa.array(n), pa.array(
                    np.add.reduceat(there.astype(np.int64), starts)), pa.array(base), pa.array(total),
                    pa.array(rest, pa.list_(pa.int64()))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
                  .mapInArrow(read, "row long, doc_id long, n_tokens long, n_known long, base_score double, "
                                    "score double, rest array<long>"), "scores")
    # Words beyond the head: their counts add the same to both scores.
    rest = rows.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    tail = counts if n_words > len(head) else counts.where("false")
    n = F.coalesce("n", F.lit(0))
    more = rest.join(tail, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(n + 0.5)).alias("more"), F.sum(F.when(n > 0, F.col("times")).otherwise(0))
        .alias("known"))
    added, known = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return rows.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(n_all).cast("long").alias(
            "train_tokens"), (F.col("base_score") + added).alias("base_score"), (F.col("score") + added).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    return score(docs, docs.where(~held_out(5))).withColumn("held_out", held_out(5)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
