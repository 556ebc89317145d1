"""Language of every document from one table of language bitmasks.

For each language, a Bloom filter holds its most frequent 4-byte n-grams. All
filters share their hash functions and lie side by side, bit-sliced: slot ``i``
holds one integer whose bit ``l`` is bit ``i`` of language ``l``'s filter. So
two lookups and an AND name every language that has an n-gram; each further 64
languages have integers, and lookups, of their own. A text's hits
are counted per language, false positives are taken off, and the language whose
filter covers the text best, measured against what it covers of its own
training text, is the answer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncosieve.llm.common import read_table, row_key, stored
from oncosieve.llm.hashing import lower, slices, text_bytes
from oncosieve.session import sized_broadcast

MEASURED_DOCS = 30  # labelled documents that a bound on a language's scores needs, at least
FILTER_GRAMS = 20_000
HELD_GRAMS = 1_000_000  # counted n-grams that a task gathers before it adds up those that are equal
SLOT_BITS = 20
KEY_BROADCAST_ROWS = 500_000
UNDETERMINED = "und"


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # bit l of [w, i]: bit i of the filter of language 64 * w + l
    false_rate: np.ndarray  # chance that an n-gram outside a language passes its filter
    cover: np.ndarray  # share of a language's own n-grams that its filter holds


def _grams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-byte n-grams from every position, and each row's range of them; line breaks count as spaces."""
    data = lower(np.where(data == 10, 32, data))
    grams = np.zeros(len(data), np.uint32)
    for i in range(4):
        grams[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    return grams, rows[:-1], np.maximum(rows[1:] - 3, rows[:-1])


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    down = np.uint32(32 - SLOT_BITS)
    return (grams * np.uint32(0x9E3779B1)) >> down, ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> down


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where((F.col("lang") != UNDETERMINED) & F.col("text").isNotNull())


def _gram_counts(docs: DataFrame, part: Column) -> DataFrame:
    """How often each n-gram occurs in all labelled texts of a language: lang, part, gram, n.

    ``part`` is a boolean that splits the documents; each part is counted on its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = {}

        def add_up() -> int:
            for key, found in held.items():
                grams, n = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(grams)
                grams = grams[order]
                first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
                held[key] = [(grams[first], np.add.reduceat(n[order], first))]
            return sum(len(found[0][0]) for found in held.values())

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, part), [(grams, n)] in held.items():
                yield pa.record_batch({"lang": pa.repeat(lang, len(n)), "part": pa.repeat(part, len(n)),
                                       "gram": grams.astype(np.int64), "n": n})
            held.clear()

        size = 0
        for batch in batches:
            for some in slices(batch):
                keys = list(zip(some.column("lang").to_pylist(), some.column("part").to_pylist()))
                grams, start, end = _grams(*text_bytes(some.column("text")))
                own: dict[tuple[str, bool], list[np.ndarray]] = {}
                for key, a, b in zip(keys, start.tolist(), end.tolist()):
                    own.setdefault(key, []).append(grams[a:b])
                for key, texts in own.items():
                    found, n = np.unique(np.concatenate(texts), return_counts=True)
                    if len(found):
                        held.setdefault(key, []).append((found, n))
                        size += len(found)
                if size > HELD_GRAMS:
                    size = add_up()
                    if size > HELD_GRAMS // 2:
                        yield from rows()
                        size = 0
        add_up()
        yield from rows()

    return stored(_labelled(docs).select("text", "lang", part.alias("part")).mapInArrow(
        count, "lang string, part boolean, gram long, n long").groupBy("lang", "part", "gram").agg(
        F.sum("n").alias("n")), "language-grams")


def fit(docs: DataFrame) -> LanguageFilters:
    """Filters for all languages of ``docs(text, lang)``, from all of its texts.

    Rows without text or language, or labelled ``und``, are not used.
    """
    return _filters(_gram_counts(docs, F.lit(False)))


def _most_frequent(counts: DataFrame, *by: str | Column) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FILTER_GRAMS)


def _filters(counts: DataFrame) -> LanguageFilters:
    """Filters from the n-grams of each language, each listed once."""
    # Many tasks rank shares of a language's n-grams first, so that the last ranking is a bounded one.
    kept = _most_frequent(_most_frequent(counts, "lang", F.col("gram") % 61), "lang").toArrow().to_pandas()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    number = {lang: i for i, lang in enumerate(languages)}
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint8 if len(languages) <= 8 else np.uint64)
    cover, filled = np.ones(len(languages)), np.zeros(len(languages))
    for lang, own in kept.groupby("lang"):
        i = number[lang]
        part, bit = masks[i // 64], masks.dtype.type(1 << i % 64)
        for slots in _slots(own["gram"].to_numpy().astype(np.uint32)):
            part[slots] |= bit
        cover[i] = own["n"].sum() / totals[lang]
        filled[i] = np.count_nonzero(part & bit) / len(part)
    return LanguageFilters(languages, masks, filled ** 2, cover)


def _has_letter(data: np.ndarray, rows: np.ndarray, texts: pa.Array) -> np.ndarray:
    small = lower(data)
    total = np.concatenate(([0], np.cumsum((small >= 97) & (small <= 122))))
    found = total[rows[1:]] > total[rows[:-1]]
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return found


def identify(docs: DataFrame, filters: LanguageFilters, *keep: str | Column) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score``, from the whole of ``text``.

    ``score`` is the share of the text's n-grams that the language's filter
    holds, 0 to 1. A missing text, or one without a letter, is ``und`` with
    score 0. Without any filter hit the first language is named, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        found = [_best(some.column("text"), known) for some in slices(pa.record_batch({"text": texts}))]
        best, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Only texts go to Python; the other columns wait in the JVM.
    language = F.arrow_udf(predict, "lang_pred string, score double")
    return docs.select(*keep, language("text").alias("__language")).select("*", "__language.*").drop("__language")


def _best(texts: pa.Array, known: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Number of the language that covers each text best, and its share; one past the last without a letter."""
    one = known.masks.dtype.type(1)
    data, rows = text_bytes(texts)
    grams, start, end = _grams(data, rows)
    first, second = _slots(grams)
    n = np.maximum(end - start, 1)
    shares = np.zeros((len(texts), len(known.languages)))
    for i in range(len(known.languages)):
        if i % 64 == 0:
            masks = known.masks[i // 64][first] & known.masks[i // 64][second]
        total = np.concatenate(([0], np.cumsum((masks >> masks.dtype.type(i % 64)) & one, dtype=np.int64)))
        rate = known.false_rate[i]
        shares[:, i] = np.clip(((total[end] - total[start]) / n - rate) / (1 - rate), 0, 1)
    if not known.languages:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    letters = _has_letter(data, rows, texts)
    best = np.argmax(shares / np.maximum(known.cover, 1e-9), axis=1)
    return np.where(letters, best, len(known.languages)), shares[np.arange(len(texts)), best] * letters


def held_out(folds: int, fold: int = 1) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _reach(size: Column) -> Column:
    """The score with what chance may have taken from it, which is more the fewer bytes the text has."""
    return F.col("score") + 2 / F.sqrt(F.greatest(size, F.lit(1)))


def in_learned_languages(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text has letters and is in a language that the labels teach.

    What a language's texts reach is measured on all labelled documents of one
    fold, by filters fitted on all the others. A text goes when it reaches less
    than half of what all but a hundredth of them do. Languages with fewer than
    ``MEASURED_DOCS`` such documents set no bound, and without any labels
    every text with a letter stays.
    """
    counts = _gram_counts(docs, held_out(3))
    filters = _filters(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    size = F.octet_length("text").alias("size")
    trial = identify(_labelled(docs.where(held_out(3))), _filters(counts.where("NOT part")), "lang", size)
    usual = trial.where("lang = lang_pred").groupBy("lang_pred").agg(
        F.count("*").alias("n"), F.percentile_approx(_reach(F.col("size")), 0.01).alias("usual"))
    usual = {r["lang_pred"]: r["usual"] for r in usual.where(F.col("n") >= MEASURED_DOCS).collect()}
    # Only the keys of texts that go are kept from the search; whole documents are read again, and never pass through it.
    found = identify(docs, filters, *row_key(docs), size)
    bounds = F.from_json(F.lit(json.dumps(usual)), "map<string, double>")
    lowest = F.coalesce(F.try_element_at(bounds, found["lang_pred"]) / 2, F.lit(0.0))
    gone = found.where((found["lang_pred"] == UNDETERMINED) | (_reach(found["size"]) < lowest))
    gone = sized_broadcast(stored(gone.select("key_id", "key_hash").distinct(), "other-languages"), KEY_BROADCAST_ROWS)
    # In a column of their own, the documents' columns may have any names.
    return docs.select(F.struct("*").alias("document"), *row_key(docs)).join(
        gone, ["key_id", "key_hash"], "left_anti").select("document.*")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    filters = fit(docs.where(~held_out(3)))
    return identify(docs, filters, "doc_id", held_out(3).alias("held_out"))
