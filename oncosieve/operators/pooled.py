"""Batches of caller and fit files that lie in one folder for all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncosieve.operators.purity import clean_pairs
from oncosieve.session import sized_broadcast


def _files(table: DataFrame) -> DataFrame:
    return table.where("source_file IS NOT NULL").groupBy("source_file").agg(F.count("*").alias("lines"))


def caller_file_batches(current: DataFrame, records: DataFrame) -> DataFrame:
    """kind, source_file, batch_id and lines of each caller file, by the tumors that have calls.

    A file has a row for every batch with calls of its tumor; without one,
    ``batch_id`` is null.
    """
    name = F.substring_index("source_file", "/", -1)
    kind = F.when(name.endswith(".vardict.vcf"), "first").when(name.endswith(".mutect.vcf"), "second")
    files = _files(records).withColumns({"kind": kind, "sample": F.substring_index(name, ".", 1)}).where(
        "kind IS NOT NULL")
    claims = current.select("batch_id", F.col("Tumor_Sample_Barcode").alias("sample")).where(
        "batch_id IS NOT NULL").distinct()
    return files.join(claims, "sample", "left").select("kind", "source_file", "batch_id", "lines")


def fit_file_batches(pairs: DataFrame, table: DataFrame, kind: str) -> DataFrame:
    """The same for files of fit runs, by the tumor/normal pairs of each batch."""
    folder = F.element_at(F.split("source_file", "/"), -3)
    files = _files(table).withColumns({
        "kind": F.lit(kind), "T": F.substring_index(folder, "__", 1), "N": F.regexp_extract(folder, "__(.*)$", 1)})
    return files.join(clean_pairs(pairs).where("batch_id IS NOT NULL"), ["T", "N"], "left").select(
        "kind", "source_file", "batch_id", "lines")


def in_batches(table: DataFrame, file_batches: DataFrame) -> DataFrame:
    """``table`` with the batches of its files; rows of a file in several batches are in each of them."""
    owned = file_batches.where("batch_id IS NOT NULL").select("source_file", "batch_id")
    return table.drop("batch_id").join(sized_broadcast(owned), "source_file").select(*table.columns)
