"""Tumor/normal pairing files and copy-number fit reports (purity)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import num
from oncosieve.settings import DEFAULTS, Thresholds

PLACEHOLDER = "na"


def clean_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (batch, N, T) pairs, without placeholder lines ('na')."""
    return (pairs.where((F.col("N") != PLACEHOLDER) & (F.col("T") != PLACEHOLDER))
            .select("batch_id", "N", "T").distinct())


def purity_by_pair(reports: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Purity of each fitted pair from its first report file, and the
    clonal-fraction cut ``purity_factor * purity`` (``no_purity_cut`` when unknown).

    The first report is the smallest path among the pair's runs; within it the
    first line mentioning 'Purity' is read: spaces removed, a leading
    '#Purity=' stripped, the rest read as a number.
    """
    folder = F.element_at(F.split(F.col("source_file"), "/"), -3)
    lines = reports.withColumns({
        "T": F.substring_index(folder, "__", 1),
        "N": F.regexp_extract(folder, "__(.*)$", 1),
    })
    first_file = lines.groupBy("batch_id", "T", "N").agg(F.min("source_file").alias("source_file"))
    purity_line = (lines.where(F.col("line").contains("Purity"))
                   .join(first_file, ["batch_id", "T", "N", "source_file"], "left_semi")
                   .groupBy("batch_id", "T", "N")
                   .agg(F.min_by("line", "line_no").alias("line")))
    text = F.regexp_replace(F.regexp_replace(F.col("line"), " ", ""), "^#Purity=", "")
    out = first_file.join(purity_line, ["batch_id", "T", "N"], "left").withColumn("purity", num(text))
    return out.select("batch_id", "T", "N", "purity", cf_cut(F.col("purity"), t).alias("CFcut"))


def cf_cut(purity, t: Thresholds = DEFAULTS):
    """``purity_factor * purity``; ``no_purity_cut`` (disables the test) when purity is NULL."""
    return F.coalesce(purity * F.lit(t.purity_factor), F.lit(t.no_purity_cut))


def fitted_cuts(pairs: DataFrame, reports: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Clonal-fraction cut of each (batch, tumor) that has a listed pair with a
    fit report: the cut of its pair with the smallest normal. One row per tumor."""
    return (clean_pairs(pairs)
            .join(purity_by_pair(reports, t), ["batch_id", "T", "N"])
            .groupBy("batch_id", "T")
            .agg(F.min_by("CFcut", "N").alias("CFcut"))
            .withColumnRenamed("T", "Tumor_Sample_Barcode"))


def purity_cut_by_tumor(tumors: DataFrame, pairs: DataFrame, reports: DataFrame,
                        t: Thresholds = DEFAULTS) -> DataFrame:
    """Clonal-fraction cut for each (batch, tumor) of ``tumors``.

    The pair used is the tumor's pair with the smallest normal among pairs
    that have a report; tumors without one get ``no_purity_cut``.
    """
    out = tumors.select("batch_id", "Tumor_Sample_Barcode").distinct().join(
        fitted_cuts(pairs, reports, t), ["batch_id", "Tumor_Sample_Barcode"], "left")
    return out.withColumn("CFcut", F.coalesce(F.col("CFcut"), F.lit(t.no_purity_cut)))
