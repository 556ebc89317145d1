"""Gene-level copy number from segments: first fit run and gene-to-segment overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncosieve.operators.purity import clean_pairs
from oncosieve.session import sized_broadcast

DEFAULT_BIN = 5_000_000
PAIR_ROWS_BOUND = 500_000
TARGET_BIN_ROWS_BOUND = 1_000_000


def first_fit_run(segments: DataFrame) -> DataFrame:
    """Per (batch, pair sample): the first run's file (smallest path), the number
    of runs and the number of segments in the chosen file."""
    per_file = segments.groupBy("batch_id", "sample", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("batch_id", "sample")
            .agg(F.min(F.struct("source_file", "n")).alias("_first"), F.count(F.lit(1)).alias("runs"))
            .select("batch_id", "sample", F.col("_first.source_file").alias("source_file"), "runs",
                    F.col("_first.n").alias("segments")))


def _bins(start, end, width: int):
    return F.explode(F.sequence(F.floor(start / width).cast("long"), F.floor(end / width).cast("long")))


def gene_level_calls(segments: DataFrame, targets: DataFrame, pairs: DataFrame,
                     bin_width: int = DEFAULT_BIN) -> DataFrame:
    """For each listed tumor/normal pair and target gene, the overlapping segment of
    the pair's first fit run with the longest overlap (ties: smaller start).

    Range join as an equi-join on (chr, bin): both sides are exploded into
    fixed-width position bins and each (gene, segment) pair is kept only in
    the first bin the two share, so no pair is counted twice. The (chr, bin)
    key has few distinct values, so it must not be a shuffle key: the target
    genes (a reference table), the first-run file of each pair and the pair
    list are broadcast once bounded counts prove them small, and the
    segments are matched where they are read. A target list beyond the
    bound is joined by shuffle, with adaptive skew splitting.
    """
    listed = clean_pairs(pairs).withColumn("sample", F.concat(F.col("T"), F.lit("__"), F.col("N")))
    listed = sized_broadcast(listed.select("batch_id", "sample", "T", "N"), PAIR_ROWS_BOUND)
    first_files = sized_broadcast(
        segments.groupBy("batch_id", "sample").agg(F.min("source_file").alias("source_file")), PAIR_ROWS_BOUND)
    segs = (segments.join(first_files, ["batch_id", "sample", "source_file"], "left_semi")
            .join(listed, ["batch_id", "sample"]))
    seg_bins = segs.select("batch_id", "T", "N", "chr", "seg_start", "seg_end", "tcn_em", "lcn_em", "cf_em",
                           _bins(F.col("seg_start"), F.col("seg_end"), bin_width).alias("bin"))
    gene_bins = sized_broadcast(
        targets.select("Hugo_Symbol", "chr", "gene_start", "gene_end",
                       _bins(F.col("gene_start"), F.col("gene_end"), bin_width).alias("bin")),
        TARGET_BIN_ROWS_BOUND)
    first_shared = F.greatest(F.floor(F.col("seg_start") / bin_width), F.floor(F.col("gene_start") / bin_width))
    hits = (seg_bins.join(gene_bins, ["chr", "bin"])
            .where((F.col("gene_start") <= F.col("seg_end")) & (F.col("gene_end") >= F.col("seg_start"))
                   & (F.col("bin") == first_shared)))
    overlap = F.least("gene_end", "seg_end") - F.greatest("gene_start", "seg_start") + 1
    best = (hits.withColumn("_overlap", overlap)
            .groupBy("batch_id", "T", "N", "Hugo_Symbol")
            .agg(F.max(F.struct(F.col("_overlap"), (-F.col("seg_start")).alias("_neg_start"),
                                "chr", "seg_start", "seg_end", "tcn_em", "lcn_em", "cf_em")).alias("_b")))
    return best.select("batch_id", F.col("T").alias("Tumor_Sample_Barcode"), F.col("N").alias("normal"),
                       "Hugo_Symbol", "_b.chr", "_b.seg_start", "_b.seg_end", "_b.tcn_em", "_b.lcn_em",
                       "_b.cf_em")
