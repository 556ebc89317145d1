"""Caller records: caller and sample from the file name, parsed fields,
position subsets, second-caller rescue sites and call-to-record matching.

All position matching is an equi-join on typed (batch, sample, chrom, pos)
columns. The one-base deletion shift is applied to the call side, so the
record scan keeps ``POS`` bare and filters on it can be pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import format_map, info_map, record_caller, record_sample

RECORD_COLUMNS = ("CHROM", "POS", "REF", "ALT", "FILTER", "INFO", "FORMAT", "SAMPLE")


def caller_records(vcf: DataFrame) -> DataFrame:
    """Add ``sample_id`` and ``caller`` ('first' / 'second') from each record's file name.

    The sample is kept as ``sample_id`` while the record is processed, since
    column names resolve case-insensitively and records carry a ``SAMPLE``
    column; outputs rename it to ``sample``.
    """
    return vcf.withColumns({
        "sample_id": record_sample(F.col("source_file")),
        "caller": record_caller(F.col("source_file")),
    })


def first_caller(vcf: DataFrame) -> DataFrame:
    return caller_records(vcf).where(F.col("caller") == "first")


def second_caller(vcf: DataFrame) -> DataFrame:
    return caller_records(vcf).where(F.col("caller") == "second")


def vcf_format_map(vcf: DataFrame) -> DataFrame:
    """One row per record with its FORMAT keys mapped to SAMPLE values.

    The map is built before the file's sample is named ``sample``: names
    resolve case-insensitively, so the record's ``SAMPLE`` field and the new
    name must not meet in one projection.
    """
    return (caller_records(vcf)
            .withColumn("_fmt", format_map(F.col("FORMAT"), F.col("SAMPLE")))
            .select("source_file", "line_no", F.col("sample_id").alias("sample"), "caller", "CHROM", "POS",
                    F.col("_fmt").alias("fmt")))


def vcf_info_map(vcf: DataFrame) -> DataFrame:
    """One row per record with INFO parsed to a key/value map (flags map to NULL)."""
    return (caller_records(vcf)
            .withColumn("_info", info_map(F.col("INFO")))
            .select("source_file", "line_no", F.col("sample_id").alias("sample"), "caller",
                    F.col("_info").alias("info")))


def _call_sites(current: DataFrame, where=None, shift: int = 0) -> DataFrame:
    calls = current if where is None else current.where(where)
    return calls.select(
        "batch_id",
        F.col("Tumor_Sample_Barcode").alias("sample_id"),
        F.col("Chromosome").alias("CHROM"),
        (F.col("Start_Position") + F.lit(shift)).alias("POS"),
    )


def record_subsets(current: DataFrame, vcf: DataFrame, sample_as: str = "sample", rescue: bool = False) -> DataFrame:
    """Caller records at the tumor's own call positions, labelled by kind.

    * ``site``: first-caller records at a call's (sample, chrom, start);
    * ``deletion``: first-caller records at the anchor base (start - 1) of a
      deletion call, reported at start (POS + 1);
    * ``second``: second-caller records at an SNP call's position;
    * ``rescue``, if asked for: second-caller records at any call's position,
      which is what the rescue of calls goes by.

    Semi-joins: a record appears once per kind however many calls match.
    """
    keys = ["batch_id", "sample_id", "CHROM", "POS"]
    records = caller_records(vcf)
    first = records.where(F.col("caller") == "first")
    second = records.where(F.col("caller") == "second")
    site = first.join(_call_sites(current), keys, "left_semi").withColumn("kind", F.lit("site"))
    deletion = (first.join(_call_sites(current, F.col("Variant_Type") == "DEL", -1), keys, "left_semi")
                .withColumns({"kind": F.lit("deletion"), "POS": F.col("POS") + 1}))
    snv = (second.join(_call_sites(current, F.col("Variant_Type") == "SNP"), keys, "left_semi")
           .withColumn("kind", F.lit("second")))
    cols = ["batch_id", "sample_id", "kind", "source_file", "line_no", "CHROM", "POS",
            "REF", "ALT", "FILTER", "INFO", "FORMAT", "SAMPLE"]
    stacked = site.select(cols).unionByName(deletion.select(cols)).unionByName(snv.select(cols))
    if rescue:
        stacked = stacked.unionByName(
            second.join(_call_sites(current), keys, "left_semi").withColumn("kind", F.lit("rescue")).select(cols))
    return stacked.select("batch_id", F.col("sample_id").alias(sample_as), *cols[2:])


def records_of_subsets(subsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``record_subsets`` with ``rescue`` holds for the verdicts: the records that
    may rescue a call, and the first caller's in the shape of ``records_by_site``."""
    kind = F.col("kind")
    records = subsets.select("batch_id", "source_file", "line_no", *RECORD_COLUMNS, "kind")
    sited = (first_caller(records).where(kind.isin("site", "deletion")).withColumn("site_pos", F.col("POS"))
             .withColumn("POS", F.col("POS") - F.when(kind == "deletion", 1).otherwise(0)))
    return records.where(kind == "rescue").drop("kind"), sited


def rescue_sites(vcf: DataFrame) -> DataFrame:
    """Sites where the second caller passed a record, with the record count."""
    return (second_caller(vcf).where(F.col("FILTER") == "PASS")
            .groupBy("batch_id", F.col("sample_id").alias("sample"), "CHROM", "POS")
            .agg(F.count(F.lit(1)).alias("records")))


def with_rescue_flag(current: DataFrame, vcf: DataFrame) -> DataFrame:
    """Add ``mutres``: 'rescue' when the call's site is a second-caller PASS site, else 'not'."""
    sites = rescue_sites(vcf).select(
        "batch_id",
        F.col("sample").alias("Tumor_Sample_Barcode"),
        F.col("CHROM").alias("Chromosome"),
        F.col("POS").alias("Start_Position"),
        F.lit(True).alias("_rescued"),
    )
    return (current.join(sites, ["batch_id", "Tumor_Sample_Barcode", "Chromosome", "Start_Position"], "left")
            .withColumn("mutres", F.when(F.col("_rescued"), "rescue").otherwise("not"))
            .drop("_rescued"))


CALL_SITE = ("batch_id", "Tumor_Sample_Barcode", "Chromosome", "Start_Position")


def match_calls_to_records(calls: DataFrame, first_records: DataFrame) -> DataFrame:
    """Pairs of calls and the first-caller records that support them.

    * kind 'site': the record lies at the call's start;
    * kind 'deletion': the record lies one base before the call's start and
      a deletion call of the same sample starts there (deletions are
      reported at their anchor base), whatever the record's own type and
      for every call at that start.

    Alleles are ignored, so calls fan out over several records and records
    over repeated calls. ``calls`` needs ``Variant_Type``; record columns
    other than the site keys are returned prefixed ``rec_`` (``rec_kind``
    added). Both joins key the records by their own (batch, sample, chrom,
    pos) with any shift applied to the call side, so the records are
    shuffled once and both joins read that shuffle.
    """
    rec = first_records.select(
        F.col("batch_id").alias("_rec_batch"), F.col("sample_id").alias("_rec_sample"),
        F.col("CHROM").alias("_rec_chrom"), F.col("POS").alias("_rec_pos"),
        *[F.col(c).alias(f"rec_{c}") for c in first_records.columns
          if c not in ("batch_id", "sample_id", "CHROM")])

    def joined(side: DataFrame, shift: int, kind: str) -> DataFrame:
        on = ((F.col("batch_id") == F.col("_rec_batch")) & (F.col("Tumor_Sample_Barcode") == F.col("_rec_sample"))
              & (F.col("Chromosome") == F.col("_rec_chrom"))
              & ((F.col("Start_Position") + F.lit(shift)) == F.col("_rec_pos")))
        return (side.join(rec, on).drop("_rec_batch", "_rec_sample", "_rec_chrom", "_rec_pos")
                .withColumn("rec_kind", F.lit(kind)))

    deletion_sites = calls.where(F.col("Variant_Type") == "DEL").select(*CALL_SITE).distinct()
    at_deletions = calls.join(deletion_sites, list(CALL_SITE), "left_semi")
    return joined(calls, 0, "site").unionByName(joined(at_deletions, -1, "deletion"))


def records_by_site(first_records: DataFrame, current: DataFrame) -> DataFrame:
    """First-caller records by the start (``site_pos``) of the calls that they support, with the match's ``kind``.

    The pairs are those of ``match_calls_to_records``. Here the records take the
    shift, so calls with many columns are joined, and shuffled, only once.
    """
    deletions = current.where(F.col("Variant_Type") == "DEL").select(
        "batch_id", F.col("Tumor_Sample_Barcode").alias("sample_id"), F.col("Chromosome").alias("CHROM"),
        F.col("Start_Position").alias("site_pos")).distinct().withColumn("_deletion", F.lit(True))
    shifts = F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")
    return (first_records.select("*", shifts).withColumn("site_pos", F.col("POS") + F.col("_shift"))
            .join(deletions, ["batch_id", "sample_id", "CHROM", "site_pos"], "left")
            .where((F.col("_shift") == 0) | F.col("_deletion"))
            .withColumn("kind", F.when(F.col("_shift") == 0, "site").otherwise("deletion")).drop("_shift", "_deletion"))


def calls_with_caller_records(current: DataFrame, vcf: DataFrame) -> DataFrame:
    """(call, first-caller record, kind) pairs at the call's site or deletion anchor."""
    first = first_caller(vcf).select("batch_id", "sample_id", "CHROM", "POS", "source_file", "line_no")
    pairs = match_calls_to_records(current.select(*CALL_SITE, "Variant_Type", "source_file", "line_no"), first)
    return pairs.select(
        F.col("source_file").alias("call_file"),
        F.col("line_no").alias("call_line"),
        F.col("rec_source_file").alias("record_file"),
        F.col("rec_line_no").alias("record_line"),
        F.col("rec_kind").alias("kind"),
    )
