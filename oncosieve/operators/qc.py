"""Run checks and cohort reports over calls, caller records and fillouts.

All are grouped aggregates (map-side partial aggregation first) or anti-
joins against small distinct key sets; none gathers one batch, file or
sample into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncosieve.functions import safe_ratio
from oncosieve.operators.calls import ALLELE, content_columns
from oncosieve.operators.purity import clean_pairs
from oncosieve.operators.records import caller_records
from oncosieve.session import sized_broadcast
from oncosieve.settings import DEFAULTS, Thresholds

DELIVERY_ROWS_BOUND = 500_000


def batch_qc_counts(current_raw: DataFrame, vcf: DataFrame, fillouts: DataFrame) -> DataFrame:
    """Per batch: call rows, distinct calls, tumors, normals, first/second-caller
    records and fillout rows. Each part is a per-batch aggregate; they are
    stacked and summed, so a batch missing from one table gets 0 there."""
    calls = current_raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("call_rows"),
        F.count_distinct("Tumor_Sample_Barcode").alias("tumors"),
        F.count_distinct("Matched_Norm_Sample_Barcode").alias("normals"))
    distinct_calls = (current_raw.select(content_columns(current_raw)).distinct()
                      .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_calls")))
    records = caller_records(vcf).groupBy("batch_id").agg(
        F.count_if(F.col("caller") == "first").alias("first_records"),
        F.count_if(F.col("caller") == "second").alias("second_records"))
    fills = fillouts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("fillout_rows"))
    stacked = (calls.unionByName(distinct_calls, allowMissingColumns=True)
               .unionByName(records, allowMissingColumns=True)
               .unionByName(fills, allowMissingColumns=True))
    names = ["call_rows", "distinct_calls", "tumors", "normals", "first_records", "second_records",
             "fillout_rows"]
    return stacked.groupBy("batch_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def variant_type_filter_counts(current: DataFrame) -> DataFrame:
    """Per batch: calls by variant type and whole FILTER text (NULLs left out)."""
    return (current.where(F.col("Variant_Type").isNotNull() & F.col("FILTER").isNotNull())
            .groupBy("batch_id", "Variant_Type", "FILTER").agg(F.count(F.lit(1)).alias("n")))


def caller_evidence_coverage(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per batch and variant type: calls, calls with a first-caller record, share."""
    matched = (pairs.select(F.col("call_file").alias("source_file"), F.col("call_line").alias("line_no"))
               .distinct().withColumn("_has", F.lit(True)))
    out = (current.join(matched, ["source_file", "line_no"], "left")
           .groupBy("batch_id", "Variant_Type")
           .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("_has")).alias("with_record")))
    return out.withColumn("share", safe_ratio(F.col("with_record"), F.col("calls")))


def gene_recurrence(current: DataFrame) -> DataFrame:
    """Per gene across the cohort: distinct tumors, batches and call rows."""
    return current.groupBy("Hugo_Symbol").agg(
        F.count_distinct("Tumor_Sample_Barcode").alias("tumors"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("calls"))


def tumor_mutation_burden(current: DataFrame) -> DataFrame:
    """Per batch, tumor and variant type: distinct called alleles."""
    return (current.groupBy("batch_id", "Tumor_Sample_Barcode", "Variant_Type")
            .agg(F.count_distinct(*ALLELE).alias("alleles")))


def recurrent_sites(current: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Alleles called in at least two patients, with the hotspot-listed row count."""
    patient = t.patient(F.col("batch_id"), F.col("Tumor_Sample_Barcode"))
    return (current.groupBy(*ALLELE)
            .agg(F.count_distinct(patient).alias("patients"),
                 F.count_if(F.col("hotspot_whitelist")).alias("hotspot_rows"))
            .where(F.col("patients") >= 2))


def normal_contamination(first_fillouts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per normal sample: fillout sites, sites with more than ``normal_alt_reads`` alt reads, share."""
    out = (first_fillouts.where(F.col("sample_role") == "normal")
           .groupBy("batch_id", "barcode")
           .agg(F.count(F.lit(1)).alias("sites"),
                F.count_if(F.col("altcount") > t.normal_alt_reads).alias("over3")))
    return out.withColumn("share", safe_ratio(F.col("over3"), F.col("sites")))


def strand_bias_rates(flagged_first: DataFrame) -> DataFrame:
    """Per batch: first-caller records by strand flag and mapping-quality flag (NULL is a group)."""
    return flagged_first.groupBy("batch_id", "strandfilt2", "LMQ").agg(F.count(F.lit(1)).alias("n"))


def repeated_call_report(current_raw: DataFrame) -> DataFrame:
    """Calls repeated within the current delivery of a file: rows equal in every
    column except ``line_no``; group size and first line."""
    group = [c for c in current_raw.columns if c != "line_no"]
    return (current_raw.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
            .where(F.col("copies") >= 2)
            .select("batch_id", "Tumor_Sample_Barcode", *ALLELE, "copies", "first_line"))


def cross_batch_tumors(current: DataFrame) -> DataFrame:
    """Tumors with calls in more than one batch, with their calls per batch."""
    per_batch = current.groupBy("Tumor_Sample_Barcode", "batch_id").agg(F.count(F.lit(1)).alias("calls"))
    out = per_batch.withColumn("batches", F.count(F.lit(1)).over(Window.partitionBy("Tumor_Sample_Barcode")))
    return out.where(F.col("batches") >= 2)


def late_deliveries(calls: DataFrame) -> DataFrame:
    """Files delivered more than once: delivery count, first and last time, and the
    number of lines that changed between the two newest deliveries.

    Lines are compared by grouping the two deliveries' rows on every column
    but ``file_time`` (NULLs equal): an unchanged line forms one group holding
    both deliveries.
    """
    deliveries = calls.select("source_file", "file_time").distinct()
    summary = (deliveries.groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("deliveries"), F.min("file_time").alias("first"),
                    F.max("file_time").alias("last"))
               .where(F.col("deliveries") >= 2))
    ranked = (deliveries.join(summary.select("source_file"), ["source_file"], "left_semi")
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("source_file").orderBy(F.col("file_time").desc())))
              .where(F.col("_rank") <= 2))
    # At most two rows per redelivered file: broadcast once a bounded count
    # proves it small, so a file holding many rows is not gathered in one task.
    rows = calls.join(sized_broadcast(ranked, DELIVERY_ROWS_BOUND), ["source_file", "file_time"])
    group = [c for c in calls.columns if c != "file_time"]
    lines = (rows.groupBy(*group).agg(F.count_distinct("_rank").alias("_k"))
             .groupBy("source_file")
             .agg(F.count_distinct("line_no").alias("_lines"), F.count_if(F.col("_k") == 2).alias("_same")))
    return (summary.join(lines, ["source_file"], "left")
            .select("source_file", "deliveries", "first", "last",
                    (F.coalesce(F.col("_lines"), F.lit(0)) - F.coalesce(F.col("_same"), F.lit(0)))
                    .cast("bigint").alias("changed_lines")))


def approx_allele_fraction_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch and variant type: approximate quartiles and 90th percentile of alt/depth."""
    vaf = safe_ratio(F.col("t_alt_count"), F.col("t_depth"))
    out = (current.where(F.col("t_depth") > 0).withColumn("_vaf", vaf)
           .groupBy("batch_id", "Variant_Type")
           .agg(F.count("_vaf").alias("values"),
                F.percentile_approx("_vaf", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q")))
    return out.where(F.col("values") > 0).select(
        "batch_id", "Variant_Type", "values",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75", "q90"))])


def approx_distinct_sites(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (chrom, start) sites per batch and for the cohort
    (``batch_id`` NULL), with exact row counts; a HyperLogLog++ sketch per group."""
    site = F.concat_ws(":", F.col("Chromosome"), F.col("Start_Position").cast("string"))
    return (current.rollup("batch_id")
            .agg(F.approx_count_distinct(site, rsd).alias("sites"), F.count(F.lit(1)).alias("rows")))


def missing_caller_files(current: DataFrame, vcf: DataFrame) -> DataFrame:
    """(batch, tumor, caller) where a tumor with calls has no record of that caller."""
    expected = (current.select("batch_id", F.col("Tumor_Sample_Barcode").alias("tumor")).distinct()
                .withColumn("caller", F.explode(F.array(F.lit("first"), F.lit("second")))))
    present = (caller_records(vcf).where(F.col("caller").isNotNull())
               .select("batch_id", F.col("sample_id").alias("tumor"), "caller").distinct())
    return expected.join(present, ["batch_id", "tumor", "caller"], "left_anti")


def pairing_consistency(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Tumor/normal pairs present in only one of the calls and the pairing files."""
    keys = ["batch_id", "tumor", "normal"]
    in_calls = current.select("batch_id", F.col("Tumor_Sample_Barcode").alias("tumor"),
                              F.col("Matched_Norm_Sample_Barcode").alias("normal")).distinct()
    in_files = clean_pairs(pairs).select("batch_id", F.col("T").alias("tumor"), F.col("N").alias("normal"))
    return (in_calls.join(in_files, keys, "left_anti").withColumn("status", F.lit("calls_only"))
            .unionByName(in_files.join(in_calls, keys, "left_anti").withColumn("status", F.lit("pairing_only"))))

