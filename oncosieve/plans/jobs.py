"""Writing jobs: the mutation post-filter, its restartable form, the
copy-number filter and the per-batch intermediate tables.

Every job reads the input tables of ``folder`` and writes Parquet below
``out`` partitioned by batch. The mutation filter writes its verdict tables
first and tags the calls from the written verdicts, which also cuts the
lineage of the long join chain: a lost executor only recomputes work since
the last written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncosieve.operators import calls as calls_ops
from oncosieve.operators import copy_number as cn
from oncosieve.operators import fillouts as fill_ops
from oncosieve.operators import gene_level as gl
from oncosieve.operators import pooled
from oncosieve.operators import purity as pu
from oncosieve.operators import records as rec_ops
from oncosieve.operators import verdicts as verdict_ops
from oncosieve.operators.qc import missing_caller_files
from oncosieve.plans.copy_number import FILTERED_PAIRS_SQL
from oncosieve.plans.sql_parts import (
    COUNTED_FILLOUTS_CTE, CURRENT_CALLS_CTE, FIRST_VERDICT_CTE, FLAGS_CTE, SECOND_ONLY_CTE, TAGGED_CTE,
)
from oncosieve.session import scratch_path
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.sinks import (
    batch_ids, finished_batches, is_written, mark_finished, pending_only, read_partitioned, read_written,
    write_partitioned, write_tsv, written_values,
)
from oncosieve.sources.tables import TableSet

TAGGED = "tagged_calls"
FIRST_VERDICTS = "first_caller_verdicts"
SECOND_VERDICTS = "second_caller_only"
RUN_COUNTS = "run_counts"
COUNTED = ("calls", "removed", "removed_only_here", "passing")


def pooled_tables(spark: SparkSession, folder: str) -> TableSet:
    """The tables of ``folder`` where the caller and fit files of all batches lie together.

    What these files' rows say of their batch is ignored: a caller file belongs
    to the batches with calls of its tumor, a fit file to those that list its pair.
    """
    tables = TableSet(spark, folder)
    current = calls_ops.current_calls(tables.mutation_calls)
    tables.vcf_records = pooled.in_batches(tables.vcf_records, pooled.caller_file_batches(current, tables.vcf_records))
    for name, kind in (("purity_reports", "purity"), ("cn_segments", "segments")):
        table = getattr(tables, name)
        setattr(tables, name, pooled.in_batches(table, pooled.fit_file_batches(tables.sample_pairs, table, kind)))
    return tables


def written_verdicts(spark: SparkSession, current: DataFrame, vcf: DataFrame, fillouts: DataFrame, batches: list[str],
                     out: str, t: Thresholds = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Verdicts on first-caller matches and on second-caller-only calls of ``batches``, written below ``out`` and read back."""
    matched = verdict_ops.matched_evidence(current, vcf, fillouts, t)
    first = verdict_ops.with_first_verdict(matched, t)
    second = verdict_ops.second_caller_only_verdicts(current, fillouts, t)
    write_partitioned(matched, f"{out}/{FIRST_VERDICTS}", "batch_id",
                      finish=lambda rows: verdict_ops.with_first_verdict(rows, t))
    write_partitioned(second, f"{out}/{SECOND_VERDICTS}", "batch_id")
    return tuple(read_written(spark, f"{out}/{name}", like).where(F.col("batch_id").isin(batches))
                 for name, like in ((FIRST_VERDICTS, first), (SECOND_VERDICTS, second)))


def run_mutation_filter(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS,
                        calls: DataFrame | None = None, tables: TableSet | None = None) -> list[str]:
    """Tag the calls of every batch without finished output; return the batches processed.

    Finished batches (those recorded as such with the ``tagged_calls``) are
    left untouched, so a stopped run resumes where it stopped. ``calls``
    overrides the call table (used by the streaming job), ``tables`` all of
    them, as ``pooled_tables`` gives them. Each run adds a row to ``run_counts``:
    its batches, their calls, those removed, those removed by this filter only, and
    those that pass, all counted while the calls are written.
    """
    tables = tables or TableSet(spark, folder)
    finished = finished_batches(spark, f"{out}/{TAGGED}")
    raw = pending_only(tables.mutation_calls if calls is None else calls, finished)
    pending = batch_ids(raw)
    if not pending:
        return []
    current = calls_ops.current_calls(raw)
    vcf = tables.vcf_records.where(F.col("batch_id").isin(pending))
    fillouts = tables.allele_fillouts.where(F.col("batch_id").isin(pending))

    first, second = written_verdicts(spark, current, vcf, fillouts, pending, out, t)
    removed = F.col("removefinal") == "remove"
    counts = write_partitioned(
        verdict_ops.calls_with_removal(current, first, second), f"{out}/{TAGGED}", "batch_id",
        finish=lambda rows: verdict_ops.with_tags(rows, t), gathered=True, calls=F.count("*"), removed=F.count_if(removed),
        passing=F.count_if(F.col("FILTER") == "PASS"), removed_only_here=F.count_if(removed & (F.col("FILTER") == t.filter_tag)))
    mark_finished(spark, f"{out}/{TAGGED}", pending)
    spark.createDataFrame([(sorted(pending), *(counts[c] for c in COUNTED))], "batches array<string>, " + ", ".join(
        f"{c} long" for c in COUNTED)).write.mode("append").parquet(f"{out}/{RUN_COUNTS}")
    return sorted(pending)


def read_tagged(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The tagged calls written below ``out``; without any calls, an empty table with the same columns."""
    if is_written(spark, f"{out}/{TAGGED}") and written_values(spark, f"{out}/{TAGGED}"):
        return read_partitioned(spark, f"{out}/{TAGGED}")
    tables = TableSet(spark, folder)
    current = calls_ops.current_calls(tables.mutation_calls)
    like = verdict_ops.tag_calls(current, *[current.select("batch_id", verdict_ops.var_tag().alias("var_tag"), F.lit("ok")
                                                           .alias("removefinal"))] * 2)
    columns = [f for f in like.schema if f.name != "batch_id"]
    return spark.createDataFrame([], StructType([*columns, like.schema["batch_id"]]))


SITE_LISTS = "site_lists"
ALLELE_COUNTS = "allele_counts"
CALLER_RECORDS = "caller_records"


def run_filter_from_reads(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS) -> list[str]:
    """Tag calls with alleles counted from reads; return the batches that had no tagged calls yet.

    Six tables are written one after another, per batch: the sites to count at,
    the counts (also per sample), the caller records at calls, the verdicts of
    both callers' calls, and the tagged calls. Each table has its own record of
    finished batches, so a stopped run goes on with the first table that a batch
    lacks, and a half-written one is written again.
    """
    tables = TableSet(spark, folder)
    todo = batch_ids(pending_only(tables.mutation_calls, finished_batches(spark, f"{out}/{TAGGED}")))
    if not todo:
        return []
    every_call = calls_ops.current_calls(tables.mutation_calls)

    def written(name: str, build: Callable[[Callable[[DataFrame], DataFrame]], DataFrame], *keys: str) -> DataFrame:
        path = f"{out}/{name}"
        finished = set(finished_batches(spark, path))
        missing = [batch for batch in todo if batch not in finished]
        table = build(lambda df: df.where(F.col("batch_id").isin(missing or todo)))
        if missing:
            write_partitioned(table, path, "batch_id", *keys)
            mark_finished(spark, path, missing)
        return read_written(spark, path, table).where(F.col("batch_id").isin(todo))

    sites = written(SITE_LISTS, lambda of: fill_ops.patient_site_lists(of(every_call), t))
    counts = written(ALLELE_COUNTS, lambda of: fill_ops.allele_fillout_counts(of(sites), of(tables.read_observations)), "sample")
    subsets = written(CALLER_RECORDS, lambda of: rec_ops.record_subsets(
        of(every_call), of(tables.vcf_records), sample_as="tumor", rescue=True), "kind")
    fillouts, (rescuing, sited) = fill_ops.counts_as_fillouts(counts), rec_ops.records_of_subsets(subsets)
    first = written(FIRST_VERDICTS, lambda of: verdict_ops.first_caller_verdict(
        of(every_call), of(rescuing), of(fillouts), t, of(sited)))
    second = written(SECOND_VERDICTS, lambda of: verdict_ops.second_caller_only_verdicts(of(every_call), of(fillouts), t))
    written(TAGGED, lambda of: verdict_ops.tag_calls(
        of(every_call).withColumn("FILTER_in", F.col("FILTER")), of(first), of(second), t))
    return todo


def tag_calls_from_reads(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run the mutation filter from reads into a fresh shared folder; every call with its FILTER before and after."""
    out = scratch_path(spark, "filter-from-reads")
    run_filter_from_reads(spark, folder, out, t)
    tagged = read_tagged(spark, folder, out)
    if "FILTER_in" not in tagged.columns:
        tagged = tagged.withColumn("FILTER_in", F.col("FILTER"))
    return tagged.select("batch_id", "var_tag", "FILTER_in", "FILTER", "removefinal").distinct()


TAG_CALLS_FROM_READS_SQL = "WITH" + CURRENT_CALLS_CTE + "," + FLAGS_CTE + "," + COUNTED_FILLOUTS_CTE + "," + (
    FIRST_VERDICT_CTE + "," + SECOND_ONLY_CTE + "," + TAGGED_CTE) + """
SELECT DISTINCT b.batch_id, b.Tumor_Sample_Barcode || ':' || b.Chromosome || ':' || b.Start_Position || ':' ||
       b.End_Position || ':' || b.Reference_Allele || ':' || b.Tumor_Seq_Allele2 AS var_tag, b."FILTER" AS FILTER_in,
       CASE WHEN r.var_tag IS NOT NULL AND b."FILTER" = 'PASS' THEN 'ccs_filter'
            WHEN r.var_tag IS NOT NULL THEN b."FILTER" || ',ccs_filter' ELSE b."FILTER" END AS "FILTER",
       CASE WHEN r.var_tag IS NOT NULL THEN 'remove' ELSE 'ok' END AS removefinal
FROM base b LEFT JOIN removed r ON r.batch_id = b.batch_id AND r.var_tag = b.Tumor_Sample_Barcode || ':' || b.Chromosome
  || ':' || b.Start_Position || ':' || b.End_Position || ':' || b.Reference_Allele || ':' || b.Tumor_Seq_Allele2"""


def mutation_post_filter(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run the whole mutation filter into a fresh folder of the shared folder; the tagged calls."""
    out = scratch_path(spark, "mutation-filter")
    run_mutation_filter(spark, folder, out, t)
    return read_tagged(spark, folder, out)


def mutation_filter_restart(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run the filter, then resume it: the second run finds every batch finished and
    writes nothing. Returns the tagged calls."""
    out = scratch_path(spark, "mutation-filter-restart")
    run_mutation_filter(spark, folder, out, t)
    again = run_mutation_filter(spark, folder, out, t)
    if again:
        raise RuntimeError(f"finished batches were processed again: {again}")
    return read_tagged(spark, folder, out)


def write_patient_site_lists(spark: SparkSession, folder: str, out: str,
                             t: Thresholds = DEFAULTS) -> DataFrame:
    """One site list per batch (declared-schema read of the calls)."""
    sites = fill_ops.patient_site_lists(calls_ops.current_calls(TableSet(spark, folder).mutation_calls), t)
    write_partitioned(sites, out, "batch_id")
    return read_written(spark, out, sites)


def write_allele_counts(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Allele counts written per batch and sample."""
    tables = TableSet(spark, folder)
    sites = fill_ops.patient_site_lists(calls_ops.current_calls(tables.mutation_calls), t)
    counts = fill_ops.allele_fillout_counts(sites, tables.read_observations)
    write_partitioned(counts, out, "batch_id", "sample")
    return read_written(spark, out, counts)


def write_record_subsets(spark: SparkSession, folder: str, out: str) -> list[str]:
    """Caller-record subsets per batch and kind, skipping batches already written.

    Parquet column names are case-insensitive, so the record's sample is
    written as ``tumor`` next to the ``SAMPLE`` field.
    """
    tables = TableSet(spark, folder)
    finished = finished_batches(spark, out)
    raw = pending_only(tables.mutation_calls, finished)
    current = calls_ops.current_calls(raw)
    subsets = rec_ops.record_subsets(current, pending_only(tables.vcf_records, finished), sample_as="tumor")
    written = batch_ids(raw)
    if written:
        write_partitioned(subsets, out, "batch_id", "kind")
        mark_finished(spark, out, written)
    return sorted(written)


def write_second_caller_only(spark: SparkSession, folder: str, out: str,
                             t: Thresholds = DEFAULTS) -> DataFrame:
    """Second-caller-only verdict table per batch."""
    tables = TableSet(spark, folder)
    verdicts = verdict_ops.second_caller_only_verdicts(
        calls_ops.current_calls(tables.mutation_calls), tables.allele_fillouts, t)
    write_partitioned(verdicts, out, "batch_id")
    return read_written(spark, out, verdicts)


def write_gene_level_calls(spark: SparkSession, folder: str, out: str, tables: TableSet | None = None) -> DataFrame:
    """Gene-level table (best overlapping first-run segment per gene and pair) per batch."""
    tables = tables or TableSet(spark, folder)
    calls = gl.gene_level_calls(tables.cn_segments, tables.gene_targets, tables.sample_pairs)
    write_partitioned(calls, out, "batch_id")
    return read_written(spark, out, calls)


def run_cna_filter(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Re-call and filter gene-level copy number; write the filtered gene table and the
    tumor-suppressor deletion review list per batch; return the filtered table."""
    tables = TableSet(spark, folder)
    genes = tables.gene_cna
    cuts = pu.fitted_cuts(tables.sample_pairs, tables.purity_reports, t)
    working = cn.filter_gene_calls(genes, tables.cn_call_lookup, cuts, t)
    write_partitioned(working, f"{out}/working", "batch_id")
    working = read_written(spark, f"{out}/working", working)
    final = cn.final_gene_table(working, genes.columns)
    write_partitioned(final, f"{out}/filtered_genes", "batch_id")
    write_partitioned(cn.tsg_review(working, tables.gene_annotation, t), f"{out}/tsg_review", "batch_id")
    return read_written(spark, f"{out}/filtered_genes", final)


def run_gene_filter_from_segments(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS,
                                  tables: TableSet | None = None) -> DataFrame:
    """The whole copy-number job, from fitted segments to filtered genes and the review list, written per batch.

    Each tumor/normal pair is filtered on its own.
    """
    tables = tables or TableSet(spark, folder)
    genes = write_gene_level_calls(spark, folder, f"{out}/gene_level", tables)
    filtered = cn.filter_pair_calls(genes, tables.cn_call_lookup, pu.purity_by_pair(tables.purity_reports, t), t)
    write_partitioned(filtered, f"{out}/working", "batch_id")
    working = read_written(spark, f"{out}/working", filtered)
    final = cn.final_gene_table(working, genes.columns)
    write_partitioned(final, f"{out}/filtered_genes", "batch_id")
    write_partitioned(cn.tsg_review(working, tables.gene_annotation, t), f"{out}/tsg_review", "batch_id")
    return read_written(spark, f"{out}/filtered_genes", final)


def filter_genes_from_segments(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run the copy-number job from segments into a fresh shared folder; the filtered calls."""
    return run_gene_filter_from_segments(spark, folder, scratch_path(spark, "segment-filter"), t).select(
        "batch_id", "Tumor_Sample_Barcode", "normal", "Hugo_Symbol", "FACETS_CALL", "FACETS_CNA")


FILTER_GENES_FROM_SEGMENTS_SQL = FILTERED_PAIRS_SQL


def run_pooled_cohort(spark: SparkSession, folder: str, out: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Both filters for every batch, with the caller and fit files of all batches in one folder; one row per tumor.

    Besides the filters' own tables, two reports are written: ``unclaimed_files``
    that belong to no batch, and ``missing_caller_files`` of tumors with calls.
    Tumors are those with calls and those that the pairing files list.
    """
    tables, plain = pooled_tables(spark, folder), TableSet(spark, folder)
    current = calls_ops.current_calls(tables.mutation_calls)
    run_mutation_filter(spark, folder, out, t, tables=tables)
    genes = run_gene_filter_from_segments(spark, folder, out, t, tables)
    files = (pooled.caller_file_batches(current, plain.vcf_records)
             .union(pooled.fit_file_batches(plain.sample_pairs, plain.purity_reports, "purity"))
             .union(pooled.fit_file_batches(plain.sample_pairs, plain.cn_segments, "segments")))
    files.where("batch_id IS NULL").drop("batch_id").write.mode("overwrite").parquet(f"{out}/unclaimed_files")
    missing_caller_files(current, tables.vcf_records).write.mode("overwrite").parquet(f"{out}/missing_caller_files")

    key, none = ["batch_id", "Tumor_Sample_Barcode"], F.lit(0).cast("bigint")
    removed = F.when(F.col("removefinal") == "remove", F.col("var_tag"))
    calls = read_tagged(spark, folder, out).groupBy(*key).agg(
        F.count_distinct("var_tag").alias("calls"), F.count_distinct(removed).alias("removed"))
    genes = genes.groupBy(*key).agg(F.count("*").alias("genes"), F.count_if(F.col("FACETS_CALL") == t.filter_tag).alias("filtered"))
    listed = pu.clean_pairs(tables.sample_pairs).select("batch_id", F.col("T").alias("Tumor_Sample_Barcode")).distinct()
    return calls.join(listed, key, "full").join(genes, key, "left").select(
        *key, *[F.coalesce(c, none).alias(c) for c in ("calls", "removed", "genes", "filtered")])


def filter_pooled_cohort(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run both filters over pooled files into a fresh shared folder; what they removed of each tumor."""
    return run_pooled_cohort(spark, folder, scratch_path(spark, "pooled-cohort"), t)


def export_tsv(spark: SparkSession, table: str, out: str, partition_col: str = "batch_id") -> None:
    """Export a table written by one of the jobs as tab-separated text, one
    folder per batch, with the delivered files' column names."""
    write_tsv(read_partitioned(spark, table), out, partition_col)


def cna_gene_filter(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Run the copy-number filter into a fresh folder of the shared folder; the filtered genes."""
    return run_cna_filter(spark, folder, scratch_path(spark, "cna-filter"), t)


def patient_site_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write one site list per batch into a fresh shared folder; the lists."""
    return write_patient_site_lists(spark, folder, scratch_path(spark, "site-lists"))


def allele_fillout_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the allele counts per batch and sample into a fresh shared folder; the counts."""
    return write_allele_counts(spark, folder, scratch_path(spark, "allele-counts"))


def caller_record_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the caller-record subsets per batch and kind into a fresh shared folder; the records.

    Their columns ``sample`` and ``SAMPLE`` differ in case only. Spark writes
    such a table, and reads it again, only in a session that tells names apart
    by case, so this session does from here on.
    """
    out = scratch_path(spark, "record-subsets")
    write_record_subsets(spark, folder, out)
    tables = TableSet(spark, folder)
    current = calls_ops.current_calls(tables.mutation_calls)
    like = rec_ops.record_subsets(current, tables.vcf_records, sample_as="tumor")
    columns = rec_ops.record_subsets(current, tables.vcf_records).columns
    records = read_written(spark, out, like).toDF(*columns)
    spark.conf.set("spark.sql.caseSensitive", "true")
    return records


def second_caller_only_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the second-caller-only table per batch into a fresh shared folder; the verdicts."""
    return write_second_caller_only(spark, folder, scratch_path(spark, "second-caller-only")).select(
        "batch_id", "var_tag", "Matched_Norm_Sample_Barcode", "hotspot_whitelist", "Nfill_altcount", "removefinal")


def gene_level_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gene-level table per batch into a fresh shared folder; the calls."""
    return write_gene_level_calls(spark, folder, scratch_path(spark, "gene-level"))


__all__ = ["pooled_tables", "run_pooled_cohort", "filter_pooled_cohort", "run_mutation_filter", "run_filter_from_reads", "tag_calls_from_reads", "read_tagged", "mutation_post_filter", "mutation_filter_restart",
           "write_patient_site_lists", "write_allele_counts", "write_record_subsets",
           "write_second_caller_only", "write_gene_level_calls", "run_cna_filter", "export_tsv",
           "run_gene_filter_from_segments", "filter_genes_from_segments",
           "cna_gene_filter", "patient_site_lists", "allele_fillout_counts", "caller_record_subsets",
           "second_caller_only_verdicts", "gene_level_calls"]
