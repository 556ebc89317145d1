"""Writing jobs: each written table, read back, equals the query it persists,
and is laid out one folder per batch (and per sample or kind where asked)."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from oncosieve.operators.calls import current_calls
from oncosieve.operators.copy_number import filter_gene_calls
from oncosieve.operators.pooled import caller_file_batches, in_batches
from oncosieve.operators.purity import fitted_cuts
from oncosieve.operators.records import record_subsets
from oncosieve.plans import copy_number, jobs, mutation
from oncosieve.sources.sinks import finished_batches, mark_finished, read_written, written_values, write_partitioned
from oncosieve.sources.tables import TableSet


def same_rows(written, direct):
    cols = direct.columns
    assert written.count() == direct.count()
    assert written.select(cols).exceptAll(direct).count() == 0
    assert direct.exceptAll(written.select(cols)).count() == 0


def batches_of(df):
    return sorted(r[0] for r in df.select("batch_id").distinct().collect())


def test_site_lists_written_per_batch(spark, small, workdir):
    out = f"{workdir}/sites"
    written = jobs.write_patient_site_lists(spark, small, out)
    direct = mutation.patient_site_lists(spark, small)
    same_rows(written, direct)
    assert written_values(spark, out) == batches_of(direct)


def test_allele_counts_written_per_batch_and_sample(spark, small, workdir):
    out = f"{workdir}/counts"
    written = jobs.write_allele_counts(spark, small, out)
    direct = mutation.allele_fillout_counts(spark, small)
    same_rows(written, direct)
    one_batch = written_values(spark, out)[0]
    samples = written_values(spark, f"{out}/batch_id={one_batch}", column="sample")
    assert samples == sorted(r[0] for r in direct.where(direct.batch_id == one_batch)
                             .select("sample").distinct().collect())


def test_second_caller_only_table_written_per_batch(spark, small, workdir):
    out = f"{workdir}/second"
    written = jobs.write_second_caller_only(spark, small, out)
    same_rows(written, mutation.second_caller_only_verdicts(spark, small))


def test_gene_level_table_written_per_batch(spark, small, workdir):
    out = f"{workdir}/gene_level"
    written = jobs.write_gene_level_calls(spark, small, out)
    direct = copy_number.gene_level_calls(spark, small)
    same_rows(written, direct)
    assert written_values(spark, out) == batches_of(direct)


def test_cna_job_writes_filtered_genes_and_review_list(spark, odd, workdir):
    out = f"{workdir}/cna"
    filtered = jobs.run_cna_filter(spark, odd, out)
    same_rows(filtered, copy_number.cna_filtered_genes(spark, odd))
    direct = copy_number.cna_tsg_review(spark, odd)
    same_rows(read_written(spark, f"{out}/tsg_review", direct), direct)


def test_export_writes_one_folder_per_batch(spark, small, workdir):
    table = f"{workdir}/gene_level"
    jobs.write_gene_level_calls(spark, small, table)
    out = f"{workdir}/tsv"
    jobs.export_tsv(spark, table, out)
    assert written_values(spark, out) == written_values(spark, table)


def test_a_stopped_subset_write_is_done_again(spark, small, workdir):
    """One of the three kinds in place is not a finished batch."""
    whole, part = f"{workdir}/whole", f"{workdir}/part"
    batches = jobs.write_record_subsets(spark, small, whole)
    spark.read.parquet(whole).where("kind = 'site'").write.partitionBy("batch_id", "kind").parquet(part)
    assert finished_batches(spark, part) == []
    assert jobs.write_record_subsets(spark, small, part) == batches
    same_rows(spark.read.parquet(part), spark.read.parquet(whole))
    assert finished_batches(spark, part) == batches
    assert jobs.write_record_subsets(spark, small, part) == []


def test_batches_without_rows_and_with_odd_names_can_be_finished(spark, workdir):
    mark_finished(spark, workdir, ["00123", "a=b/c"])
    assert finished_batches(spark, workdir) == ["00123", "a=b/c"]


def test_written_queries_keep_columns_and_rows(spark, small):
    for written, direct in ((jobs.patient_site_lists, mutation.patient_site_lists),
                            (jobs.caller_record_subsets, mutation.caller_record_subsets),
                            (jobs.gene_level_calls, copy_number.gene_level_calls)):
        found, expected = written(spark, small), direct(spark, small)
        assert found.columns == expected.columns
        assert found.count() == expected.count()


def test_genes_filtered_from_segments(spark, sf001, workdir):
    """With one normal for each tumor, the pairs' own filter equals the one by tumor."""
    found = jobs.run_gene_filter_from_segments(spark, sf001, f"{workdir}/segments")
    genes = copy_number.gene_level_calls(spark, sf001)
    key = ["batch_id", "Tumor_Sample_Barcode", "normal", "Hugo_Symbol"]
    same_rows(found.select(key), genes.select(key))
    tables = TableSet(spark, sf001)
    cuts = fitted_cuts(tables.sample_pairs, tables.purity_reports)
    assert genes.select("batch_id", "Tumor_Sample_Barcode", "normal").distinct().groupBy(
        "batch_id", "Tumor_Sample_Barcode").count().where("count > 1").isEmpty()
    expected = filter_gene_calls(genes, tables.cn_call_lookup, cuts)
    same_rows(found.select(*key, "FACETS_CALL", "FACETS_CNA"), expected.select(
        *key, expected.FACETS_CALL_em.alias("FACETS_CALL"), expected.FACETS_CNA_em.alias("FACETS_CNA")))


def test_pooled_records_find_their_batches(spark, sf001):
    """Records of all batches in one folder give the same rows as records stored per batch."""
    tables = TableSet(spark, sf001)
    current = current_calls(tables.mutation_calls)
    pooled_records = tables.vcf_records.withColumn("batch_id", lit("pool"))
    found = in_batches(pooled_records, caller_file_batches(current, pooled_records))
    same_rows(record_subsets(current, found, "tumor"), record_subsets(current, tables.vcf_records, "tumor"))


def test_run_counts_are_those_of_the_tagged_calls(spark, small, workdir):
    jobs.run_mutation_filter(spark, small, workdir)
    tagged = jobs.read_tagged(spark, small, workdir)
    assert jobs.run_mutation_filter(spark, small, workdir) == []
    runs = spark.read.parquet(f"{workdir}/{jobs.RUN_COUNTS}").collect()
    assert [tuple(r) for r in runs] == [(
        batches_of(tagged), tagged.count(), tagged.where("removefinal = 'remove'").count(),
        tagged.where("FILTER = 'ccs_filter'").count(), tagged.where("FILTER = 'PASS'").count())]
    assert runs[0]["removed"] > 0


def test_caller_record_subsets_can_be_written_and_read(spark, small, workdir):
    records = jobs.caller_record_subsets(spark, small)
    records.write.parquet(workdir)
    written = spark.read.parquet(workdir)
    assert written.columns == records.columns and {"sample", "SAMPLE"} <= set(written.columns)
    assert written.exceptAll(records).count() == 0 and written.count() == records.count() > 0


def test_columns_that_follow_from_others_are_added_after_the_shuffle(spark, workdir):
    rows = spark.range(20).select("id", (F.col("id") % 2).cast("string").alias("batch_id"))
    dealt = []

    def finish(df):
        dealt.append(df.columns)
        return df.withColumn("twice", 2 * F.col("id"))

    counts = write_partitioned(rows, f"{workdir}/rows", "batch_id", finish=finish, large=F.count_if(F.col("twice") > 30))
    assert counts == {"large": 4} and dealt == [["id", "batch_id"]]
    written = spark.read.parquet(f"{workdir}/rows")
    assert written.count() == written.where("twice = 2 * id AND batch_id = id % 2").count() == 20
