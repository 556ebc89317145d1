"""Both filters over caller and fit files that lie in one folder for all batches."""

import pytest
from pyspark.sql import functions as F

from oncosieve.plans import jobs, mutation
from oncosieve.sources.schemas import SCHEMAS
from oncosieve.sources.tables import read_table


@pytest.fixture(scope="module")
def pool(spark, small):
    """The given tables with another batch in every row of the pooled files, and one file that nobody claims."""
    from oncosieve.session import scratch_path
    folder = scratch_path(spark, "pool")
    for name in SCHEMAS:
        table = read_table(spark, small, name)
        if name in ("vcf_records", "purity_reports", "cn_segments"):
            lost = table.limit(1).withColumn("source_file", F.lit("/pool/s_C_UNKNOWN_T__s_C_UNKNOWN_N/run/lost.mutect.vcf"))
            table = table.union(lost).withColumn("batch_id", F.lit("pool"))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pooled_files_give_the_same_tags_and_genes(spark, small, pool, workdir):
    found = {(r["batch_id"], r["Tumor_Sample_Barcode"]): r for r in jobs.run_pooled_cohort(spark, pool, workdir).collect()}
    direct = mutation.tag_calls(spark, small)
    tagged = jobs.read_tagged(spark, pool, workdir).select(*direct.columns)
    assert tagged.exceptAll(direct).isEmpty() and direct.exceptAll(tagged).isEmpty()
    genes = jobs.filter_genes_from_segments(spark, small)
    pooled_genes = spark.read.parquet(f"{workdir}/filtered_genes").select(*genes.columns)
    assert pooled_genes.exceptAll(genes).isEmpty() and genes.exceptAll(pooled_genes).isEmpty()
    assert sum(r["removed"] for r in found.values()) == direct.where("removefinal = 'remove'").select(
        "batch_id", "var_tag").distinct().count() > 0
    assert sum(r["genes"] for r in found.values()) == genes.count() > 0
    assert sum(r["filtered"] for r in found.values()) == genes.where("FACETS_CALL = 'ccs_filter'").count()


def test_reports_on_files_without_an_owner(spark, pool, workdir):
    jobs.run_pooled_cohort(spark, pool, workdir)
    lost = spark.read.parquet(f"{workdir}/unclaimed_files")
    assert sorted(r["kind"] for r in lost.where("source_file LIKE '%lost%'").collect()) == ["purity", "second", "segments"]
    assert spark.read.parquet(f"{workdir}/missing_caller_files").columns == ["batch_id", "tumor", "caller"]
