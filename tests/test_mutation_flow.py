"""End-to-end behaviour of the mutation filter on a small made-up cohort."""

import pytest
from pyspark.sql import functions as F

from builders import CALL_FILE, NORMAL, TUMOR, call, cohort, record, table, write_folder
from oncosieve.operators import calls as calls_ops
from oncosieve.operators import records as rec_ops
from oncosieve.operators import verdicts as v
from oncosieve.plans import jobs, mutation
from oncosieve.sources.sinks import mark_finished


@pytest.fixture()
def tagged(spark):
    calls, records, fillouts = cohort()
    current = calls_ops.current_calls(table(spark, "mutation_calls", calls))
    vcf = table(spark, "vcf_records", records)
    fill = table(spark, "allele_fillouts", fillouts)
    first = v.first_caller_verdict(current, vcf, fill)
    second = v.second_caller_only_verdicts(current, fill)
    return current, first, second, v.tag_calls(current, first, second)


def test_only_newest_delivery_is_current(tagged):
    current = tagged[0]
    assert sorted(r["line_no"] for r in current.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert current.where(F.col("FILTER") == "stale").count() == 0


def test_missing_text_normalised_but_empty_kept(tagged):
    rows = {r["line_no"]: (r["TYPE"], r["set"]) for r in tagged[0].collect()}
    assert rows[6] == (None, "VarDict")
    assert rows[7] == ("", None)


def test_fan_out_and_deletion_anchor(tagged):
    first = tagged[1]
    got = sorted((r["call_line"] if "call_line" in first.columns else r["line_no"], r["record_line"], r["kind"])
                 for r in first.collect())
    assert got == [(1, 1, "site"), (1, 2, "site"), (2, 3, "deletion"), (5, 1, "site"), (5, 2, "site"),
                   (6, 4, "site"), (7, 5, "site")]


def test_verdicts(tagged):
    first = {(r["line_no"], r["record_line"]): r["removefinal"] for r in tagged[1].collect()}
    assert first[(1, 1)] == "remove"
    assert first[(1, 2)] == "ok"
    assert first[(2, 3)] == "remove"
    assert first[(6, 4)] is None
    assert first[(7, 5)] is None
    second = {r["Start_Position"]: (r["Nfill_altcount"], r["removefinal"]) for r in tagged[2].collect()}
    assert second == {400: (5, "remove")}


def test_tagged_filter_rewrite(tagged):
    rows = {r["Start_Position"]: (r["removefinal"], r["FILTER"]) for r in tagged[3].collect()}
    assert rows == {
        100: ("remove", "ccs_filter"),
        201: ("remove", "ccs_filter"),
        300: ("ok", "common_variant"),
        400: ("remove", "low_vaf,ccs_filter"),
        500: ("ok", None),
        600: ("ok", "PASS"),
    }
    assert tagged[3].count() == 6


def test_empty_second_caller_rescues_nothing(spark):
    calls, records, fillouts = cohort()
    current = calls_ops.current_calls(table(spark, "mutation_calls", calls))
    only_first = table(spark, "vcf_records", [r for r in records if "mutect" not in r["source_file"]])
    marks = rec_ops.with_rescue_flag(current, only_first).select("mutres").distinct().collect()
    assert [r["mutres"] for r in marks] == ["not"]


def test_rescue_marks_pass_site(spark):
    calls, records, _ = cohort()
    current = calls_ops.current_calls(table(spark, "mutation_calls", calls))
    vcf = table(spark, "vcf_records", records + [record(2, 300, "x", caller="mutect", FILTER="PASS")])
    got = {r["Start_Position"]: r["mutres"] for r in rec_ops.with_rescue_flag(current, vcf).collect()}
    assert got[300] == "rescue" and got[100] == "not"


def test_restart_leaves_finished_batches_untouched(spark, workdir):
    calls, records, fillouts = cohort()
    other = [dict(c, batch_id="B2", source_file="/store/mafs/B2.muts.maf") for c in calls]
    folder = write_folder(spark, f"{workdir}/in", {
        "mutation_calls": calls + other, "vcf_records": records,
        "allele_fillouts": fillouts})
    out = f"{workdir}/out"
    marker = spark.createDataFrame([("B1", "finished before the stop")], "batch_id string, note string")
    marker.write.partitionBy("batch_id").parquet(f"{out}/{jobs.TAGGED}")
    mark_finished(spark, f"{out}/{jobs.TAGGED}", ["B1"])
    assert jobs.run_mutation_filter(spark, folder, out) == ["B2"]
    kept = spark.read.parquet(f"{out}/{jobs.TAGGED}/batch_id=B1").collect()
    assert [r["note"] for r in kept] == ["finished before the stop"]
    assert spark.read.parquet(f"{out}/{jobs.TAGGED}/batch_id=B2").count() == 6
    assert jobs.run_mutation_filter(spark, folder, out) == []


def test_full_job_equals_in_memory_tagging(spark, workdir):
    calls, records, fillouts = cohort()
    folder = write_folder(spark, f"{workdir}/in", {
        "mutation_calls": calls, "vcf_records": records, "allele_fillouts": fillouts})
    written = jobs.mutation_post_filter(spark, folder)
    direct = mutation.tag_calls(spark, folder)
    cols = direct.columns
    assert written.select(cols).exceptAll(direct).count() == 0
    assert direct.exceptAll(written.select(cols)).count() == 0


def test_record_subsets_skip_written_batches(spark, workdir):
    calls, records, fillouts = cohort()
    folder = write_folder(spark, f"{workdir}/in", {
        "mutation_calls": calls, "vcf_records": records + [record(7, 400, "x", caller="mutect")],
        "allele_fillouts": fillouts})
    out = f"{workdir}/subsets"
    assert jobs.write_record_subsets(spark, folder, out) == ["B1"]
    kinds = sorted(r["kind"] for r in spark.read.parquet(out).select("kind").distinct().collect())
    assert kinds == ["deletion", "second", "site"]
    assert jobs.write_record_subsets(spark, folder, out) == []


def test_patient_sites_for_two_normals(spark):
    calls = [call(1, 100), call(2, 200, Matched_Norm_Sample_Barcode="s_C_AAAAAA_N002_d"),
             call(3, 300, Tumor_Sample_Barcode="s_C_AAAAAA_T002_d"),
             call(4, 100, Tumor_Sample_Barcode="s_C_BBBBBB_T001_d", Matched_Norm_Sample_Barcode="s_C_BBBBBB_N001_d")]
    current = calls_ops.current_calls(table(spark, "mutation_calls", calls))
    from oncosieve.operators.fillouts import patient_site_lists
    rows = patient_site_lists(current).collect()
    a = {(r["sample"], r["Start_Position"]) for r in rows if r["patient"] == "s_C_AAAAAA"}
    samples = {TUMOR, NORMAL, "s_C_AAAAAA_N002_d", "s_C_AAAAAA_T002_d"}
    assert a == {(s, p) for s in samples for p in (100, 200, 300)}
    assert {(r["sample"], r["Start_Position"]) for r in rows if r["patient"] == "s_C_BBBBBB"} == {
        ("s_C_BBBBBB_T001_d", 100), ("s_C_BBBBBB_N001_d", 100)}
    assert CALL_FILE
