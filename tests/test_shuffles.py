"""Wide call rows are shuffled as seldom as the filter allows.

The checks count the exchanges of a plan that carry ``all_effects``, the
widest column of a call, with broadcasting off as on data too large for it.
"""

import re

from builders import call, fillout, record, table
from oncosieve.operators.fillouts import counts_as_fillouts, fillout_keep_first, with_normal_fillout, with_tumor_fillout
from oncosieve.operators.records import record_subsets, records_of_subsets
from oncosieve.operators.verdicts import calls_with_removal, first_caller_verdict, matched_evidence
from test_skew import no_broadcast


def wide_exchanges(df) -> list[str]:
    """What exchanges of wide rows deal by, read from the planned operators and the columns that enter them."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (\[.*\])\nArguments: (.*)", plan)
    return [keys for columns, keys in found if "all_effects" in columns]


def inputs(spark):
    # Made-up calls: an SNV and a deletion, each with a record and both fillouts.
    values = "27:19,8:52,67:60.0:1.5"
    calls = table(spark, "mutation_calls", [call(1, 100), call(2, 200, Variant_Type="DEL")])
    records = table(spark, "vcf_records", [record(1, 100, values), record(2, 199, values)])
    fillouts = table(spark, "allele_fillouts", [
        fillout(line, pos, role, 5, 2) for role in ("tumor", "normal") for line, pos in ((1, 100), (2, 200))])
    return calls, records, fillouts


def test_evidence_shuffles_calls_by_site_only(spark):
    with no_broadcast(spark):
        evidence = matched_evidence(*inputs(spark))
        dealt = wide_exchanges(evidence)
        assert dealt and not [keys for keys in dealt if "Allele" in keys]
        rows = {r["Start_Position"]: r for r in evidence.collect()}
    assert {pos: (r["kind"], r["Tfill_altcount"], r["Nfill_altcount"]) for pos, r in rows.items()} == {
        100: ("site", 5, 5), 200: ("deletion", 5, 5)}


def test_calls_are_shuffled_once_to_meet_all_their_records(spark):
    with no_broadcast(spark):
        assert len(wide_exchanges(matched_evidence(*inputs(spark)))) == 1


def test_record_subsets_give_the_evidence_of_all_records(spark):
    """Made-up calls: at 200 lies a deletion, so the record at 199 serves it and the call at 199."""
    values = "27:19,8:52,67:60.0:1.5"
    calls = table(spark, "mutation_calls", [call(1, 199), call(2, 200, Variant_Type="DEL"), call(3, 300)])
    records = table(spark, "vcf_records", [record(1, 199, values), record(2, 200, values), record(3, 299, values)])
    fillouts = table(spark, "allele_fillouts", [fillout(1, 200, "tumor", 5, 2)])
    whole = matched_evidence(calls, records, fillouts)
    rescuing, sited = records_of_subsets(record_subsets(calls, records, sample_as="tumor", rescue=True))
    parts = matched_evidence(calls, rescuing, fillouts, sited=sited)
    assert parts.columns == whole.columns and sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    assert sorted((r["Start_Position"], r["record_pos"], r["kind"]) for r in parts.collect()) == [
        (199, 199, "site"), (200, 199, "deletion"), (200, 200, "site")]


def test_counts_are_shuffled_once_for_tumors_and_normals(spark):
    counts = spark.range(9).selectExpr(
        "'B1' batch_id", "'s' || id sample", "'1' chr", "id pos", "'A' ref", "'T' alt", "id refcount", "id altcount",
        "id totcount", "0.5D VF", "id totcountFor", "id refcountFor", "id altcountFor")
    calls = inputs(spark)[0]
    with no_broadcast(spark):
        first = fillout_keep_first(counts_as_fillouts(counts))
        found = with_normal_fillout(with_tumor_fillout(calls, first), first)
        found.collect()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_tagging_shuffles_calls_once_until_they_are_written(spark, workdir):
    calls, records, fillouts = inputs(spark)
    first_caller_verdict(calls, records, fillouts).select("batch_id", "var_tag", "removefinal").write.parquet(workdir)
    verdicts = spark.read.parquet(workdir)
    with no_broadcast(spark):
        tagged = calls_with_removal(calls, verdicts, verdicts)
        assert len(wide_exchanges(tagged)) == 1
        assert "rangepartitioning(batch_id" in tagged._jdf.queryExecution().executedPlan().toString()
        assert {r["Start_Position"]: r["_removed"] for r in tagged.collect()} == {100: True, 200: True}
