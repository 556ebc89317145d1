"""Delivery and pairing reports on a made-up cohort that holds every case
they look for: a file delivered twice with changed lines, a call repeated
within a delivery, a tumor in two batches, a tumor without caller files and
pairs missing from one side."""

import pytest

from builders import NORMAL, T0, T1, TUMOR, call, record, write_folder
from helpers import assert_matches_sql
from oncosieve.plans import reports

B1_FILE = "/store/mafs/B1.muts.maf"
B2_FILE = "/store/mafs/B2.muts.maf"
OTHER_T, OTHER_N = "s_C_BBBBBB_T001_d", "s_C_BBBBBB_N001_d"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    calls = [
        # first delivery of B1
        call(1, 100, file_time=T0), call(2, 200, file_time=T0), call(3, 300, file_time=T0),
        # newest delivery of B1: line 2 revised, line 3 gone, lines 4 and 5 new (5 repeats line 1)
        call(1, 100), call(2, 200, t_alt_count=35), call(4, 400), call(5, 100),
        # the same tumor again in batch B2, with a pair the B2 pairing file lacks
        call(1, 700, batch_id="B2", source_file=B2_FILE), call(2, 800, batch_id="B2", source_file=B2_FILE),
    ]
    records = [record(1, 100, "20:5,5:5,5:60.0:1.0")]
    pairs = [
        dict(N=NORMAL, T=TUMOR, batch_id="B1", source_file="/p/B1_sample_pairing.txt", line_no=1),
        dict(N=OTHER_N, T=OTHER_T, batch_id="B1", source_file="/p/B1_sample_pairing.txt", line_no=2),
        dict(N="na", T=TUMOR, batch_id="B2", source_file="/p/B2_sample_pairing.txt", line_no=1),
    ]
    return write_folder(spark, str(tmp_path_factory.mktemp("reports")), {
        "mutation_calls": calls, "vcf_records": records, "sample_pairs": pairs})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_deliveries(spark, folder):
    got = rows(reports.late_deliveries(spark, folder))
    assert got == [(B1_FILE, 2, T0, T1, 4)]
    assert_matches_sql(reports.late_deliveries(spark, folder), folder, reports.LATE_DELIVERIES_SQL)


def test_repeated_call_report(spark, folder):
    got = rows(reports.repeated_call_report(spark, folder))
    assert got == [("B1", TUMOR, "1", 100, "A", "C", 2, 1)]
    assert_matches_sql(reports.repeated_call_report(spark, folder), folder, reports.REPEATED_CALL_REPORT_SQL)


def test_cross_batch_tumors(spark, folder):
    got = rows(reports.cross_batch_tumors(spark, folder))
    assert got == [(TUMOR, "B1", 4, 2), (TUMOR, "B2", 2, 2)]
    assert_matches_sql(reports.cross_batch_tumors(spark, folder), folder, reports.CROSS_BATCH_TUMORS_SQL)


def test_missing_caller_files(spark, folder):
    got = rows(reports.missing_caller_files(spark, folder))
    assert got == [("B1", TUMOR, "second"), ("B2", TUMOR, "first"), ("B2", TUMOR, "second")]
    assert_matches_sql(reports.missing_caller_files(spark, folder), folder, reports.MISSING_CALLER_FILES_SQL)


def test_pairing_consistency(spark, folder):
    got = rows(reports.pairing_consistency(spark, folder))
    assert got == [("B1", OTHER_T, OTHER_N, "pairing_only"), ("B2", TUMOR, NORMAL, "calls_only")]
    assert_matches_sql(reports.pairing_consistency(spark, folder), folder, reports.PAIRING_CONSISTENCY_SQL)
