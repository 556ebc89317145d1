"""Truth tables of the decision rules, one row per rule line, NULL lines included."""

import pytest


from builders import record, table
from oncosieve.operators import copy_number as cn
from oncosieve.operators import findings
from oncosieve.operators.flags import with_record_flags
from oncosieve.operators.records import caller_records
from oncosieve.operators.verdicts import first_caller_decided_by, first_caller_removefinal, with_diagnostics


def flags_of(spark, rows):
    df = with_record_flags(caller_records(table(spark, "vcf_records", rows)))
    return {r["line_no"]: r for r in df.collect()}


def test_mapping_quality_flag(spark):
    cases = {
        1: (record(1, 10, "20:5,5:5,5:60.0:5.5", info_type=None), None),
        2: (record(2, 10, "20:5,5:5,5:NA:NA", info_type="SNV"), "ok"),
        3: (record(3, 10, "20:5,5:5,5:60.0:NA", info_type="Deletion"), None),
        4: (record(4, 10, "20:5,5:5,5:60.0:2.5", info_type="Deletion"), "remove"),
        5: (record(5, 10, "20:5,5:5,5:NA:2.0", info_type="Deletion"), None),
        6: (record(6, 10, "20:5,5:5,5:54.0:2.0", info_type="Insertion"), "remove"),
        7: (record(7, 10, "20:5,5:5,5:55.0:2.0", info_type="Insertion"), "ok"),
    }
    got = flags_of(spark, [c[0] for c in cases.values()])
    assert {k: got[k]["LMQ"] for k in cases} == {k: v[1] for k, v in cases.items()}


def test_strand_flag(spark):
    cases = {
        1: (record(1, 10, "20:0,5:5,5:60:1", info_type=None), None),
        2: (record(2, 10, "NA:0,5:5,5:60:1"), None),
        3: (record(3, 10, "9:0,9:5,5:60:1"), "ok"),
        4: (record(4, 10, "10:NA,5:5,5:60:1"), None),
        5: (record(5, 10, "10:0,10:5,5:60:1"), "remove"),
        6: (record(6, 10, "10:10:5,5:60:1"), None),
        7: (record(7, 10, "10:10,0:5,5:60:1"), "remove"),
        8: (record(8, 10, "10:5,5:5,5:60:1"), "ok"),
        9: (record(9, 10, "10", fmt="VD:ALD:RD:MQ:NM"), None),
    }
    got = flags_of(spark, [c[0] for c in cases.values()])
    assert {k: got[k]["strandfilt2"] for k in cases} == {k: v[1] for k, v in cases.items()}


def test_refbias_and_fix(spark):
    cases = {
        1: (record(1, 10, "20:0,3:0,2:60.0:1"), ("keep", "keep")),
        2: (record(2, 10, "20:NA,3:0,2:60.0:1"), (None, None)),
        3: (record(3, 10, "20:1,0:2,0:41.0:1"), ("keep", "keep")),
        4: (record(4, 10, "20:1,0:2,0:40.0:1"), ("keep", "not")),
        5: (record(5, 10, "20:1,0:2,0:NA:1"), ("keep", None)),
        6: (record(6, 10, "20:1,2:3:60.0:1"), (None, None)),
        7: (record(7, 10, "20:1,2:3,4:60.0:1"), ("not", "not")),
    }
    got = flags_of(spark, [c[0] for c in cases.values()])
    assert {k: (got[k]["refbias"], got[k]["refbiasfix"]) for k in cases} == {k: v[1] for k, v in cases.items()}


VERDICT_COLS = ("set string, hotspot_whitelist boolean, Nfill_altcount bigint, TYPE string, LMQ string, "
                "strandfilt2 string, refbiasfix string, mutres string, Tfill_forMAF double, want string")
OK_ROW = ("VarDict", False, 0, "SNV", "ok", "remove", "not", "not", 0.2)
VERDICT_LINES = [
    (None, False, 0, "SNV", "ok", "ok", "not", "not", 0.2, None),
    ("MuTect,VarDict", None, None, None, None, None, None, "not", None, "ok"),
    ("VarDict", None, 0, "SNV", "ok", "ok", "not", "not", 0.2, None),
    ("VarDict", True, 9, "SNV", "remove", "remove", "not", "not", 0.0, "ok"),
    ("VarDict", False, None, "SNV", "ok", "ok", "not", "not", 0.2, None),
    ("VarDict", False, 4, "SNV", "ok", "ok", "keep", "rescue", 0.2, "remove"),
    ("VarDict", False, 3, None, "ok", "ok", "not", "not", 0.2, None),
    ("VarDict", False, 3, "Deletion", None, "ok", "not", "not", 0.2, None),
    ("VarDict", False, 3, "Deletion", "remove", "ok", "keep", "rescue", 0.2, "remove"),
    ("VarDict", False, 3, "", "remove", "ok", "keep", "rescue", 0.2, "remove"),
    ("VarDict", False, 3, "SNV", "remove", None, "keep", "not", 0.2, None),
    ("VarDict", False, 3, "SNV", "remove", "ok", "not", "not", 0.0, "ok"),
    ("VarDict", False, 3, "SNV", "ok", "remove", None, "not", 0.2, None),
    ("VarDict", False, 3, "SNV", "ok", "remove", "keep", "not", 0.0, "ok"),
    ("VarDict", False, 3, "SNV", "ok", "remove", "not", "rescue", 0.0, "ok"),
    ("VarDict", False, 3, "SNV", "ok", "remove", "not", "not", None, "remove"),
    ("VarDict", False, 3, "SNV", "ok", "remove", "not", "not", 0.0, "remove"),
    ("VarDict", False, 3, "SNV", "ok", "remove", "not", "not", 0.2, "ok"),
    ("VarDict", False, 3, "Insertion", "ok", "remove", "not", "not", 0.2, "ok"),
]


def test_first_caller_verdict_lines(spark):
    df = spark.createDataFrame(VERDICT_LINES, VERDICT_COLS)
    rows = df.select("want", first_caller_removefinal().alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


# The test that decides each line of VERDICT_LINES, in the same order.
DECIDED_BY = [
    "set_missing", "not_first_caller", "hotspot_missing", "hotspot", "normal_missing", "normal_reads",
    "type_missing", "indel_quality_missing", "indel_quality", "indel_quality", "strand_missing", "strand_ok",
    "refbias_missing", "refbias_keep", "rescued", "fillout_missing", "fillout_one_strand", "passed", "passed",
]


def test_first_caller_decided_by_lines(spark):
    df = spark.createDataFrame(VERDICT_LINES, VERDICT_COLS)
    got = [r[0] for r in df.select(first_caller_decided_by()).collect()]
    assert got == DECIDED_BY


LOOKUP = [
    dict(row_no=1, WGD="no WGD", mcn=0, lcn=0, FACETS_CALL="HOMDEL", FACETS_CNA=-2),
    dict(row_no=2, WGD="no WGD", mcn=1, lcn=1, FACETS_CALL="DIPLOID", FACETS_CNA=0),
    dict(row_no=3, WGD="no WGD", mcn=2, lcn=1, FACETS_CALL="GAIN", FACETS_CNA=1),
    dict(row_no=4, WGD="no WGD", mcn=2, lcn=1, FACETS_CALL="GAIN (LOH)", FACETS_CNA=1),
    dict(row_no=5, WGD="WGD", mcn=2, lcn=2, FACETS_CALL="GAIN", FACETS_CNA=2),
    dict(row_no=6, WGD="no WGD", mcn=4, lcn=1, FACETS_CALL="AMP", FACETS_CNA=2),
]


def gene(sym, tcn_em, lcn_em, seg=(0, 100), tumor="s_C_T1", **kw):
    row = dict(Tumor_Sample_Barcode=tumor, Hugo_Symbol=sym, chr="1", seg_start=seg[0], seg_end=seg[1], tcn=2,
               lcn=1, tcn_em=tcn_em, lcn_em=lcn_em, mcn=1, cf_em=0.5, frac_elev_major_cn=0.1, WGD="no WGD",
               FACETS_CALL="DIPLOID", FACETS_CNA=0, batch_id="B1")
    row.update(kw)
    return row


def test_recall_lines(spark):
    genes = table(spark, "gene_cna", [
        gene("A", None, 1), gene("B", 6, None), gene("C", 2, 1), gene("D", 3, 1), gene("E", 5, 0),
        gene("F", 2, None), gene("G", 0, 0),
    ])
    got = {r["Hugo_Symbol"]: (r["emtag"], r["FACETS_CALL_em"])
           for r in cn.recall(genes, table(spark, "cn_call_lookup", LOOKUP)).collect()}
    assert got == {
        "A": (None, None),
        "B": (None, "AMP"),
        "C": ("no WGD;1;1", "DIPLOID"),
        "D": ("no WGD;2;1", "GAIN"),
        "E": ("no WGD;5;0", "ILLOGICAL"),
        "F": (None, None),
        "G": ("no WGD;0;0", "HOMDEL"),
    }


def test_genome_fraction_and_doubling(spark):
    genes = table(spark, "gene_cna", [
        gene("A", 3, 1, seg=(0, 50), tumor="T1"), gene("B", 3, 1, seg=(0, 50), tumor="T1"),
        gene("C", 2, 1, seg=(50, 100), tumor="T1"),
        gene("D", 3, 1, seg=(0, 60), tumor="T2"), gene("E", None, 1, seg=(60, 100), tumor="T2"),
        gene("F", 3, 1, seg=(0, None), tumor="T3"), gene("G", 1, 1, seg=(5, 5), tumor="T4"),
    ])
    got = {r["Tumor_Sample_Barcode"]: (r["frac"], r["WGD_em"]) for r in cn.genome_doubling(genes).collect()}
    assert got == {"T1": (0.5, "no WGD"), "T2": (0.6, "WGD"), "T3": (None, None), "T4": (None, None)}


@pytest.mark.parametrize("call, seg_len, count, tcn_em, cf_em, cut, want", [
    ("AMP", 9_999_999, 11, 7, 0.1, 0.3, "ccs_filter"),
    ("AMP", 9_999_999, 10, 7, 0.1, 0.3, "AMP"),
    ("AMP (LOH)", 9_999_999, 11, 9, 0.1, 0.3, "AMP (LOH)"),
    ("AMP (BALANCED)", 9_999_999, 11, 8, 0.4, 0.3, "AMP (BALANCED)"),
    ("AMP", 10_000_000, 1, 9, 0.9, 0.3, "ccs_filter"),
    ("AMP", None, 1, 9, 0.9, 0.3, None),
    ("AMP", 9_999_999, 11, 7, None, 0.3, None),
    ("AMP", 9_999_999, 11, 7, 0.5, 10.0, "ccs_filter"),
    ("HOMDEL", 9_999_999, 10, 0, 0.5, 0.3, "HOMDEL"),
    ("HOMDEL", 9_999_999, 11, 0, 0.5, 0.3, "ccs_filter"),
    ("HOMDEL", 10_000_000, 1, 0, 0.5, 0.3, "ccs_filter"),
    ("HOMDEL", None, 1, 0, 0.5, 0.3, None),
    ("GAIN", 99_000_000, 99, 5, 0.5, 0.3, "GAIN"),
    (None, 1, 1, None, 0.5, 0.3, None),
])
def test_focal_filter_lines(spark, call, seg_len, count, tcn_em, cf_em, cut, want):
    df = spark.createDataFrame([(call, seg_len, count, tcn_em, cf_em, cut)],
                               "FACETS_CALL_em string, seg_len bigint, count bigint, tcn_em int, cf_em double, "
                               "CFcut double")
    row = cn.focal_filter(df).first()
    assert (row["FACETS_CALL_ori"], row["FACETS_CALL_em"]) == (call, want)


def test_numeric_call_lines(spark):
    df = spark.createDataFrame([("ccs_filter",), ("ILLOGICAL",), ("GAIN",), ("HOMDEL",), (None,), ("no WGD;9;9",)],
                               "FACETS_CALL_em string")
    got = {r["FACETS_CALL_em"]: r["FACETS_CNA_em"]
           for r in cn.numeric_call(df, table(spark, "cn_call_lookup", LOOKUP)).collect()}
    assert got == {"ccs_filter": 0, "ILLOGICAL": None, "GAIN": 1, "HOMDEL": -2, None: None, "no WGD;9;9": None}


def test_lookup_first_match_by_row_order(spark):
    got = {(r["WGD"], r["mcn"], r["lcn"]): (r["FACETS_CALL"], r["rows"])
           for r in cn.lookup_first_match(table(spark, "cn_call_lookup", LOOKUP)).collect()}
    assert got[("no WGD", 2, 1)] == ("GAIN", 2)
    assert got[("WGD", 2, 2)] == ("GAIN", 1)


def test_segment_gene_count_null_ends_group_together(spark):
    genes = table(spark, "gene_cna", [gene("A", 2, 1, seg=(0, None)), gene("B", 2, 1, seg=(0, None)),
                                      gene("C", 2, 1, seg=(0, 100))])
    got = {r["Hugo_Symbol"]: r["count"] for r in cn.segment_gene_count(genes).collect()}
    assert got == {"A": 2, "B": 2, "C": 1}



def test_filter_reason_lines(spark):
    rows = [
        ("AMP", "AMP", 5_000_000, "kept"),
        ("AMP", None, None, "undecided"),
        ("AMP (LOH)", "ccs_filter", 20_000_000, "long_segment"),
        ("HOMDEL", "ccs_filter", 10_000_000, "long_segment"),
        ("HOMDEL", "ccs_filter", 5_000_000, "many_genes"),
        ("HOMDEL", "ccs_filter", None, "many_genes"),
        ("AMP (BALANCED)", "ccs_filter", 5_000_000, "amp_not_supported"),
        ("DIPLOID", "DIPLOID", 5_000_000, None),
    ]
    df = spark.createDataFrame(
        [("B1", f"T{i}", ori, em, length) for i, (ori, em, length, _reason) in enumerate(rows)],
        "batch_id string, Tumor_Sample_Barcode string, FACETS_CALL_ori string, FACETS_CALL_em string, "
        "seg_len bigint")
    got = sorted((r["call"], r["reason"], r["genes"]) for r in cn.filter_reasons(df).collect())
    assert got == [("AMP", "kept", 1), ("AMP", "undecided", 1), ("AMP (BALANCED)", "amp_not_supported", 1),
                   ("AMP (LOH)", "long_segment", 1), ("HOMDEL", "long_segment", 1), ("HOMDEL", "many_genes", 2)]


# Interim diagnostics: (mutres, strandfilt2, LMQ, refbias, MQ, Tfill_Filt) ->
# (remove, strandfiltnew, removenew, strandtog). A missing tested value gives a missing flag.
DIAGNOSTIC_LINES = [
    (("rescue", None, None, None, None, None), ("ok", None, "ok", None)),
    (("not", None, "ok", "not", 60.0, False), (None, None, None, None)),
    (("not", "remove", "ok", "keep", 60.0, True), ("remove", "ok", "ok", "ok")),
    (("not", "remove", "ok", "keep", 30.0, True), ("remove", "ok", "ok", "remove")),
    (("not", "remove", "ok", "keep", None, True), ("remove", "ok", "ok", None)),
    (("not", "remove", "remove", "not", 60.0, False), ("remove", "remove", "remove", "ok")),
    (("not", "remove", "ok", None, 60.0, False), ("remove", None, None, None)),
    (("not", "ok", "remove", "not", 60.0, True), ("remove", "ok", "remove", "ok")),
    (("not", "ok", None, "not", 60.0, True), (None, "ok", None, "ok")),
    (("rescue", "remove", "remove", "not", 30.0, True), ("ok", "remove", "ok", "ok")),
    (("not", "remove", "ok", "not", 60.0, None), ("remove", "remove", "remove", None)),
    (("not", "ok", "ok", "keep", 10.0, None), ("ok", "ok", "ok", "ok")),
]


def test_diagnostic_lines(spark):
    df = spark.createDataFrame([inputs for inputs, _ in DIAGNOSTIC_LINES],
                               "mutres string, strandfilt2 string, LMQ string, refbias string, MQ double, "
                               "Tfill_Filt boolean")
    got = [tuple(r) for r in with_diagnostics(df).select("remove", "strandfiltnew", "removenew", "strandtog")
           .collect()]
    assert got == [want for _, want in DIAGNOSTIC_LINES]


def test_agreement_of_two_fits(spark):
    """Genes missing in either fit don't count; missing calls equal each other and are no events."""
    one = [("A", "AMP"), ("B", "HOMDEL"), ("C", None), ("D", "AMP (LOH)"), ("E", "HOMDEL"), ("F", "AMP")]
    two = [("A", "AMP (LOH)"), ("B", "HOMDEL"), ("C", None), ("D", "HOMDEL"), ("E", None), ("G", "AMP")]
    first = spark.createDataFrame([("b", "t", *r) for r in one], "batch_id string, Tumor_Sample_Barcode string, "
                                  "Hugo_Symbol string, FACETS_CALL_em string")
    second = spark.createDataFrame([("b", "t", n, *r) for n in ("n1", "n2") for r in two], "batch_id string, "
                                   "Tumor_Sample_Barcode string, normal string, Hugo_Symbol string, FACETS_CALL_em string")
    found = findings.call_agreement(first, second).orderBy("normal").collect()
    assert [tuple(r) for r in found] == [("b", "t", n, 5, 2, 4, 3, 2) for n in ("n1", "n2")]
