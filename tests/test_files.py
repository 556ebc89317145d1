"""Raw delivery files read into the input tables (all file contents are made up)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from oncosieve.operators import purity as pu
from oncosieve.operators.calls import current_calls
from oncosieve.plans.jobs import export_tsv
from oncosieve.sources import files
from oncosieve.sources.sinks import write_partitioned
from oncosieve.sources.tables import read_table


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


MAF = (
    "#version 2.4\n"
    "Hugo_Symbol\tChromosome\tStart_Position\tEnd_Position\tVariant_Type\tReference_Allele\t"
    "Tumor_Seq_Allele2\tTumor_Sample_Barcode\tMatched_Norm_Sample_Barcode\tt_depth\tt_alt_count\t"
    "TYPE\tset\thotspot_whitelist\tFILTER\tExtra_Note\n"
    "G1\t1\t100\t100\tSNP\tA\tC\ts_C_AAAAAA_T001_d\ts_C_AAAAAA_N001_d\t50\t10\tSNV\tVarDict\tTRUE\tPASS\t\"q\"\n"
    "G2\t1\t200\t200\tSNP\tA\tC\ts_C_AAAAAA_T001_d\ts_C_AAAAAA_N001_d\t0\t0\t\tNA\tFALSE\tPASS\tx\n"
    "G3\tX\t300\t300\tSNP\tG\tT\ts_C_AAAAAA_T001_d\ts_C_AAAAAA_N001_d\tNA\t1\tNA\tMuTect\tfalse\tlow_vaf\t\n"
)


def test_call_file_reader(spark, tmp_path):
    path = str(tmp_path / "mafs" / "Proj_1_A.muts.maf")
    write(path, MAF)
    calls = current_calls(files.read_call_files(spark, path)).orderBy("line_no").collect()
    assert [r["batch_id"] for r in calls] == ["Proj_1_A"] * 3
    assert [r["Start_Position"] for r in calls] == [100, 200, 300]
    assert [r["TYPE"] for r in calls] == ["SNV", "", None]
    assert [r["set"] for r in calls] == ["VarDict", None, "MuTect"]
    assert [r["hotspot_whitelist"] for r in calls] == [True, False, False]
    assert [r["t_depth"] for r in calls] == [50, 0, None]
    assert calls[1]["t_var_freq"] is None
    assert [r["Extra_Note"] for r in calls] == ['"q"', "x", ""]


def test_caller_record_reader(spark, tmp_path):
    path = str(tmp_path / "vcf" / "Proj_1_A" / "s_C_AAAAAA_T001_d.vardict.vcf")
    write(path, "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS\tN\n"
                "1\t100\t.\tA\tC\t50\tPASS\tTYPE=SNV;SOMATIC\tVD:ALD\t12:6,6\t0:0,0\n")
    rows = files.read_caller_records(spark, path).collect()
    assert len(rows) == 1 and rows[0]["batch_id"] == "Proj_1_A" and rows[0]["POS"] == 100
    assert rows[0]["SAMPLE"] == "12:6,6"


def test_pairing_and_reports(spark, tmp_path):
    pairing = str(tmp_path / "pairing" / "Proj_1_A_sample_pairing.txt")
    write(pairing, "s_C_AAAAAA_N001_d\ts_C_AAAAAA_T001_d\nna\ts_C_BBBBBB_T001_d\n"
                   "s_C_AAAAAA_N001_d\ts_C_AAAAAA_T001_d\n")
    pairs = pu.clean_pairs(files.read_pairing_files(spark, pairing)).collect()
    assert [(r["batch_id"], r["N"], r["T"]) for r in pairs] == [("Proj_1_A", "s_C_AAAAAA_N001_d",
                                                                 "s_C_AAAAAA_T001_d")]
    pair = "s_C_AAAAAA_T001_d__s_C_AAAAAA_N001_d"
    write(str(tmp_path / "fit" / "Proj_1_A" / pair / "run1" / f"{pair}.out"),
          "# Input = x\n# Purity =  0.42\n# Purity = 0.9\n")
    write(str(tmp_path / "fit" / "Proj_1_A" / pair / "run2" / f"{pair}.out"), "# Purity = 0.1\n")
    reports = files.read_fit_reports(spark, str(tmp_path / "fit" / "*" / "*" / "*" / "*.out"))
    row = pu.purity_by_pair(reports).first()
    assert (row["batch_id"], row["T"], row["N"], row["purity"]) == ("Proj_1_A", "s_C_AAAAAA_T001_d",
                                                                   "s_C_AAAAAA_N001_d", 0.42)
    assert abs(row["CFcut"] - 0.252) < 1e-12


def test_gene_tables(spark, tmp_path):
    genes = str(tmp_path / "Proj_1_A_genelevel_cna.txt")
    write(genes, "Tumor_Sample_Barcode\tHugo_Symbol\tchr\tseg.start\tseg.end\ttcn.em\tlcn.em\tcf.em\tWGD\t"
                 "FACETS_CALL\tFACETS_CNA\n"
                 "T1\tG1\t1\t0\t100\t2\tNA\t0.5\tno WGD\tDIPLOID\t0\n")
    row = files.read_gene_calls(spark, genes).first()
    assert (row["batch_id"], row["seg_end"], row["tcn_em"], row["lcn_em"], row["cf_em"]) == (
        "Proj_1_A", 100, 2, None, 0.5)
    lookup = str(tmp_path / "lookup.tsv")
    write(lookup, "WGD\tmcn\tlcn\tFACETS_CALL\tFACETS_CNA\nno WGD\t1\t1\tDIPLOID\t0\nno WGD\t1\t1\tOTHER\t9\n")
    rows = files.read_call_lookup(spark, lookup).orderBy("row_no").collect()
    assert [r["FACETS_CALL"] for r in rows] == ["DIPLOID", "OTHER"]
    annotation = str(tmp_path / "genes.json")
    write(annotation, json.dumps([{"hugoSymbol": "G1", "tsg": True}, {"hugoSymbol": "G2", "tsg": "FALSE"},
                                  {"hugoSymbol": "G3"}]))
    got = files.read_gene_annotation(spark, annotation).where(F.col("tsg")).collect()
    assert [r["hugoSymbol"] for r in got] == ["G1"]


def test_tsv_export_round_trip(spark, odd, workdir):
    genes = read_table(spark, odd, "gene_cna")
    write_partitioned(genes, f"{workdir}/genes", "batch_id")
    export_tsv(spark, f"{workdir}/genes", f"{workdir}/tsv")
    header = spark.read.option("sep", "\t").option("header", True).csv(f"{workdir}/tsv").columns
    assert {"seg.start", "seg.end", "tcn.em", "lcn.em", "cf.em"} <= set(header)
    back = files.read_gene_calls(spark, f"{workdir}/tsv").select(*genes.columns)
    assert back.count() == genes.count()
    assert back.exceptAll(genes).count() == 0
    assert genes.exceptAll(back).count() == 0


def test_each_call_file_is_read_by_its_own_header(spark, tmp_path):
    """Made-up files: names that differ in case only, another column order, and a missing FILTER."""
    write(str(tmp_path / "m" / "Proj_1.muts.maf"), "Hugo_Symbol\tStrand\tTumor_Sample_Barcode\tFILTER\tSTRAND\n"
          "G1\t+\tT1\tNA\t1\n")
    write(str(tmp_path / "m" / "Proj_2.muts.maf"), "Tumor_Sample_Barcode\tHugo_Symbol\tFILTER\nT2\tG2\t\n")
    rows = files.read_call_files(spark, str(tmp_path / "m"), required=("Tumor_Sample_Barcode",)).orderBy("batch_id").collect()
    assert [(r["Hugo_Symbol"], r["Tumor_Sample_Barcode"], r["FILTER"], r["Strand"]) for r in rows] == [
        ("G1", "T1", None, "+"), ("G2", "T2", "", None)]


def test_fillouts_with_delivered_names(spark, tmp_path):
    head = "Tumor_Sample_Barcode\tChromosome\tStart_Position\tReference_Allele\tTumor_Seq_Allele1"
    path = str(tmp_path / "P_1" / "tumor" / "a.fillout")
    write(path, f"{head}\tt_alt_count\tt_alt_count_forward\nT1.bam\t1\t5\tA\tC\t7\t3\n")
    row = files.read_fillouts(spark, path, "tumor").first()
    assert (row["altcount"], row["altcountFor"], row["batch_id"]) == (7, 3, "P_1")
    write(path, f"{head}\nT1.bam\t1\t5\tA\tC\n")
    with pytest.raises(ValueError, match="altcount"):
        files.read_fillouts(spark, path, "tumor")


def test_rows_that_begin_with_a_hash_stay_and_incomplete_files_are_refused(spark, tmp_path):
    """Made-up rows: a gene named like a comment, and a file that lost a column the filter needs."""
    lines = MAF.replace("G2\t", "#G2\t")
    write(str(tmp_path / "m" / "x_Proj_Proj_1.muts.maf"), "#one more\n" + lines)
    rows = files.read_call_files(spark, str(tmp_path / "m")).orderBy("line_no").collect()
    assert [r["Hugo_Symbol"] for r in rows] == ["G1", "#G2", "G3"]
    assert {r["batch_id"] for r in rows} == {"Proj_Proj_1"}
    write(str(tmp_path / "m" / "Proj_2.muts.maf"), lines.replace("FILTER", "Filtered"))
    with pytest.raises(ValueError, match="FILTER missing: .*Proj_2"):
        files.read_call_files(spark, str(tmp_path / "m"))


def count_file(**moved):
    """A made-up file of the counting tool: 42 columns, counts at their places under names of their own."""
    names = [f"x{i}" for i in range(1, 43)]
    names[:5] = ["Chromosome", "Tumor_Sample_Barcode", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele1"]
    names[33], names[41] = "t_alt_count", "t_alt_count_forward"
    values = ["1", "T1.bam", "7", "NA", "", *map(str, range(6, 43))]
    values[38] = "0.25"
    drop = moved.get("without")
    return "\n".join("\t".join(v for i, v in enumerate(row, 1) if i != drop) for row in (names, values)) + "\n"


def test_counts_by_place(spark, tmp_path):
    folder = tmp_path / "Proj_1" / "fillout"
    for role in ("tumor", "normal"):
        write(str(folder / f"T1.{role}.per_sample_output_fo.maf"), count_file())
    rows = files.read_count_files(spark, str(folder)).orderBy("sample_role").collect()
    assert [r["sample_role"] for r in rows] == ["normal", "tumor"]
    assert [rows[0][c] for c in ("refcount", "altcount", "totcount", "VF", "totcountFor", "refcountFor", "altcountFor")] == [
        33, 34, 38, 0.25, 40, 41, 42]
    assert [rows[0][c] for c in ("batch_id", "Tumor_Sample_Barcode", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele1")
            ] == ["Proj_1", "T1.bam", 7, None, ""]
    for lost in (33, 38, 42):
        write(str(folder / "T2.tumor.per_sample_output_fo.maf"), count_file(without=lost))
        with pytest.raises(ValueError, match="T2.tumor"):
            files.read_count_files(spark, str(folder))
