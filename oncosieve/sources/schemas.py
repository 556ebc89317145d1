"""Declared schemas of the input tables (DDL), so reads never infer types."""

from __future__ import annotations

SCHEMAS = {
    "mutation_calls": (
        "Hugo_Symbol string, Chromosome string, Start_Position bigint, End_Position bigint, "
        "Variant_Classification string, Variant_Type string, Reference_Allele string, "
        "Tumor_Seq_Allele1 string, Tumor_Seq_Allele2 string, Tumor_Sample_Barcode string, "
        "Matched_Norm_Sample_Barcode string, HGVSp_Short string, t_depth bigint, t_ref_count bigint, "
        "t_alt_count bigint, n_depth bigint, n_alt_count bigint, all_effects string, TYPE string, "
        "`set` string, hotspot_whitelist boolean, FILTER string, batch_id string, source_file string, "
        "line_no bigint, file_time timestamp"),
    "vcf_records": (
        "CHROM string, POS bigint, ID string, REF string, ALT string, QUAL string, FILTER string, "
        "INFO string, FORMAT string, SAMPLE string, NORMAL string, batch_id string, source_file string, "
        "line_no bigint, file_time timestamp"),
    "allele_fillouts": (
        "Tumor_Sample_Barcode string, Chromosome string, Start_Position bigint, Reference_Allele string, "
        "Tumor_Seq_Allele1 string, refcount bigint, altcount bigint, totcount bigint, VF double, "
        "totcountFor bigint, refcountFor bigint, altcountFor bigint, sample_role string, batch_id string, "
        "source_file string, line_no bigint, file_time timestamp"),
    "read_observations": (
        "sample string, chr string, pos bigint, ref string, alt string, ref_seen boolean, alt_seen boolean, "
        "is_forward boolean, mapq int, batch_id string"),
    "sample_pairs": "N string, T string, batch_id string, source_file string, line_no bigint",
    "purity_reports": "line string, batch_id string, source_file string, line_no bigint",
    "cn_segments": (
        "sample string, chr string, seg_start bigint, seg_end bigint, num_mark int, tcn_em int, lcn_em int, "
        "cf_em double, batch_id string, source_file string"),
    "gene_cna": (
        "Tumor_Sample_Barcode string, Hugo_Symbol string, chr string, seg_start bigint, seg_end bigint, "
        "tcn int, lcn int, tcn_em int, lcn_em int, mcn int, cf_em double, frac_elev_major_cn double, "
        "WGD string, FACETS_CALL string, FACETS_CNA int, batch_id string"),
    "cn_call_lookup": "row_no bigint, WGD string, mcn int, lcn int, FACETS_CALL string, FACETS_CNA int",
    "gene_annotation": "hugoSymbol string, tsg boolean",
    "gene_targets": "Hugo_Symbol string, chr string, gene_start bigint, gene_end bigint",
}
