"""Copy-number queries over a folder of input tables: pairs, purity,
gene-level re-call and focal filter, and gene-level calls from segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncosieve.operators import copy_number as cn
from oncosieve.operators import gene_level as gl
from oncosieve.operators import purity as pu
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.tables import TableSet

CLEAN_PAIRS_CTE = """
cp AS (SELECT DISTINCT batch_id, N, T FROM sample_pairs WHERE N <> 'na' AND T <> 'na')"""

PURITY_CTE = """
rp AS (SELECT *, split_part(string_split(source_file, '/')[-3], '__', 1) AS T,
              regexp_extract(string_split(source_file, '/')[-3], '__(.*)$', 1) AS N
       FROM purity_reports),
rf AS (SELECT batch_id, T, N, min(source_file) AS first_file FROM rp GROUP BY ALL),
rl AS (SELECT rp.batch_id, rp.T, rp.N, arg_min(rp.line, rp.line_no) AS line
       FROM rp JOIN rf ON rp.batch_id = rf.batch_id AND rp.T = rf.T AND rp.N = rf.N
                      AND rp.source_file = rf.first_file
       WHERE contains(rp.line, 'Purity') GROUP BY ALL),
pp AS (SELECT rf.batch_id, rf.T, rf.N,
              nullif(TRY_CAST(regexp_replace(replace(rl.line, ' ', ''), '^#Purity=', '') AS DOUBLE),
                     'NaN'::DOUBLE) AS purity
       FROM rf LEFT JOIN rl ON rf.batch_id = rl.batch_id AND rf.T = rl.T AND rf.N = rl.N)"""

ELEVATED_CTE = """
segs AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode, chr, seg_start, seg_end, tcn_em - lcn_em AS mcn_em
         FROM gene_cna),
elev AS (SELECT batch_id, Tumor_Sample_Barcode,
                CASE WHEN bool_or(seg_end IS NULL OR seg_start IS NULL) THEN NULL
                     ELSE sum(CASE WHEN mcn_em >= 2 THEN seg_end - seg_start ELSE 0 END)::DOUBLE
                          / nullif(sum(seg_end - seg_start), 0) END AS frac
         FROM segs GROUP BY ALL)"""


def _cuts(tables: TableSet, t: Thresholds) -> DataFrame:
    return pu.purity_cut_by_tumor(tables.gene_cna, tables.sample_pairs, tables.purity_reports, t)


def clean_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tumor/normal pairs per batch without placeholder lines and repeats."""
    return pu.clean_pairs(TableSet(spark, folder).sample_pairs)


CLEAN_PAIRS_SQL = "SELECT DISTINCT batch_id, N, T FROM sample_pairs WHERE N <> 'na' AND T <> 'na'"


def purity_by_pair(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Purity and clonal-fraction cut of every fitted pair."""
    return pu.purity_by_pair(TableSet(spark, folder).purity_reports, t)


PURITY_BY_PAIR_SQL = "WITH" + PURITY_CTE + """
SELECT batch_id, T, N, purity, coalesce(0.6 * purity, 10.0) AS CFcut FROM pp"""


def cna_purity_cut_by_tumor(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Clonal-fraction cut for every tumor with gene calls."""
    return _cuts(TableSet(spark, folder), t)


CNA_PURITY_CUT_BY_TUMOR_SQL = "WITH" + PURITY_CTE + "," + CLEAN_PAIRS_CTE + """,
fit AS (SELECT cp.batch_id, cp.T, arg_min(coalesce(0.6 * pp.purity, 10.0), cp.N) AS cf
        FROM cp JOIN pp ON cp.batch_id = pp.batch_id AND cp.T = pp.T AND cp.N = pp.N GROUP BY ALL),
tum AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode FROM gene_cna)
SELECT tum.batch_id, tum.Tumor_Sample_Barcode, coalesce(fit.cf, 10.0) AS CFcut
FROM tum LEFT JOIN fit ON fit.batch_id = tum.batch_id AND fit.T = tum.Tumor_Sample_Barcode"""


def cna_elev_fraction(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per tumor: genome fraction with elevated major copy number."""
    return cn.elevated_fraction(TableSet(spark, folder).gene_cna, t)


CNA_ELEV_FRACTION_SQL = "WITH" + ELEVATED_CTE + "\nSELECT batch_id, Tumor_Sample_Barcode, frac FROM elev"


def cna_genome_doubling(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per tumor: re-called genome doubling and the given label."""
    return cn.genome_doubling(TableSet(spark, folder).gene_cna, t).select(
        "batch_id", "Tumor_Sample_Barcode", "WGD_em", "WGD_given")


CNA_GENOME_DOUBLING_SQL = "WITH" + ELEVATED_CTE + """
SELECT e.batch_id, e.Tumor_Sample_Barcode,
       CASE WHEN e.frac IS NULL THEN NULL WHEN e.frac > 0.5 THEN 'WGD' ELSE 'no WGD' END AS WGD_em,
       g.WGD_given
FROM elev e JOIN (SELECT batch_id, Tumor_Sample_Barcode, min(WGD) AS WGD_given FROM gene_cna GROUP BY ALL) g
  ON e.batch_id = g.batch_id AND e.Tumor_Sample_Barcode = g.Tumor_Sample_Barcode"""


def cna_segment_gene_count(spark: SparkSession, folder: str) -> DataFrame:
    """Genes on each gene's tumor segment."""
    return cn.segment_gene_count(TableSet(spark, folder).gene_cna).select(
        "batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol", "count")


CNA_SEGMENT_GENE_COUNT_SQL = """
SELECT batch_id, Tumor_Sample_Barcode, Hugo_Symbol,
       count(*) OVER (PARTITION BY batch_id, Tumor_Sample_Barcode, chr, seg_start, seg_end)::BIGINT AS "count"
FROM gene_cna"""


def cna_call_lookup_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each copy-number state of the lookup resolved to its first listed call."""
    return cn.lookup_first_match(TableSet(spark, folder).cn_call_lookup)


CNA_CALL_LOOKUP_FIRST_MATCH_SQL = """
SELECT WGD, mcn, lcn, arg_min(FACETS_CALL, row_no) AS FACETS_CALL, arg_min(FACETS_CNA, row_no) AS FACETS_CNA,
       count(*)::BIGINT AS "rows"
FROM cn_call_lookup GROUP BY ALL"""


def cna_recall(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Re-call of every gene row through the state lookup."""
    tables = TableSet(spark, folder)
    return cn.recall(tables.gene_cna, tables.cn_call_lookup, t).select(
        "batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol", "emtag", "FACETS_CALL_em")


RECALL_CTE = ELEVATED_CTE + """,
w AS (SELECT batch_id, Tumor_Sample_Barcode, frac,
             CASE WHEN frac IS NULL THEN NULL WHEN frac > 0.5 THEN 'WGD' ELSE 'no WGD' END AS WGD_em FROM elev),
lu AS (SELECT WGD, mcn, lcn, arg_min(FACETS_CALL, row_no) AS lu_call FROM cn_call_lookup GROUP BY ALL),
g AS (SELECT x.*, w.WGD_em, w.frac, x.tcn_em - x.lcn_em AS mcn_em
      FROM gene_cna x LEFT JOIN w ON x.batch_id = w.batch_id AND x.Tumor_Sample_Barcode = w.Tumor_Sample_Barcode),
e AS (SELECT g.*, g.WGD_em || ';' || g.mcn_em::VARCHAR || ';' || g.lcn_em::VARCHAR AS emtag, lu.lu_call
      FROM g LEFT JOIN lu ON lu.WGD = g.WGD_em AND lu.mcn = g.mcn_em AND lu.lcn = g.lcn_em),
rc AS (
  SELECT e.*,
         CASE WHEN tcn_em IS NULL THEN NULL
              WHEN tcn_em >= 6 THEN 'AMP'
              WHEN lcn_em IS NOT NULL AND (coalesce(lu_call, emtag) IS NULL
                   OR coalesce(lu_call, emtag) NOT IN (SELECT FACETS_CALL FROM cn_call_lookup)) THEN 'ILLOGICAL'
              ELSE coalesce(lu_call, emtag) END AS FACETS_CALL_em
  FROM e)"""

CNA_RECALL_SQL = "WITH" + RECALL_CTE + """
SELECT batch_id, Tumor_Sample_Barcode, Hugo_Symbol, emtag, FACETS_CALL_em FROM rc"""

# The whole filter chain: re-call, genes per segment, clonal-fraction cut,
# focal filter and numeric code, one row per gene row.
FILTER_CTE = RECALL_CTE + "," + PURITY_CTE + "," + CLEAN_PAIRS_CTE + """,
fit AS (SELECT cp.batch_id, cp.T, arg_min(coalesce(0.6 * pp.purity, 10.0), cp.N) AS cf
        FROM cp JOIN pp ON cp.batch_id = pp.batch_id AND cp.T = pp.T AND cp.N = pp.N GROUP BY ALL),
tested AS (
  SELECT rc.*, rc.seg_end - rc.seg_start AS seg_len, coalesce(fit.cf, 10.0) AS CFcut,
         count(*) OVER (PARTITION BY rc.batch_id, rc.Tumor_Sample_Barcode, rc.chr, rc.seg_start, rc.seg_end)
           AS n_genes
  FROM rc LEFT JOIN fit ON fit.batch_id = rc.batch_id AND fit.T = rc.Tumor_Sample_Barcode),
kept AS (
  SELECT *,
         FACETS_CALL_em IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)') AND seg_len < 10000000
           AND (tcn_em > 8 OR n_genes <= 10 OR cf_em > CFcut) AS amp_keep,
         FACETS_CALL_em = 'HOMDEL' AND seg_len < 10000000 AND n_genes <= 10 AS homdel_keep
  FROM tested),
filtered AS (
  SELECT *,
         CASE WHEN FACETS_CALL_em IS NULL
                   OR FACETS_CALL_em NOT IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)', 'HOMDEL') THEN FACETS_CALL_em
              WHEN amp_keep IS NULL THEN NULL
              WHEN amp_keep THEN FACETS_CALL_em
              WHEN homdel_keep IS NULL THEN NULL
              WHEN homdel_keep THEN FACETS_CALL_em
              ELSE 'ccs_filter' END AS call_filtered
  FROM kept),
numbered AS (
  SELECT f.*,
         CASE WHEN f.call_filtered = 'ccs_filter' THEN 0
              WHEN f.call_filtered = 'ILLOGICAL' THEN NULL
              ELSE n.cna END::INTEGER AS FACETS_CNA_em
  FROM filtered f
  LEFT JOIN (SELECT FACETS_CALL, arg_min(FACETS_CNA, row_no) AS cna FROM cn_call_lookup GROUP BY ALL) n
    ON n.FACETS_CALL = f.call_filtered)"""


def _filtered(spark: SparkSession, folder: str, t: Thresholds) -> tuple[TableSet, DataFrame]:
    tables = TableSet(spark, folder)
    cuts = pu.fitted_cuts(tables.sample_pairs, tables.purity_reports, t)
    return tables, cn.filter_gene_calls(tables.gene_cna, tables.cn_call_lookup, cuts, t)


def cna_focal_filter(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per gene row: the re-call before and after the focal filter, with the tested values."""
    _, out = _filtered(spark, folder, t)
    return out.select("batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol", "chr", "seg_start", "seg_end",
                      "seg_len", "count", "tcn_em", "lcn_em", "cf_em", "CFcut", "FACETS_CALL_ori",
                      "FACETS_CALL_em")


CNA_FOCAL_FILTER_SQL = "WITH" + FILTER_CTE + """
SELECT batch_id, Tumor_Sample_Barcode, Hugo_Symbol, chr, seg_start, seg_end, seg_len, n_genes AS "count",
       tcn_em, lcn_em, cf_em, CFcut, FACETS_CALL_em AS FACETS_CALL_ori, call_filtered AS FACETS_CALL_em
FROM numbered"""


def cna_numeric_call(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per gene row: the filtered call and its numeric code."""
    _, out = _filtered(spark, folder, t)
    return out.select("batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol", "FACETS_CALL_em", "FACETS_CNA_em")


CNA_NUMERIC_CALL_SQL = "WITH" + FILTER_CTE + """
SELECT batch_id, Tumor_Sample_Barcode, Hugo_Symbol, call_filtered AS FACETS_CALL_em, FACETS_CNA_em
FROM numbered"""


def cna_tsg_review(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Filtered deep deletions of tumor-suppressor genes for manual review, all working columns."""
    tables, out = _filtered(spark, folder, t)
    return cn.tsg_review(out, tables.gene_annotation, t)


CNA_TSG_REVIEW_SQL = "WITH" + FILTER_CTE + """
SELECT Tumor_Sample_Barcode, Hugo_Symbol, chr, seg_start, seg_end, tcn, lcn, tcn_em, lcn_em, mcn, cf_em,
       frac_elev_major_cn, WGD, FACETS_CALL, FACETS_CNA, batch_id,
       WGD_em, frac, mcn_em, emtag, seg_len, n_genes AS "count", CFcut, FACETS_CALL_em AS FACETS_CALL_ori,
       call_filtered AS FACETS_CALL_em, FACETS_CNA_em
FROM numbered
WHERE call_filtered = 'ccs_filter' AND FACETS_CALL_em = 'HOMDEL' AND seg_len < 25000000
  AND Hugo_Symbol IN (SELECT hugoSymbol FROM gene_annotation WHERE tsg)"""


def cna_filtered_genes(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Final filtered gene table."""
    tables, out = _filtered(spark, folder, t)
    return cn.final_gene_table(out, tables.gene_cna.columns)


CNA_FILTERED_GENES_SQL = "WITH" + FILTER_CTE + """
SELECT Tumor_Sample_Barcode, Hugo_Symbol, chr, seg_start, seg_end, tcn, lcn, tcn_em, lcn_em, cf_em,
       frac_elev_major_cn, WGD, batch_id, FACETS_CNA_em AS FACETS_CNA, call_filtered AS FACETS_CALL
FROM numbered"""


def cna_call_changes(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch: original call against new filtered call."""
    _, out = _filtered(spark, folder, t)
    return cn.call_changes(out)


CNA_CALL_CHANGES_SQL = "WITH" + FILTER_CTE + """
SELECT batch_id, FACETS_CALL AS FACETS_CALL_original, call_filtered AS FACETS_CALL_filtered,
       count(*)::BIGINT AS genes
FROM numbered GROUP BY ALL"""


def cna_filter_reasons(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch and pre-filter call: amplifications and deep deletions kept,
    undecided, or filtered by the first focal test they failed."""
    _, out = _filtered(spark, folder, t)
    return cn.filter_reasons(out, t)


CNA_FILTER_REASONS_SQL = "WITH" + FILTER_CTE + """
SELECT batch_id, FACETS_CALL_em AS "call",
       CASE WHEN call_filtered IS NULL THEN 'undecided'
            WHEN call_filtered <> 'ccs_filter' THEN 'kept'
            WHEN coalesce(seg_len >= 10000000, FALSE) THEN 'long_segment'
            WHEN FACETS_CALL_em = 'HOMDEL' THEN 'many_genes'
            ELSE 'amp_not_supported' END AS reason,
       count(*)::BIGINT AS genes, count(DISTINCT Tumor_Sample_Barcode)::BIGINT AS tumors
FROM numbered
WHERE FACETS_CALL_em IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)', 'HOMDEL')
GROUP BY ALL"""


def cna_call_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: genes and tumors by incoming call and genome-doubling label."""
    return cn.call_distribution(TableSet(spark, folder).gene_cna)


CNA_CALL_DISTRIBUTION_SQL = """
SELECT batch_id, WGD, FACETS_CALL, count(*)::BIGINT AS n, count(DISTINCT Tumor_Sample_Barcode)::BIGINT AS tumors
FROM gene_cna GROUP BY ALL"""


def tumor_suppressor_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tumor-suppressor symbols of the gene list."""
    return cn.tumor_suppressors(TableSet(spark, folder).gene_annotation)


TUMOR_SUPPRESSOR_SYMBOLS_SQL = "SELECT DISTINCT hugoSymbol FROM gene_annotation WHERE tsg"


def first_fit_run(spark: SparkSession, folder: str) -> DataFrame:
    """First fit run's segment file per pair."""
    return gl.first_fit_run(TableSet(spark, folder).cn_segments)


FIRST_FIT_RUN_SQL = """
WITH f AS (SELECT batch_id, sample, source_file, count(*) AS n FROM cn_segments GROUP BY ALL)
SELECT batch_id, sample, min(source_file) AS source_file, count(*)::BIGINT AS runs,
       arg_min(n, source_file)::BIGINT AS segments
FROM f GROUP BY ALL"""


def gene_level_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Best-overlapping first-run segment of each target gene for each listed pair."""
    tables = TableSet(spark, folder)
    return gl.gene_level_calls(tables.cn_segments, tables.gene_targets, tables.sample_pairs)


GENE_LEVEL_CALLS_SQL = "WITH" + CLEAN_PAIRS_CTE + """,
fr AS (SELECT batch_id, sample, min(source_file) AS first_file FROM cn_segments GROUP BY ALL),
s AS (SELECT c.*, cp.T, cp.N FROM cn_segments c
      JOIN fr ON c.batch_id = fr.batch_id AND c.sample = fr.sample AND c.source_file = fr.first_file
      JOIN cp ON cp.batch_id = c.batch_id AND c.sample = cp.T || '__' || cp.N),
h AS (SELECT s.*, g.Hugo_Symbol,
             least(g.gene_end, s.seg_end) - greatest(g.gene_start, s.seg_start) + 1 AS ov
      FROM s JOIN gene_targets g ON g.chr = s.chr AND g.gene_start <= s.seg_end AND g.gene_end >= s.seg_start),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, T, N, Hugo_Symbol ORDER BY ov DESC, seg_start) AS rn
      FROM h)
SELECT batch_id, T AS Tumor_Sample_Barcode, N AS normal, Hugo_Symbol, chr, seg_start, seg_end,
       tcn_em, lcn_em, cf_em
FROM r WHERE rn = 1"""

# The filter chain over gene-level calls. A pair takes the tumor's place: its barcodes, joined, stand for
# the tumor in the gene rows, in the pairing lines and in the folder names of the fit reports.
FILTERED_PAIRS_SQL = "WITH pair_genes AS (" + GENE_LEVEL_CALLS_SQL + """),
gene_cna AS (SELECT * REPLACE (Tumor_Sample_Barcode || '||' || normal AS Tumor_Sample_Barcode) FROM pair_genes),
sample_pairs AS (SELECT batch_id, N, T || '||' || N AS T FROM main.sample_pairs WHERE N <> 'na' AND T <> 'na'),
purity_reports AS (
  SELECT * REPLACE (regexp_replace(source_file, '([^/]+?)__([^/]+)(/[^/]+/[^/]+)$', '\\1||\\2__\\2\\3') AS source_file)
  FROM main.purity_reports),""" + FILTER_CTE + """
SELECT batch_id, split_part(Tumor_Sample_Barcode, '||', 1) AS Tumor_Sample_Barcode, normal, Hugo_Symbol,
       call_filtered AS FACETS_CALL, FACETS_CNA_em AS FACETS_CNA
FROM numbered"""
