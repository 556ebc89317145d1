"""Queries over what the mutation and copy-number filters leave over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncosieve.operators import copy_number as cn
from oncosieve.operators import findings, gene_level, pooled
from oncosieve.operators import purity as pu
from oncosieve.operators import verdicts as verdict_ops
from oncosieve.operators.calls import current_calls
from oncosieve.plans.copy_number import FILTER_CTE, FILTERED_PAIRS_SQL, PURITY_CTE
from oncosieve.plans.sql_parts import (
    CURRENT_CALLS_CTE, FIRST_FILLOUTS_CTE, FIRST_VERDICT_CTE, FLAGS_CTE, SECOND_ONLY_CTE, TAGGED_CTE,
)
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.tables import TableSet


def _judged(tables: TableSet, t: Thresholds) -> tuple[DataFrame, DataFrame]:
    """Current calls, and the distinct (batch, var_tag) that the filter removes."""
    current = current_calls(tables.mutation_calls)
    return current, verdict_ops.removed_tags(
        verdict_ops.first_caller_verdict(current, tables.vcf_records, tables.allele_fillouts, t),
        verdict_ops.second_caller_only_verdicts(current, tables.allele_fillouts, t))


_TAG = """Tumor_Sample_Barcode || ':' || Chromosome || ':' || Start_Position || ':' || End_Position || ':' ||
       Reference_Allele || ':' || Tumor_Seq_Allele2"""
_KEPT = "WITH" + CURRENT_CALLS_CTE + "," + FLAGS_CTE + "," + FIRST_FILLOUTS_CTE + "," + FIRST_VERDICT_CTE + "," + \
    SECOND_ONLY_CTE + "," + TAGGED_CTE + f""",
passing AS (SELECT *, {_TAG} AS var_tag FROM cur WHERE "FILTER" = 'PASS'),
kept AS (SELECT * FROM passing p WHERE NOT EXISTS (
  SELECT 1 FROM removed r WHERE r.batch_id = p.batch_id AND r.var_tag = p.var_tag))"""


def mutation_review_candidates(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Passing calls that only this filter removes, for review in a genome viewer."""
    return findings.review_candidates(*_judged(TableSet(spark, folder), t))


MUTATION_REVIEW_CANDIDATES_SQL = _KEPT + """
SELECT DISTINCT p.batch_id, p.var_tag, p.Variant_Type, p.t_alt_count, p.t_depth
FROM passing p JOIN removed r ON r.batch_id = p.batch_id AND r.var_tag = p.var_tag"""


def two_hit_suppressors(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Tumor-suppressor genes with a kept mutation and a lost minor copy in one tumor."""
    tables = TableSet(spark, folder)
    return findings.two_hit_suppressors(
        findings.kept_calls(*_judged(tables, t)), tables.gene_cna, tables.gene_annotation).select(
        "batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol", "var_tag", "Variant_Classification", "tcn_em")


TWO_HIT_SUPPRESSORS_SQL = _KEPT + """
SELECT DISTINCT k.batch_id, k.Tumor_Sample_Barcode, k.Hugo_Symbol, k.var_tag, k.Variant_Classification, g.tcn_em
FROM kept k JOIN gene_cna g ON g.batch_id = k.batch_id AND g.Tumor_Sample_Barcode = k.Tumor_Sample_Barcode
 AND g.Hugo_Symbol = k.Hugo_Symbol AND g.lcn_em = 0
WHERE k.Hugo_Symbol IN (SELECT hugoSymbol FROM gene_annotation WHERE tsg)"""


def cohort_gene_alterations(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per gene: tumors of the whole cohort with an alteration that survived the filters."""
    tables = TableSet(spark, folder)
    current, removed = _judged(tables, t)
    cuts = pu.fitted_cuts(tables.sample_pairs, tables.purity_reports, t)
    genes = cn.filter_gene_calls(tables.gene_cna, tables.cn_call_lookup, cuts, t)
    return findings.gene_alterations(current, findings.kept_calls(current, removed), genes)


COHORT_GENE_ALTERATIONS_SQL = _KEPT + """,
genes AS (WITH""" + FILTER_CTE + """ SELECT * FROM numbered),
events AS (
  SELECT Hugo_Symbol, Tumor_Sample_Barcode AS tumor, 'none' AS kind FROM cur
  UNION SELECT Hugo_Symbol, Tumor_Sample_Barcode, 'mutated' FROM kept
  UNION SELECT Hugo_Symbol, Tumor_Sample_Barcode,
               CASE WHEN call_filtered IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)') THEN 'amplified'
                    WHEN call_filtered = 'HOMDEL' THEN 'deleted' ELSE 'none' END FROM genes)
SELECT Hugo_Symbol, count(DISTINCT tumor) FILTER (WHERE kind = 'mutated') AS mutated,
       count(DISTINCT tumor) FILTER (WHERE kind = 'amplified') AS amplified,
       count(DISTINCT tumor) FILTER (WHERE kind = 'deleted') AS deleted,
       count(DISTINCT tumor) FILTER (WHERE kind <> 'none') AS altered,
       count(DISTINCT tumor) FILTER (WHERE kind <> 'none') / (SELECT count(DISTINCT tumor) FROM events) AS share
FROM events WHERE Hugo_Symbol IS NOT NULL GROUP BY Hugo_Symbol"""


def patient_shared_mutations(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per patient and called allele: in how many tumors it was called, or missed although reads show it."""
    tables = TableSet(spark, folder)
    return findings.patient_shared_mutations(current_calls(tables.mutation_calls), tables.allele_fillouts, t)


PATIENT_SHARED_MUTATIONS_SQL = "WITH" + CURRENT_CALLS_CTE + "," + FIRST_FILLOUTS_CTE + """,
calls AS (SELECT *, substr(Tumor_Sample_Barcode, 1, 10) AS patient FROM cur),
sites AS (SELECT DISTINCT batch_id, patient, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2
          FROM calls),
samples AS (
  SELECT DISTINCT batch_id, patient, Tumor_Sample_Barcode AS sample, 'tumor' AS sample_role FROM calls
  UNION SELECT DISTINCT batch_id, patient, Matched_Norm_Sample_Barcode, 'normal' FROM calls),
called AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode AS sample, Chromosome, Start_Position, Reference_Allele,
                  Tumor_Seq_Allele2, true AS yes FROM calls),
listed AS (
  SELECT s.*, p.sample, p.sample_role, p.sample_role = 'tumor' AS tumor,
         coalesce(c.yes, false) AS has_call, f.barcode IS NOT NULL AS has_reads, f.altcount
  FROM sites s JOIN samples p ON p.batch_id = s.batch_id AND p.patient = s.patient AND p.sample IS NOT NULL
  LEFT JOIN called c ON c.batch_id = s.batch_id AND c.sample = p.sample AND p.sample_role = 'tumor'
    AND c.Chromosome IS NOT DISTINCT FROM s.Chromosome AND c.Start_Position IS NOT DISTINCT FROM s.Start_Position
    AND c.Reference_Allele IS NOT DISTINCT FROM s.Reference_Allele
    AND c.Tumor_Seq_Allele2 IS NOT DISTINCT FROM s.Tumor_Seq_Allele2
  LEFT JOIN ff f ON f.batch_id = s.batch_id AND f.barcode = p.sample AND f.sample_role = p.sample_role
    AND f.Chromosome = s.Chromosome AND f.Start_Position = s.Start_Position
    AND f.Reference_Allele = s.Reference_Allele AND f.Tumor_Seq_Allele1 = s.Tumor_Seq_Allele2)
SELECT batch_id, patient, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2,
       count(*) FILTER (WHERE tumor) AS tumors, count(*) FILTER (WHERE tumor AND has_call) AS called,
       count(*) FILTER (WHERE tumor AND NOT has_call AND altcount > 0) AS seen,
       count(*) FILTER (WHERE tumor AND NOT has_call AND NOT has_reads) AS uncounted,
       count(*) FILTER (WHERE NOT tumor AND altcount > 3) AS normals_over3
FROM listed GROUP BY ALL"""


def pooled_file_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batches that claim each caller and fit file when all batches share one folder."""
    tables = TableSet(spark, folder)
    return (pooled.caller_file_batches(current_calls(tables.mutation_calls), tables.vcf_records)
            .union(pooled.fit_file_batches(tables.sample_pairs, tables.purity_reports, "purity"))
            .union(pooled.fit_file_batches(tables.sample_pairs, tables.cn_segments, "segments")))


POOLED_FILE_BATCHES_SQL = "WITH" + CURRENT_CALLS_CTE + """,
files AS (
  SELECT CASE WHEN source_file LIKE '%.vardict.vcf' THEN 'first' WHEN source_file LIKE '%.mutect.vcf' THEN 'second' END
           AS kind, source_file, count(*) AS lines FROM vcf_records GROUP BY source_file
  UNION ALL SELECT 'purity', source_file, count(*) FROM purity_reports GROUP BY source_file
  UNION ALL SELECT 'segments', source_file, count(*) FROM cn_segments GROUP BY source_file),
claims AS (
  SELECT DISTINCT batch_id, Tumor_Sample_Barcode AS owner FROM cur
  UNION SELECT batch_id, T || '__' || N FROM sample_pairs WHERE N <> 'na' AND T <> 'na')
SELECT f.kind, f.source_file, c.batch_id, f.lines
FROM files f LEFT JOIN claims c ON c.batch_id IS NOT NULL AND c.owner =
  CASE WHEN f.kind IN ('first', 'second') THEN split_part(split_part(f.source_file, '/', -1), '.', 1)
       ELSE split_part(f.source_file, '/', -3) END
WHERE f.kind IS NOT NULL AND f.source_file IS NOT NULL"""


def mutation_copy_numbers(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Copy number, purity and mutated copies per tumor cell of every mutation that survived the filter."""
    tables = TableSet(spark, folder)
    return findings.mutation_copies(findings.kept_calls(*_judged(tables, t)), tables.cn_segments,
                                    pu.purity_by_pair(tables.purity_reports, t))


MUTATION_COPY_NUMBERS_SQL = _KEPT + "," + PURITY_CTE + """,
fr AS (SELECT batch_id, sample, min(source_file) AS first_file FROM cn_segments GROUP BY ALL),
seg AS (SELECT c.* FROM cn_segments c JOIN fr ON c.batch_id = fr.batch_id AND c.sample = fr.sample AND c.source_file = fr.first_file)
SELECT DISTINCT k.batch_id, k.var_tag, k.Matched_Norm_Sample_Barcode, k.t_alt_count, k.t_depth, s.tcn_em, s.lcn_em, pp.purity,
       k.t_alt_count::DOUBLE / nullif(k.t_depth, 0) * ((pp.purity * s.tcn_em + 2 * (1 - pp.purity)) / nullif(pp.purity, 0))
         AS mutation_copies
FROM kept k
LEFT JOIN seg s ON s.batch_id = k.batch_id AND s.sample = k.Tumor_Sample_Barcode || '__' || k.Matched_Norm_Sample_Barcode
 AND s.chr = k.Chromosome AND k.Start_Position BETWEEN s.seg_start AND s.seg_end
LEFT JOIN pp ON pp.batch_id = k.batch_id AND pp.T = k.Tumor_Sample_Barcode AND pp.N = k.Matched_Norm_Sample_Barcode"""


def normal_panel_artifacts(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Surviving calls whose allele also shows in the normals of other patients, as artifacts do."""
    tables = TableSet(spark, folder)
    return findings.seen_in_other_normals(findings.kept_calls(*_judged(tables, t)), tables.allele_fillouts, t)


NORMAL_PANEL_ARTIFACTS_SQL = _KEPT + """
SELECT k.batch_id, k.var_tag, count(DISTINCT substr(f.barcode, 1, 10))::BIGINT AS counted,
       (count(DISTINCT substr(f.barcode, 1, 10)) FILTER (WHERE f.altcount > 3))::BIGINT AS shown
FROM kept k JOIN ff f ON f.sample_role = 'normal' AND f.Chromosome = k.Chromosome AND f.Start_Position = k.Start_Position
 AND f.Reference_Allele = k.Reference_Allele AND f.Tumor_Seq_Allele1 = k.Tumor_Seq_Allele2
 AND substr(f.barcode, 1, 10) <> substr(k.Tumor_Sample_Barcode, 1, 10)
WHERE NOT k.hotspot_whitelist GROUP BY ALL
HAVING count(*) FILTER (WHERE f.altcount > 3) > 0"""


def copy_number_agreement(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """How far the given gene calls and those from fitted segments agree after the focal filter, pair by pair."""
    tables = TableSet(spark, folder)
    cuts = pu.fitted_cuts(tables.sample_pairs, tables.purity_reports, t)
    first = cn.filter_gene_calls(tables.gene_cna, tables.cn_call_lookup, cuts, t)
    genes = gene_level.gene_level_calls(tables.cn_segments, tables.gene_targets, tables.sample_pairs)
    second = cn.filter_pair_calls(genes, tables.cn_call_lookup, pu.purity_by_pair(tables.purity_reports, t), t)
    return findings.call_agreement(first, second)


COPY_NUMBER_AGREEMENT_SQL = "WITH one AS (WITH" + FILTER_CTE + """ SELECT * FROM numbered),
two AS (""" + FILTERED_PAIRS_SQL + """),
compared AS (
  SELECT two.batch_id, two.Tumor_Sample_Barcode, two.normal, one.call_filtered AS a, two.FACETS_CALL AS b,
         CASE WHEN a IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)') THEN 'up' WHEN a = 'HOMDEL' THEN 'down' END AS event_a,
         CASE WHEN b IN ('AMP', 'AMP (LOH)', 'AMP (BALANCED)') THEN 'up' WHEN b = 'HOMDEL' THEN 'down' END AS event_b
  FROM one JOIN two ON one.batch_id = two.batch_id AND one.Tumor_Sample_Barcode = two.Tumor_Sample_Barcode
   AND one.Hugo_Symbol = two.Hugo_Symbol)
SELECT batch_id, Tumor_Sample_Barcode, normal, count(*) AS genes, count(*) FILTER (WHERE a IS NOT DISTINCT FROM b) AS same,
       count(event_a) AS events_first, count(event_b) AS events_second, count(*) FILTER (WHERE event_a = event_b) AS events_both
FROM compared GROUP BY ALL"""
