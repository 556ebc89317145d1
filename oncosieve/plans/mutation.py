"""Mutation post-filter queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.operators import calls as calls_ops
from oncosieve.operators import fillouts as fill_ops
from oncosieve.operators import records as rec_ops
from oncosieve.operators import verdicts as verdict_ops
from oncosieve.operators.flags import with_record_flags
from oncosieve.plans.sql_parts import (
    CURRENT_CALLS_CTE, FIRST_FILLOUTS_CTE, FIRST_VERDICT_CTE, FLAGS_CTE, RECORDS_CTE, SECOND_ONLY_CTE,
    TAGGED_CTE,
)
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.tables import TableSet


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.current_calls(TableSet(spark, folder).mutation_calls)


def current_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned current call table."""
    return _current(spark, folder).select(
        "batch_id", "source_file", "line_no", "Tumor_Sample_Barcode", "Chromosome", "Start_Position",
        "Variant_Type", "TYPE", "set", "FILTER", "t_alt_count", "t_depth", "t_var_freq")


CURRENT_CALLS_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT batch_id, source_file, line_no, Tumor_Sample_Barcode, Chromosome, Start_Position, Variant_Type,
       "TYPE", "set", "FILTER", t_alt_count, t_depth,
       t_alt_count::DOUBLE / nullif(t_depth, 0) AS t_var_freq
FROM cur"""


def calls_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tumor/normal pairs per batch with their current call count."""
    return calls_ops.calls_distinct_pairs(_current(spark, folder))


CALLS_DISTINCT_PAIRS_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT batch_id, Tumor_Sample_Barcode, Matched_Norm_Sample_Barcode, count(*)::BIGINT AS calls
FROM cur GROUP BY ALL"""


def patient_site_lists(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Every sample of every patient at every call site of that patient."""
    return fill_ops.patient_site_lists(_current(spark, folder), t)


PATIENT_SITE_LISTS_SQL = "WITH" + CURRENT_CALLS_CTE + """,
sites AS (SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient, Chromosome,
                 Start_Position, Reference_Allele, Tumor_Seq_Allele2 FROM cur),
samples AS (
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient,
         Tumor_Sample_Barcode AS sample, 'tumor' AS sample_role FROM cur
  UNION
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10), Matched_Norm_Sample_Barcode, 'normal' FROM cur)
SELECT s.batch_id, s.patient, p.sample, p.sample_role, s.Chromosome, s.Start_Position,
       s.Reference_Allele, s.Tumor_Seq_Allele2
FROM sites s JOIN samples p ON s.batch_id = p.batch_id AND s.patient = p.patient"""


def allele_fillout_counts(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Read counts for every sample and patient site from the read observations."""
    tables = TableSet(spark, folder)
    sites = fill_ops.patient_site_lists(calls_ops.current_calls(tables.mutation_calls), t)
    return fill_ops.allele_fillout_counts(sites, tables.read_observations)


ALLELE_FILLOUT_COUNTS_SQL = "WITH" + CURRENT_CALLS_CTE + """,
sites AS (SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient, Chromosome,
                 Start_Position, Reference_Allele, Tumor_Seq_Allele2 FROM cur),
samples AS (
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient, Tumor_Sample_Barcode AS sample FROM cur
  UNION
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10), Matched_Norm_Sample_Barcode FROM cur),
lists AS (SELECT s.batch_id, p.sample, s.Chromosome AS chr, s.Start_Position AS pos,
                 s.Reference_Allele AS ref, s.Tumor_Seq_Allele2 AS alt
          FROM sites s JOIN samples p USING (batch_id, patient))
SELECT l.batch_id, l.sample, l.chr, l.pos, l.ref, l.alt,
       count(o.sample)::BIGINT AS totcount,
       count(*) FILTER (WHERE o.ref_seen)::BIGINT AS refcount,
       count(*) FILTER (WHERE o.alt_seen)::BIGINT AS altcount,
       count(*) FILTER (WHERE o.is_forward)::BIGINT AS totcountFor,
       count(*) FILTER (WHERE o.ref_seen AND o.is_forward)::BIGINT AS refcountFor,
       count(*) FILTER (WHERE o.alt_seen AND o.is_forward)::BIGINT AS altcountFor,
       (count(*) FILTER (WHERE o.alt_seen))::DOUBLE / nullif(count(o.sample), 0) AS VF
FROM lists l LEFT JOIN read_observations o
  ON o.batch_id = l.batch_id AND o.sample = l.sample AND o.chr = l.chr AND o.pos = l.pos
 AND o.ref = l.ref AND o.alt = l.alt
GROUP BY l.batch_id, l.sample, l.chr, l.pos, l.ref, l.alt"""


def caller_record_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Caller records at the tumors' own call positions, by kind."""
    tables = TableSet(spark, folder)
    return rec_ops.record_subsets(calls_ops.current_calls(tables.mutation_calls), tables.vcf_records)


CALLER_RECORD_SUBSETS_SQL = "WITH" + CURRENT_CALLS_CTE + "," + RECORDS_CTE + """
SELECT r.batch_id, r.sample_id AS sample, 'site' AS kind, r.source_file, r.line_no, r.CHROM, r.POS, r.REF, r.ALT,
       r."FILTER", r.INFO, r.FORMAT, r.SAMPLE
FROM rec r WHERE r.caller = 'first' AND EXISTS (
  SELECT 1 FROM cur c WHERE c.batch_id = r.batch_id AND c.Tumor_Sample_Barcode = r.sample_id
    AND c.Chromosome = r.CHROM AND c.Start_Position = r.POS)
UNION ALL
SELECT r.batch_id, r.sample_id, 'deletion', r.source_file, r.line_no, r.CHROM, r.POS + 1, r.REF, r.ALT,
       r."FILTER", r.INFO, r.FORMAT, r.SAMPLE
FROM rec r WHERE r.caller = 'first' AND EXISTS (
  SELECT 1 FROM cur c WHERE c.batch_id = r.batch_id AND c.Tumor_Sample_Barcode = r.sample_id
    AND c.Chromosome = r.CHROM AND c.Start_Position - 1 = r.POS AND c.Variant_Type = 'DEL')
UNION ALL
SELECT r.batch_id, r.sample_id, 'second', r.source_file, r.line_no, r.CHROM, r.POS, r.REF, r.ALT,
       r."FILTER", r.INFO, r.FORMAT, r.SAMPLE
FROM rec r WHERE r.caller = 'second' AND EXISTS (
  SELECT 1 FROM cur c WHERE c.batch_id = r.batch_id AND c.Tumor_Sample_Barcode = r.sample_id
    AND c.Chromosome = r.CHROM AND c.Start_Position = r.POS AND c.Variant_Type = 'SNP')"""


def vcf_format_map(spark: SparkSession, folder: str) -> DataFrame:
    """FORMAT keys mapped to SAMPLE values, per caller record."""
    return rec_ops.vcf_format_map(TableSet(spark, folder).vcf_records)


VCF_FORMAT_MAP_SQL = "WITH" + RECORDS_CTE + """
SELECT source_file, line_no, sample_id AS sample, caller, CHROM, POS,
       map_from_entries(list_transform(range(1, len(string_split("FORMAT", ':')) + 1),
         lambda i: {'key': string_split("FORMAT", ':')[i], 'value': string_split(SAMPLE, ':')[i]})) AS fmt
FROM rec"""


def vcf_info_map(spark: SparkSession, folder: str) -> DataFrame:
    """INFO parsed to a key/value map, per caller record."""
    return rec_ops.vcf_info_map(TableSet(spark, folder).vcf_records)


VCF_INFO_MAP_SQL = "WITH" + RECORDS_CTE + """
SELECT source_file, line_no, sample_id AS sample, caller,
       map_from_entries(list_transform(list_filter(string_split(INFO, ';'), lambda x: x <> ''),
         lambda x: {'key': split_part(x, '=', 1),
                    'value': CASE WHEN contains(x, '=') THEN substr(x, strpos(x, '=') + 1) END})) AS info
FROM rec"""


def _flagged_first(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    return with_record_flags(rec_ops.first_caller(TableSet(spark, folder).vcf_records), t)


def mapping_quality_flag(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Mapping-quality flag of every first-caller record."""
    return _flagged_first(spark, folder, t).select("source_file", "line_no", "LMQ")


MAPPING_QUALITY_FLAG_SQL = "WITH" + FLAGS_CTE + "\nSELECT source_file, line_no, lmq AS LMQ FROM flags"


def strand_flag(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Alternate-read strand flag of every first-caller record."""
    return _flagged_first(spark, folder, t).select("source_file", "line_no", "strandfilt2")


STRAND_FLAG_SQL = "WITH" + FLAGS_CTE + "\nSELECT source_file, line_no, strandfilt2 FROM flags"


def refbias_flag(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Total-strand bias mark, and the mark kept only at good mapping quality."""
    return _flagged_first(spark, folder, t).select("source_file", "line_no", "refbias", "refbiasfix")


REFBIAS_FLAG_SQL = "WITH" + FLAGS_CTE + """
SELECT source_file, line_no, refbias,
       CASE WHEN refbias IS NULL THEN NULL
            WHEN refbias = 'keep' THEN (CASE WHEN mq IS NULL THEN NULL WHEN mq > 40 THEN 'keep' ELSE 'not' END)
            ELSE 'not' END AS refbiasfix
FROM flags"""


def rescue_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Second-caller PASS sites."""
    return rec_ops.rescue_sites(TableSet(spark, folder).vcf_records)


RESCUE_SITES_SQL = "WITH" + RECORDS_CTE + """
SELECT batch_id, sample_id AS sample, CHROM, POS, count(*)::BIGINT AS records
FROM rec WHERE caller = 'second' AND "FILTER" = 'PASS' GROUP BY ALL"""


def call_rescue_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Rescue mark of every current call."""
    tables = TableSet(spark, folder)
    out = rec_ops.with_rescue_flag(calls_ops.current_calls(tables.mutation_calls), tables.vcf_records)
    return out.select("source_file", "line_no", "mutres")


CALL_RESCUE_FLAG_SQL = "WITH" + CURRENT_CALLS_CTE + "," + RECORDS_CTE + """
SELECT c.source_file, c.line_no,
       CASE WHEN EXISTS (SELECT 1 FROM rec r WHERE r.caller = 'second' AND r."FILTER" = 'PASS'
                           AND r.batch_id = c.batch_id AND r.sample_id = c.Tumor_Sample_Barcode
                           AND r.CHROM = c.Chromosome AND r.POS = c.Start_Position)
            THEN 'rescue' ELSE 'not' END AS mutres
FROM cur c"""


def calls_with_caller_records(spark: SparkSession, folder: str) -> DataFrame:
    """(call, first-caller record, kind) pairs."""
    tables = TableSet(spark, folder)
    return rec_ops.calls_with_caller_records(calls_ops.current_calls(tables.mutation_calls),
                                             tables.vcf_records)


CALLS_WITH_CALLER_RECORDS_SQL = "WITH" + CURRENT_CALLS_CTE + "," + RECORDS_CTE + """,
keyed AS (
  SELECT batch_id, sample_id, CHROM, POS AS site_pos, source_file, line_no, 'site' AS kind
  FROM rec WHERE caller = 'first'
  UNION ALL
  SELECT r.batch_id, r.sample_id, r.CHROM, r.POS + 1, r.source_file, r.line_no, 'deletion'
  FROM rec r WHERE r.caller = 'first' AND EXISTS (
    SELECT 1 FROM cur d WHERE d.Variant_Type = 'DEL' AND d.batch_id = r.batch_id
      AND d.Tumor_Sample_Barcode = r.sample_id AND d.Chromosome = r.CHROM AND d.Start_Position = r.POS + 1))
SELECT c.source_file AS call_file, c.line_no AS call_line, k.source_file AS record_file,
       k.line_no AS record_line, k.kind
FROM cur c JOIN keyed k ON c.batch_id = k.batch_id AND c.Tumor_Sample_Barcode = k.sample_id
 AND c.Chromosome = k.CHROM AND c.Start_Position = k.site_pos"""


def fillout_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One fillout row per sample and allele site, earliest line first."""
    return fill_ops.fillout_keep_first(TableSet(spark, folder).allele_fillouts).select(
        "batch_id", "sample_role", "barcode", "Chromosome", "Start_Position", "Reference_Allele",
        "Tumor_Seq_Allele1", "altcount", "totcount", "altcountFor")


FILLOUT_KEEP_FIRST_SQL = "WITH" + FIRST_FILLOUTS_CTE + """
SELECT batch_id, sample_role, barcode, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele1,
       altcount, totcount, altcountFor
FROM ff"""


def fillout_strand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Strand metrics of every fillout line."""
    return fill_ops.fillout_strand_metrics(TableSet(spark, folder).allele_fillouts).select(
        "source_file", "line_no", "forVAF", "forMAF", "FavStrand", "Filt")


FILLOUT_STRAND_METRICS_SQL = """
WITH m AS (SELECT source_file, line_no, altcountFor::DOUBLE / nullif(altcount, 0) AS forVAF FROM allele_fillouts)
SELECT source_file, line_no, forVAF,
       CASE WHEN forVAF <= 0.5 THEN forVAF ELSE 1 - forVAF END AS forMAF,
       CASE WHEN forVAF IS NULL THEN NULL WHEN forVAF > 0.5 THEN 'For' ELSE 'Rev' END AS FavStrand,
       coalesce(CASE WHEN forVAF <= 0.5 THEN forVAF ELSE 1 - forVAF END = 0, TRUE) AS Filt
FROM m"""


def tumor_fillout_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Tumor fillout evidence at each current call's allele."""
    tables = TableSet(spark, folder)
    out = fill_ops.with_tumor_fillout(calls_ops.current_calls(tables.mutation_calls),
                                      fill_ops.fillout_keep_first(tables.allele_fillouts))
    return out.select("source_file", "line_no", "Tfill_altcount", "Tfill_forMAF", "Tfill_Filt")


TUMOR_FILLOUT_EVIDENCE_SQL = "WITH" + CURRENT_CALLS_CTE + "," + FIRST_FILLOUTS_CTE + """,
t AS (SELECT c.source_file, c.line_no, f.altcount AS Tfill_altcount,
             f.altcountFor::DOUBLE / nullif(f.altcount, 0) AS fv, f.barcode IS NOT NULL AS matched
      FROM cur c LEFT JOIN ff f
        ON f.sample_role = 'tumor' AND f.batch_id = c.batch_id AND f.barcode = c.Tumor_Sample_Barcode
       AND f.Chromosome = c.Chromosome AND f.Start_Position = c.Start_Position
       AND f.Reference_Allele = c.Reference_Allele AND f.Tumor_Seq_Allele1 = c.Tumor_Seq_Allele2)
SELECT source_file, line_no, Tfill_altcount, least(fv, 1 - fv) AS Tfill_forMAF,
       CASE WHEN NOT matched THEN NULL ELSE coalesce(least(fv, 1 - fv) = 0, TRUE) END AS Tfill_Filt
FROM t"""


def normal_fillout_evidence(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Matched-normal alternate reads at each current call's allele."""
    tables = TableSet(spark, folder)
    out = fill_ops.with_normal_fillout(calls_ops.current_calls(tables.mutation_calls),
                                       fill_ops.fillout_keep_first(tables.allele_fillouts), t)
    return out.select("source_file", "line_no", "Nfill_altcount", "normreads")


NORMAL_FILLOUT_EVIDENCE_SQL = "WITH" + CURRENT_CALLS_CTE + "," + FIRST_FILLOUTS_CTE + """
SELECT c.source_file, c.line_no, f.altcount AS Nfill_altcount,
       CASE WHEN f.altcount IS NULL THEN NULL WHEN f.altcount > 3 THEN 'remove' ELSE 'ok' END AS normreads
FROM cur c LEFT JOIN ff f
  ON f.sample_role = 'normal' AND f.batch_id = c.batch_id AND f.barcode = c.Matched_Norm_Sample_Barcode
 AND f.Chromosome = c.Chromosome AND f.Start_Position = c.Start_Position
 AND f.Reference_Allele = c.Reference_Allele AND f.Tumor_Seq_Allele1 = c.Tumor_Seq_Allele2"""


def _verdict_inputs(spark: SparkSession, folder: str):
    tables = TableSet(spark, folder)
    return calls_ops.current_calls(tables.mutation_calls), tables.vcf_records, tables.allele_fillouts


MATCH_COLUMNS = ("batch_id", "call_file", "call_line", "record_file", "record_line", "kind", "var_tag")


def _with_match_ids(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"source_file": "call_file", "line_no": "call_line"})


def diagnostic_flags(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Interim diagnostics of every (call, first-caller record) match."""
    current, vcf, fill = _verdict_inputs(spark, folder)
    out = _with_match_ids(verdict_ops.first_caller_verdict(current, vcf, fill, t))
    return out.select(*MATCH_COLUMNS, "mutres", "LMQ", "strandfilt2", "refbias", "refbiasfix",
                      "normreads", "remove", "strandfiltnew", "removenew", "strandtog")


def first_caller_verdict(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Final verdict of every (call, first-caller record) match with its inputs."""
    current, vcf, fill = _verdict_inputs(spark, folder)
    out = _with_match_ids(verdict_ops.first_caller_verdict(current, vcf, fill, t))
    return out.select(*MATCH_COLUMNS, "set", "hotspot_whitelist", "Nfill_altcount", "TYPE", "LMQ",
                      "strandfilt2", "refbiasfix", "mutres", "Tfill_forMAF", "removefinal", "decided_by")


def verdict_branch_counts(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch and variant type: matched (call, record) rows by the test that
    decided their first-caller verdict, and the verdict itself.

    The review table for a run: it shows which evidence removes calls
    (matched-normal reads, indel quality, one-strand fillouts) and how many
    verdicts stay undecided because an input is missing.
    """
    current, vcf, fill = _verdict_inputs(spark, folder)
    verdicts = verdict_ops.first_caller_verdict(current, vcf, fill, t)
    return (verdicts.groupBy("batch_id", "Variant_Type", "decided_by", "removefinal")
            .agg(F.count(F.lit(1)).alias("rows")))


_VERDICT_WITH = ("WITH" + CURRENT_CALLS_CTE + "," + FLAGS_CTE + "," + FIRST_FILLOUTS_CTE + ","
                 + FIRST_VERDICT_CTE)

VERDICT_BRANCH_COUNTS_SQL = _VERDICT_WITH + """
SELECT batch_id, Variant_Type, decided_by, removefinal, count(*)::BIGINT AS "rows"
FROM first_verdict GROUP BY ALL"""


def second_caller_only_verdicts(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Verdict of calls made by the second caller alone."""
    current, _vcf, fill = _verdict_inputs(spark, folder)
    return verdict_ops.second_caller_only_verdicts(current, fill, t).select(
        "batch_id", "var_tag", "Matched_Norm_Sample_Barcode", "hotspot_whitelist", "Nfill_altcount",
        "removefinal")


SECOND_CALLER_ONLY_VERDICTS_SQL = "WITH" + CURRENT_CALLS_CTE + "," + FIRST_FILLOUTS_CTE + """,
m AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode, Matched_Norm_Sample_Barcode, Chromosome, Start_Position,
             End_Position, Reference_Allele, Tumor_Seq_Allele2, hotspot_whitelist
      FROM cur WHERE "set" = 'MuTect')
SELECT m.batch_id,
       m.Tumor_Sample_Barcode || ':' || m.Chromosome || ':' || m.Start_Position::VARCHAR || ':' ||
       m.End_Position::VARCHAR || ':' || m.Reference_Allele || ':' || m.Tumor_Seq_Allele2 AS var_tag,
       m.Matched_Norm_Sample_Barcode, m.hotspot_whitelist, f.altcount AS Nfill_altcount,
       CASE WHEN m.hotspot_whitelist IS NULL THEN NULL WHEN m.hotspot_whitelist THEN 'ok'
            WHEN f.altcount IS NULL THEN NULL WHEN f.altcount > 3 THEN 'remove' ELSE 'ok' END AS removefinal
FROM m LEFT JOIN ff f
  ON f.sample_role = 'normal' AND f.batch_id = m.batch_id AND f.barcode = m.Matched_Norm_Sample_Barcode
 AND f.Chromosome = m.Chromosome AND f.Start_Position = m.Start_Position
 AND f.Reference_Allele = m.Reference_Allele AND f.Tumor_Seq_Allele1 = m.Tumor_Seq_Allele2"""


def tag_calls(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Distinct original calls with the filter tag added where any verdict removes them."""
    current, vcf, fill = _verdict_inputs(spark, folder)
    first = verdict_ops.first_caller_verdict(current, vcf, fill, t)
    second = verdict_ops.second_caller_only_verdicts(current, fill, t)
    return verdict_ops.tag_calls(current, first, second, t)


def tagged_filter_summary(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch: tagged calls by variant type and rewritten FILTER, the table a
    team reads after a run (how many calls each class lost to the tag)."""
    tagged = tag_calls(spark, folder, t)
    return (tagged.groupBy("batch_id", "Variant_Type", "FILTER", "removefinal")
            .agg(F.count(F.lit(1)).alias("calls")))


TAGGED_FILTER_SUMMARY_SQL = _VERDICT_WITH + "," + SECOND_ONLY_CTE + "," + TAGGED_CTE + """
SELECT batch_id, Variant_Type, "FILTER", removefinal, count(*)::BIGINT AS calls
FROM tagged GROUP BY ALL"""
