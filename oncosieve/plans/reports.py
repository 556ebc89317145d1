"""Run checks and cohort reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncosieve.operators import calls as calls_ops
from oncosieve.operators import fillouts as fill_ops
from oncosieve.operators import qc
from oncosieve.operators import records as rec_ops
from oncosieve.operators.flags import with_record_flags
from oncosieve.plans.sql_parts import (
    CURRENT_CALLS_CTE, CURRENT_RAW_CTE, FIRST_FILLOUTS_CTE, FLAGS_CTE, RECORDS_CTE,
)
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.tables import TableSet

# Columns of the call table other than the line number, in table order.
CALL_COLUMNS_BUT_LINE = (
    "Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Variant_Classification", "Variant_Type",
    "Reference_Allele", "Tumor_Seq_Allele1", "Tumor_Seq_Allele2", "Tumor_Sample_Barcode",
    "Matched_Norm_Sample_Barcode", "HGVSp_Short", "t_depth", "t_ref_count", "t_alt_count", "n_depth",
    "n_alt_count", "all_effects", "TYPE", "set", "hotspot_whitelist", "FILTER", "batch_id", "source_file",
    "file_time",
)


def _quoted(cols) -> str:
    return ", ".join(f'"{c}"' for c in cols)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.current_calls(TableSet(spark, folder).mutation_calls)


def _current_raw(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.newest_delivery(TableSet(spark, folder).mutation_calls, spread_by=("line_no",))


def batch_qc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: call rows, distinct calls, tumors, normals, caller records, fillout rows."""
    tables = TableSet(spark, folder)
    current = calls_ops.newest_delivery(tables.mutation_calls, spread_by=("line_no",))
    return qc.batch_qc_counts(current, tables.vcf_records, tables.allele_fillouts)


BATCH_QC_COUNTS_SQL = "WITH" + CURRENT_RAW_CTE + "," + RECORDS_CTE + """,
b AS (SELECT batch_id FROM mutation_calls UNION SELECT batch_id FROM vcf_records
      UNION SELECT batch_id FROM allele_fillouts),
c AS (SELECT batch_id, count(*) AS call_rows, count(DISTINCT Tumor_Sample_Barcode) AS tumors,
             count(DISTINCT Matched_Norm_Sample_Barcode) AS normals FROM cur_raw GROUP BY ALL),
d AS (SELECT batch_id, count(*) AS distinct_calls
      FROM (SELECT DISTINCT * EXCLUDE (line_no, source_file, file_time) FROM cur_raw) GROUP BY ALL),
r AS (SELECT batch_id, count(*) FILTER (WHERE caller = 'first') AS first_records,
             count(*) FILTER (WHERE caller = 'second') AS second_records FROM rec GROUP BY ALL),
f AS (SELECT batch_id, count(*) AS fillout_rows FROM allele_fillouts GROUP BY ALL)
SELECT b.batch_id, coalesce(c.call_rows, 0)::BIGINT AS call_rows,
       coalesce(d.distinct_calls, 0)::BIGINT AS distinct_calls, coalesce(c.tumors, 0)::BIGINT AS tumors,
       coalesce(c.normals, 0)::BIGINT AS normals, coalesce(r.first_records, 0)::BIGINT AS first_records,
       coalesce(r.second_records, 0)::BIGINT AS second_records,
       coalesce(f.fillout_rows, 0)::BIGINT AS fillout_rows
FROM b LEFT JOIN c USING (batch_id) LEFT JOIN d USING (batch_id) LEFT JOIN r USING (batch_id)
LEFT JOIN f USING (batch_id)"""


def variant_type_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: variant type against incoming FILTER text."""
    return qc.variant_type_filter_counts(_current(spark, folder))


VARIANT_TYPE_FILTER_COUNTS_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT batch_id, Variant_Type, "FILTER", count(*)::BIGINT AS n
FROM cur WHERE Variant_Type IS NOT NULL AND "FILTER" IS NOT NULL GROUP BY ALL"""


def caller_evidence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and variant type: share of calls with a first-caller record."""
    tables = TableSet(spark, folder)
    current = calls_ops.current_calls(tables.mutation_calls)
    pairs = rec_ops.calls_with_caller_records(current, tables.vcf_records)
    return qc.caller_evidence_coverage(current, pairs)


CALLER_EVIDENCE_COVERAGE_SQL = "WITH" + CURRENT_CALLS_CTE + "," + RECORDS_CTE + """,
hit AS (
  SELECT DISTINCT c.source_file, c.line_no FROM cur c JOIN rec r
    ON r.caller = 'first' AND r.batch_id = c.batch_id AND r.sample_id = c.Tumor_Sample_Barcode
   AND r.CHROM = c.Chromosome
   AND (r.POS = c.Start_Position
        OR (r.POS + 1 = c.Start_Position AND EXISTS (
              SELECT 1 FROM cur d WHERE d.Variant_Type = 'DEL' AND d.batch_id = r.batch_id
                AND d.Tumor_Sample_Barcode = r.sample_id AND d.Chromosome = r.CHROM
                AND d.Start_Position = r.POS + 1))))
SELECT c.batch_id, c.Variant_Type, count(*)::BIGINT AS calls, count(h.line_no)::BIGINT AS with_record,
       count(h.line_no)::DOUBLE / count(*) AS share
FROM cur c LEFT JOIN hit h ON h.source_file = c.source_file AND h.line_no = c.line_no GROUP BY ALL"""


def gene_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene: distinct tumors, batches and calls across the cohort."""
    return qc.gene_recurrence(_current(spark, folder))


GENE_RECURRENCE_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT Hugo_Symbol, count(DISTINCT Tumor_Sample_Barcode)::BIGINT AS tumors,
       count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS calls
FROM cur GROUP BY ALL"""


def tumor_mutation_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, tumor and variant type: distinct called alleles."""
    return qc.tumor_mutation_burden(_current(spark, folder))


TUMOR_MUTATION_BURDEN_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT batch_id, Tumor_Sample_Barcode, Variant_Type, count(*)::BIGINT AS alleles
FROM (SELECT DISTINCT batch_id, Tumor_Sample_Barcode, Variant_Type, Chromosome, Start_Position,
             Reference_Allele, Tumor_Seq_Allele2 FROM cur)
GROUP BY ALL"""


def recurrent_sites(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Alleles called in at least two patients."""
    return qc.recurrent_sites(_current(spark, folder), t)


RECURRENT_SITES_SQL = "WITH" + CURRENT_CALLS_CTE + """
SELECT Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2,
       count(DISTINCT substr(Tumor_Sample_Barcode, 1, 10))::BIGINT AS patients,
       count(*) FILTER (WHERE hotspot_whitelist)::BIGINT AS hotspot_rows
FROM cur GROUP BY ALL HAVING count(DISTINCT substr(Tumor_Sample_Barcode, 1, 10)) >= 2"""


def normal_contamination(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per normal sample: share of fillout sites with more than three alternate reads."""
    first = fill_ops.fillout_keep_first(TableSet(spark, folder).allele_fillouts)
    return qc.normal_contamination(first, t)


NORMAL_CONTAMINATION_SQL = "WITH" + FIRST_FILLOUTS_CTE + """
SELECT batch_id, barcode, count(*)::BIGINT AS sites, count(*) FILTER (WHERE altcount > 3)::BIGINT AS over3,
       (count(*) FILTER (WHERE altcount > 3))::DOUBLE / count(*) AS share
FROM ff WHERE sample_role = 'normal' GROUP BY ALL"""


def strand_bias_rates(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch: first-caller records by strand and mapping-quality flag."""
    flagged = with_record_flags(rec_ops.first_caller(TableSet(spark, folder).vcf_records), t)
    return qc.strand_bias_rates(flagged)


STRAND_BIAS_RATES_SQL = "WITH" + FLAGS_CTE + """
SELECT batch_id, strandfilt2, lmq AS LMQ, count(*)::BIGINT AS n FROM flags GROUP BY ALL"""


def repeated_call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Calls repeated within the current delivery of a file."""
    return qc.repeated_call_report(_current_raw(spark, folder))


REPEATED_CALL_REPORT_SQL = "WITH" + CURRENT_RAW_CTE + f"""
SELECT batch_id, Tumor_Sample_Barcode, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2,
       copies, first_line
FROM (SELECT {_quoted(CALL_COLUMNS_BUT_LINE)}, count(*) AS copies, min(line_no) AS first_line FROM cur_raw
      GROUP BY {_quoted(CALL_COLUMNS_BUT_LINE)})
WHERE copies >= 2"""


def cross_batch_tumors(spark: SparkSession, folder: str) -> DataFrame:
    """Tumors with calls in more than one batch."""
    return qc.cross_batch_tumors(_current(spark, folder))


CROSS_BATCH_TUMORS_SQL = "WITH" + CURRENT_CALLS_CTE + """,
tb AS (SELECT Tumor_Sample_Barcode, batch_id, count(*) AS calls FROM cur GROUP BY ALL),
nb AS (SELECT Tumor_Sample_Barcode, count(*) AS batches FROM tb GROUP BY ALL HAVING count(*) >= 2)
SELECT tb.Tumor_Sample_Barcode, tb.batch_id, tb.calls::BIGINT AS calls, nb.batches::BIGINT AS batches
FROM tb JOIN nb USING (Tumor_Sample_Barcode)"""


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Call files delivered more than once and the lines that changed."""
    return qc.late_deliveries(TableSet(spark, folder).mutation_calls)


LATE_DELIVERIES_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, file_time FROM mutation_calls),
s AS (SELECT source_file, count(*) AS deliveries, min(file_time) AS "first", max(file_time) AS "last"
      FROM d GROUP BY ALL HAVING count(*) >= 2),
rk AS (SELECT source_file, file_time, row_number() OVER (PARTITION BY source_file ORDER BY file_time DESC) AS k
       FROM d WHERE source_file IN (SELECT source_file FROM s)),
nw AS (SELECT m.* FROM mutation_calls m JOIN rk ON m.source_file = rk.source_file
         AND m.file_time = rk.file_time AND rk.k = 1),
od AS (SELECT m.* FROM mutation_calls m JOIN rk ON m.source_file = rk.source_file
         AND m.file_time = rk.file_time AND rk.k = 2),
ch AS (SELECT coalesce(nw.source_file, od.source_file) AS sf
       FROM nw FULL OUTER JOIN od ON nw.source_file = od.source_file AND nw.line_no = od.line_no
       WHERE nw.line_no IS NULL OR od.line_no IS NULL OR {" OR ".join(
           f'nw."{c}" IS DISTINCT FROM od."{c}"' for c in CALL_COLUMNS_BUT_LINE if c != "file_time")})
SELECT s.source_file, s.deliveries::BIGINT AS deliveries, s."first", s."last",
       (SELECT count(*) FROM ch WHERE ch.sf = s.source_file)::BIGINT AS changed_lines
FROM s"""


def approx_allele_fraction_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate allele-fraction quartiles and 90th percentile per batch and variant type."""
    return qc.approx_allele_fraction_quantiles(_current(spark, folder))


def approx_distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sites per batch and for the cohort."""
    return qc.approx_distinct_sites(_current(spark, folder))


def missing_caller_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tumors with calls but no record file of a caller in their batch."""
    tables = TableSet(spark, folder)
    return qc.missing_caller_files(calls_ops.current_calls(tables.mutation_calls), tables.vcf_records)


MISSING_CALLER_FILES_SQL = "WITH" + CURRENT_CALLS_CTE + "," + RECORDS_CTE + """,
t AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode AS tumor FROM cur),
e AS (SELECT t.batch_id, t.tumor, v.caller FROM t, (VALUES ('first'), ('second')) v(caller))
SELECT batch_id, tumor, caller FROM e
WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.batch_id = e.batch_id AND r.sample_id = e.tumor
                    AND r.caller = e.caller)"""


def pairing_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs found in only one of the calls and the pairing files."""
    tables = TableSet(spark, folder)
    return qc.pairing_consistency(calls_ops.current_calls(tables.mutation_calls), tables.sample_pairs)


PAIRING_CONSISTENCY_SQL = "WITH" + CURRENT_CALLS_CTE + """,
a AS (SELECT DISTINCT batch_id, Tumor_Sample_Barcode AS tumor, Matched_Norm_Sample_Barcode AS normal FROM cur),
b AS (SELECT DISTINCT batch_id, T AS tumor, N AS normal FROM sample_pairs WHERE N <> 'na' AND T <> 'na')
(SELECT *, 'calls_only' AS status FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT *, 'pairing_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM a))"""
