"""Shared SQL building blocks for the independent checks of the queries.

Plain ANSI-style SQL over the input tables registered as views under their
own names; each check is one statement made of these common table
expressions and its own final SELECT.
"""

# Current calls: rows of the newest delivery of each call file, with the
# missing-value text of TYPE and set normalised.
CURRENT_CALLS_CTE = """
cur AS (
  SELECT m.* REPLACE (
           CASE WHEN m."TYPE" = 'NA' THEN NULL ELSE m."TYPE" END AS "TYPE",
           CASE WHEN m."set" = 'NA' THEN NULL ELSE m."set" END AS "set")
  FROM mutation_calls m
  JOIN (SELECT source_file, max(file_time) AS newest FROM mutation_calls GROUP BY source_file) d
    ON m.source_file = d.source_file AND m.file_time = d.newest
)"""

# Current calls exactly as delivered (no text normalisation).
CURRENT_RAW_CTE = """
cur_raw AS (
  SELECT m.*
  FROM mutation_calls m
  JOIN (SELECT source_file, max(file_time) AS newest FROM mutation_calls GROUP BY source_file) d
    ON m.source_file = d.source_file AND m.file_time = d.newest
)"""

# Caller records with sample and caller taken from the file name.
RECORDS_CTE = """
rec AS (
  SELECT v.*,
         split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS sample_id,
         CASE WHEN regexp_extract(source_file, '[^/]*$') LIKE '%.vardict.vcf' THEN 'first'
              WHEN regexp_extract(source_file, '[^/]*$') LIKE '%.mutect.vcf' THEN 'second' END AS caller
  FROM vcf_records v
)"""

# First-caller records with parsed values and the per-record flags.
FLAGS_CTE = RECORDS_CTE + """,
flag_values AS (
  SELECT source_file, line_no, batch_id, sample_id, CHROM, POS,
         CASE WHEN regexp_matches(INFO, '(^|;)TYPE=')
              THEN regexp_extract(INFO, '(^|;)TYPE=([^;]*)', 2) END AS itype,
         nullif(TRY_CAST(string_split(SAMPLE, ':')[list_position(string_split(FORMAT, ':'), 'NM')] AS DOUBLE),
                'NaN'::DOUBLE) AS nm,
         nullif(TRY_CAST(string_split(SAMPLE, ':')[list_position(string_split(FORMAT, ':'), 'MQ')] AS DOUBLE),
                'NaN'::DOUBLE) AS mq,
         nullif(TRY_CAST(string_split(SAMPLE, ':')[list_position(string_split(FORMAT, ':'), 'VD')] AS DOUBLE),
                'NaN'::DOUBLE) AS vd,
         string_split(SAMPLE, ':')[list_position(string_split(FORMAT, ':'), 'ALD')] AS ald,
         string_split(SAMPLE, ':')[list_position(string_split(FORMAT, ':'), 'RD')] AS rd
  FROM rec WHERE caller = 'first'
),
flag_parts AS (
  SELECT *,
         nullif(TRY_CAST(string_split(ald, ',')[1] AS DOUBLE), 'NaN'::DOUBLE) AS for_a,
         nullif(TRY_CAST(string_split(ald, ',')[2] AS DOUBLE), 'NaN'::DOUBLE) AS rev_a,
         nullif(TRY_CAST(string_split(rd, ',')[1] AS DOUBLE), 'NaN'::DOUBLE) AS for_r,
         nullif(TRY_CAST(string_split(rd, ',')[2] AS DOUBLE), 'NaN'::DOUBLE) AS rev_r
  FROM flag_values
),
flags AS (
  SELECT *,
         CASE WHEN itype IS NULL THEN NULL WHEN itype = 'SNV' THEN 'ok'
              WHEN nm IS NULL THEN NULL WHEN nm > 2 THEN 'remove'
              WHEN mq IS NULL THEN NULL WHEN mq < 55 THEN 'remove' ELSE 'ok' END AS lmq,
         CASE WHEN itype IS NULL OR vd IS NULL THEN NULL WHEN vd < 10 THEN 'ok'
              WHEN for_a IS NULL THEN NULL WHEN for_a = 0 THEN 'remove'
              WHEN rev_a IS NULL THEN NULL WHEN rev_a = 0 THEN 'remove' ELSE 'ok' END AS strandfilt2,
         CASE WHEN for_a + for_r IS NULL THEN NULL WHEN for_a + for_r = 0 THEN 'keep'
              WHEN rev_a + rev_r IS NULL THEN NULL WHEN rev_a + rev_r = 0 THEN 'keep'
              ELSE 'not' END AS refbias
  FROM flag_parts
)"""

# Fillouts, one row per (batch, role, sample, site, allele): earliest line wins.
FIRST_FILLOUTS_CTE = """
ff AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, split_part(Tumor_Sample_Barcode, '.', 1) AS barcode,
           row_number() OVER (
             PARTITION BY batch_id, sample_role, split_part(Tumor_Sample_Barcode, '.', 1), Chromosome,
                          Start_Position, Reference_Allele, Tumor_Seq_Allele1
             ORDER BY source_file, line_no) AS rn
    FROM allele_fillouts f)
  WHERE rn = 1
)"""


def _var_tag(alias: str) -> str:
    parts = ("Tumor_Sample_Barcode", "Chromosome", "Start_Position::VARCHAR", "End_Position::VARCHAR",
             "Reference_Allele", "Tumor_Seq_Allele2")
    return " || ':' || ".join(f"{alias}.{p}" for p in parts)


# First-caller verdict of every (current call, first-caller record) match.
# Needs CURRENT_CALLS_CTE, FLAGS_CTE and FIRST_FILLOUTS_CTE before it.
FIRST_VERDICT_CTE = """
keyed AS (
  SELECT batch_id, sample_id, CHROM, POS AS site_pos, lmq, strandfilt2, refbias, mq FROM flags
  UNION ALL
  SELECT f.batch_id, f.sample_id, f.CHROM, f.POS + 1, f.lmq, f.strandfilt2, f.refbias, f.mq
  FROM flags f WHERE EXISTS (
    SELECT 1 FROM cur d WHERE d.Variant_Type = 'DEL' AND d.batch_id = f.batch_id
      AND d.Tumor_Sample_Barcode = f.sample_id AND d.Chromosome = f.CHROM AND d.Start_Position = f.POS + 1)
),
evidence AS (
  SELECT c.batch_id, c.Variant_Type, c."set", c.hotspot_whitelist, c."TYPE",
         """ + _var_tag("c") + """ AS var_tag,
         k.lmq, k.strandfilt2,
         CASE WHEN k.refbias IS NULL THEN NULL
              WHEN k.refbias = 'keep' THEN (CASE WHEN k.mq IS NULL THEN NULL WHEN k.mq > 40 THEN 'keep' ELSE 'not' END)
              ELSE 'not' END AS refbiasfix,
         CASE WHEN EXISTS (SELECT 1 FROM rec r WHERE r.caller = 'second' AND r."FILTER" = 'PASS'
                             AND r.batch_id = c.batch_id AND r.sample_id = c.Tumor_Sample_Barcode
                             AND r.CHROM = c.Chromosome AND r.POS = c.Start_Position)
              THEN 'rescue' ELSE 'not' END AS mutres,
         nf.altcount AS nfill_altcount,
         tf.altcountFor::DOUBLE / nullif(tf.altcount, 0) AS tfill_fv
  FROM cur c
  JOIN keyed k ON c.batch_id = k.batch_id AND c.Tumor_Sample_Barcode = k.sample_id
   AND c.Chromosome = k.CHROM AND c.Start_Position = k.site_pos
  LEFT JOIN ff tf ON tf.sample_role = 'tumor' AND tf.batch_id = c.batch_id AND tf.barcode = c.Tumor_Sample_Barcode
   AND tf.Chromosome = c.Chromosome AND tf.Start_Position = c.Start_Position
   AND tf.Reference_Allele = c.Reference_Allele AND tf.Tumor_Seq_Allele1 = c.Tumor_Seq_Allele2
  LEFT JOIN ff nf ON nf.sample_role = 'normal' AND nf.batch_id = c.batch_id
   AND nf.barcode = c.Matched_Norm_Sample_Barcode
   AND nf.Chromosome = c.Chromosome AND nf.Start_Position = c.Start_Position
   AND nf.Reference_Allele = c.Reference_Allele AND nf.Tumor_Seq_Allele1 = c.Tumor_Seq_Allele2
),
tested AS (
  SELECT *,
         CASE WHEN tfill_fv <= 0.5 THEN tfill_fv ELSE 1 - tfill_fv END AS tfill_formaf
  FROM evidence
),
verdict AS (
  SELECT *,
    CASE WHEN "set" IS NULL THEN 'set_missing'
         WHEN "set" <> 'VarDict' THEN 'not_first_caller'
         WHEN hotspot_whitelist IS NULL THEN 'hotspot_missing'
         WHEN hotspot_whitelist THEN 'hotspot'
         WHEN nfill_altcount IS NULL THEN 'normal_missing'
         WHEN nfill_altcount > 3 THEN 'normal_reads'
         WHEN "TYPE" IS NULL THEN 'type_missing'
         WHEN "TYPE" <> 'SNV' AND lmq IS NULL THEN 'indel_quality_missing'
         WHEN "TYPE" <> 'SNV' AND lmq = 'remove' THEN 'indel_quality'
         WHEN strandfilt2 IS NULL THEN 'strand_missing'
         WHEN strandfilt2 = 'ok' THEN 'strand_ok'
         WHEN refbiasfix IS NULL THEN 'refbias_missing'
         WHEN refbiasfix = 'keep' THEN 'refbias_keep'
         WHEN mutres = 'rescue' THEN 'rescued'
         WHEN tfill_formaf IS NULL THEN 'fillout_missing'
         WHEN tfill_formaf = 0 THEN 'fillout_one_strand'
         ELSE 'passed' END AS decided_by
  FROM tested
),
first_verdict AS (
  SELECT *,
    CASE WHEN decided_by IN ('set_missing', 'hotspot_missing', 'normal_missing', 'type_missing',
                             'indel_quality_missing', 'strand_missing', 'refbias_missing') THEN NULL
         WHEN decided_by IN ('normal_reads', 'indel_quality', 'fillout_missing', 'fillout_one_strand')
         THEN 'remove' ELSE 'ok' END AS removefinal
  FROM verdict
)"""

# Verdict of calls made by the second caller alone. Needs CURRENT_CALLS_CTE and
# FIRST_FILLOUTS_CTE before it.
SECOND_ONLY_CTE = """
second_calls AS (
  SELECT DISTINCT batch_id, Tumor_Sample_Barcode, Matched_Norm_Sample_Barcode, Chromosome, Start_Position,
         End_Position, Reference_Allele, Tumor_Seq_Allele2, hotspot_whitelist
  FROM cur WHERE "set" = 'MuTect'
),
second_only AS (
  SELECT m.batch_id, """ + _var_tag("m") + """ AS var_tag,
         m.Matched_Norm_Sample_Barcode, m.hotspot_whitelist, f.altcount AS Nfill_altcount,
         CASE WHEN m.hotspot_whitelist IS NULL THEN NULL WHEN m.hotspot_whitelist THEN 'ok'
              WHEN f.altcount IS NULL THEN NULL WHEN f.altcount > 3 THEN 'remove' ELSE 'ok' END AS removefinal
  FROM second_calls m LEFT JOIN ff f
    ON f.sample_role = 'normal' AND f.batch_id = m.batch_id AND f.barcode = m.Matched_Norm_Sample_Barcode
   AND f.Chromosome = m.Chromosome AND f.Start_Position = m.Start_Position
   AND f.Reference_Allele = m.Reference_Allele AND f.Tumor_Seq_Allele1 = m.Tumor_Seq_Allele2
)"""

# Distinct original calls tagged from both verdicts. Needs the two CTEs above.
TAGGED_CTE = """
removed AS (
  SELECT batch_id, var_tag FROM first_verdict WHERE removefinal = 'remove' AND var_tag IS NOT NULL
  UNION
  SELECT batch_id, var_tag FROM second_only WHERE removefinal = 'remove' AND var_tag IS NOT NULL
),
base AS (SELECT DISTINCT * EXCLUDE (source_file, line_no, file_time) FROM cur),
tagged AS (
  SELECT b.* REPLACE (
           CASE WHEN r.var_tag IS NOT NULL AND b."FILTER" = 'PASS' THEN 'ccs_filter'
                WHEN r.var_tag IS NOT NULL THEN b."FILTER" || ',ccs_filter'
                ELSE b."FILTER" END AS "FILTER"),
         CASE WHEN r.var_tag IS NOT NULL THEN 'remove' ELSE 'ok' END AS removefinal
  FROM base b
  LEFT JOIN removed r ON r.batch_id = b.batch_id AND r.var_tag = """ + _var_tag("b") + """
)"""

# Fillouts counted from the reads at every site of a patient. Needs CURRENT_CALLS_CTE; stands in for FIRST_FILLOUTS_CTE.
COUNTED_FILLOUTS_CTE = """
sites AS (SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient, Chromosome,
                 Start_Position, Reference_Allele, Tumor_Seq_Allele2 FROM cur),
samples AS (
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10) AS patient, Tumor_Sample_Barcode AS sample FROM cur
  UNION
  SELECT DISTINCT batch_id, substr(Tumor_Sample_Barcode, 1, 10), Matched_Norm_Sample_Barcode FROM cur),
lists AS (SELECT * FROM sites JOIN (SELECT DISTINCT * FROM samples) USING (batch_id, patient)),
ff AS (
  SELECT l.batch_id, r.sample_role, l.sample AS barcode, l.Chromosome, l.Start_Position, l.Reference_Allele,
         l.Tumor_Seq_Allele2 AS Tumor_Seq_Allele1, count(*) FILTER (WHERE o.alt_seen) AS altcount,
         count(*) FILTER (WHERE o.alt_seen AND o.is_forward) AS altcountFor
  FROM lists l CROSS JOIN (VALUES ('tumor'), ('normal')) AS r(sample_role)
  LEFT JOIN read_observations o
    ON o.batch_id = l.batch_id AND o.sample = l.sample AND o.chr = l.Chromosome AND o.pos = l.Start_Position
   AND o.ref = l.Reference_Allele AND o.alt = l.Tumor_Seq_Allele2
  GROUP BY ALL)"""
