"""What the filters leave over: calls to review, kept mutations, altered genes, shared mutations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import is_member, safe_ratio
from oncosieve.operators.calls import ALLELE, var_tag
from oncosieve.operators.copy_number import AMP_CALLS, HOMDEL, small_reference, tumor_suppressors
from oncosieve.operators.fillouts import fillout_keep_first
from oncosieve.operators.gene_level import first_fit_run
from oncosieve.settings import DEFAULTS, Thresholds


def _passing(current: DataFrame) -> DataFrame:
    return current.where(F.col("FILTER") == "PASS").withColumn("var_tag", var_tag())


def review_candidates(current: DataFrame, removed: DataFrame) -> DataFrame:
    """Distinct passing calls that only this filter removes, with their read support."""
    return _passing(current).join(removed, ["batch_id", "var_tag"], "left_semi").select(
        "batch_id", "var_tag", "Variant_Type", "t_alt_count", "t_depth").distinct()


def kept_calls(current: DataFrame, removed: DataFrame) -> DataFrame:
    """Passing calls that this filter leaves alone, with ``var_tag``."""
    return _passing(current).join(removed, ["batch_id", "var_tag"], "left_anti")


def two_hit_suppressors(kept: DataFrame, genes: DataFrame, annotation: DataFrame) -> DataFrame:
    """Kept calls in tumor-suppressor genes whose minor copy the same tumor has lost."""
    suppressors = small_reference(annotation)(
        tumor_suppressors(annotation).withColumnRenamed("hugoSymbol", "Hugo_Symbol"))
    key = ["batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol"]
    hits = kept.join(suppressors, "Hugo_Symbol", "left_semi").select(*key, "var_tag", "Variant_Classification")
    lost = genes.where(F.col("lcn_em") == 0).select(*key, "tcn_em")
    return hits.distinct().join(lost.distinct(), key)


def gene_alterations(current: DataFrame, kept: DataFrame, filtered_genes: DataFrame) -> DataFrame:
    """Per gene: tumors of the cohort with a kept call, a focal amplification or a deep deletion.

    Every gene and tumor seen in calls or copy-number rows is counted once;
    those without an alteration make up the divisor of ``share``.
    """
    def seen(df: DataFrame, mutated=F.lit(False), amplified=F.lit(False), deleted=F.lit(False)) -> DataFrame:
        return df.select("Hugo_Symbol", "Tumor_Sample_Barcode", mutated.alias("mutated"),
                         amplified.alias("amplified"), deleted.alias("deleted"))

    call = F.col("FACETS_CALL_em")
    rows = seen(current).union(seen(kept, mutated=F.lit(True))).union(seen(
        filtered_genes, amplified=is_member(call, AMP_CALLS), deleted=is_member(call, (HOMDEL,))))
    kinds = ("mutated", "amplified", "deleted")
    tumors = current.select("Tumor_Sample_Barcode").union(filtered_genes.select("Tumor_Sample_Barcode")).agg(
        F.count_distinct("Tumor_Sample_Barcode"))
    per_tumor = rows.where("Hugo_Symbol IS NOT NULL").groupBy("Hugo_Symbol", "Tumor_Sample_Barcode").agg(
        *(F.max(kind).alias(kind) for kind in kinds))
    known = F.col("Tumor_Sample_Barcode").isNotNull()
    return per_tumor.groupBy("Hugo_Symbol").agg(
        *(F.count_if(known & F.col(kind)).alias(kind) for kind in kinds),
        F.count_if(known & F.greatest(*kinds)).alias("altered")).withColumn(
        "share", F.col("altered") / tumors.scalar())


def patient_shared_mutations(current: DataFrame, fillouts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per patient and called allele: tumors that call it, that only show it in reads, and that were not counted.

    Calls and fillouts of a sample at a site are added up; the patient's
    samples are never multiplied by its sites.
    """
    calls = current.withColumn("patient", t.patient(F.col("batch_id"), F.col("Tumor_Sample_Barcode"))).where(
        "batch_id IS NOT NULL AND patient IS NOT NULL")
    patient, site = ["batch_id", "patient"], list(ALLELE)
    samples = calls.select(*patient, F.explode(F.array(
        F.struct(F.lit("tumor").alias("sample_role"), F.col("Tumor_Sample_Barcode").alias("barcode")),
        F.struct(F.lit("normal").alias("sample_role"), F.col("Matched_Norm_Sample_Barcode").alias("barcode")),
    )).alias("s")).select(*patient, "s.*").where("barcode IS NOT NULL").distinct()

    reads = fillout_keep_first(fillouts).select(
        "batch_id", "sample_role", "barcode", "Chromosome", "Start_Position", "Reference_Allele",
        F.col("Tumor_Seq_Allele1").alias("Tumor_Seq_Allele2"), "altcount").dropna(subset=site)
    read = reads.join(samples, ["batch_id", "sample_role", "barcode"]).select(
        *patient, *site, "sample_role", "barcode", F.lit(False).alias("called"), "altcount")
    called = calls.select(*patient, *site, F.lit("tumor").alias("sample_role"),
                          F.col("Tumor_Sample_Barcode").alias("barcode"), F.lit(True).alias("called"),
                          F.lit(None).cast("long").alias("altcount"))
    per_sample = called.union(read).groupBy(*patient, *site, "sample_role", "barcode").agg(
        F.max("called").alias("called"), F.max("altcount").alias("altcount"))
    tumor = F.col("sample_role") == "tumor"
    per_site = per_sample.groupBy(*patient, *site).agg(
        F.count_if("called").alias("called"),
        F.count_if(tumor & ~F.col("called") & (F.col("altcount") > 0)).alias("seen"),
        F.count_if(tumor).alias("_counted"),
        F.count_if(~tumor & (F.col("altcount") > t.normal_alt_reads)).alias("normals_over3")).where("called > 0")
    tumors = samples.where(tumor).groupBy(*patient).agg(F.count("*").alias("tumors"))
    return per_site.join(tumors, patient).select(
        *patient, *site, "tumors", "called", "seen", (F.col("tumors") - F.col("_counted")).alias("uncounted"),
        "normals_over3")


def mutation_copies(kept: DataFrame, segments: DataFrame, purity: DataFrame) -> DataFrame:
    """Kept calls with the copy number at their site and how many copies per tumor cell carry them.

    A call's segments are those of its pair's first fit run. The number of
    copies corrects the share of mutated reads for purity and for the site's
    copies in tumor and normal cells; it is missing where any of them is.
    """
    pair = F.concat("Tumor_Sample_Barcode", F.lit("__"), "Matched_Norm_Sample_Barcode")
    first = first_fit_run(segments).select("batch_id", "sample", "source_file")
    spans = segments.join(first, ["batch_id", "sample", "source_file"], "left_semi").select(
        "batch_id", "sample", F.col("chr").alias("Chromosome"), "seg_start", "seg_end", "tcn_em", "lcn_em").distinct()
    calls = kept.select("batch_id", "var_tag", "Tumor_Sample_Barcode", "Matched_Norm_Sample_Barcode", "Chromosome",
                        "Start_Position", "t_alt_count", "t_depth").distinct().withColumn("sample", pair)
    on = ["batch_id", "sample", "Chromosome"]
    within = F.col("Start_Position").between(F.col("s.seg_start"), F.col("s.seg_end"))
    sited = calls.alias("c").join(spans.alias("s"), [F.col(f"c.{c}") == F.col(f"s.{c}") for c in on] + [within], "left").select(
        "c.*", "tcn_em", "lcn_em")
    purity = purity.select("batch_id", F.col("T").alias("Tumor_Sample_Barcode"), F.col("N").alias("Matched_Norm_Sample_Barcode"),
                           "purity")
    p = F.col("purity")
    copies = safe_ratio(F.col("t_alt_count"), F.col("t_depth")) * safe_ratio(p * F.col("tcn_em") + 2 * (1 - p), p)
    return sited.join(purity, ["batch_id", "Tumor_Sample_Barcode", "Matched_Norm_Sample_Barcode"], "left").select(
        "batch_id", "var_tag", "Matched_Norm_Sample_Barcode", "t_alt_count", "t_depth", "tcn_em", "lcn_em", "purity",
        copies.alias("mutation_copies")).distinct()


def seen_in_other_normals(kept: DataFrame, fillouts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Kept calls outside the hotspots whose allele the normals of other patients show too.

    ``counted`` patients had reads counted at the allele, ``shown`` of them in a
    normal with more than ``normal_alt_reads`` alternate ones. Patients are
    summed up per allele first and the call's own one is taken off, so an allele
    called in many patients is never paired with all of them.
    """
    panel = fillout_keep_first(fillouts.where(F.col("sample_role") == "normal")).select(
        "Chromosome", "Start_Position", "Reference_Allele", F.col("Tumor_Seq_Allele1").alias("Tumor_Seq_Allele2"),
        F.substring("barcode", 1, t.patient_prefix).alias("patient"), (F.col("altcount") > t.normal_alt_reads).alias("shows"))
    patients = panel.groupBy(*ALLELE, "patient").agg(F.max("shows").alias("own_shows"))
    everyone = patients.groupBy(*ALLELE).agg(F.count("*").alias("all_counted"), F.count_if("own_shows").alias("all_shown"))
    calls = kept.where(~F.col("hotspot_whitelist")).select(
        "batch_id", "var_tag", *ALLELE, F.substring("Tumor_Sample_Barcode", 1, t.patient_prefix).alias("patient")).distinct()
    own = F.col("own_shows")
    return calls.join(everyone, list(ALLELE)).join(patients, [*ALLELE, "patient"], "left").select(
        "batch_id", "var_tag", (F.col("all_counted") - own.isNotNull().cast("bigint")).alias("counted"),
        (F.col("all_shown") - F.coalesce(own, F.lit(False)).cast("bigint")).alias("shown")).where("shown >= 1")


def call_agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per tumor/normal pair: how far the filtered gene calls of two separate fits agree.

    ``first`` has one call per tumor and gene, ``second`` one per pair and
    gene, both as ``FACETS_CALL_em``. Only genes that both fits have are
    compared. Amplifications and deep deletions are events; an event is shared
    if both fits amplify or both delete the gene. Few shared events among many
    tell of a fit that can't be trusted.
    """
    key = ["batch_id", "Tumor_Sample_Barcode", "Hugo_Symbol"]
    genes = first.select(*key, F.col("FACETS_CALL_em").alias("one")).join(
        second.select(*key, "normal", F.col("FACETS_CALL_em").alias("two")), key)
    amplified = [is_member(F.col(c), AMP_CALLS) for c in ("one", "two")]
    deleted = [is_member(F.col(c), (HOMDEL,)) for c in ("one", "two")]
    return genes.groupBy("batch_id", "Tumor_Sample_Barcode", "normal").agg(
        F.count("*").alias("genes"), F.count_if(F.col("one").eqNullSafe(F.col("two"))).alias("same"),
        F.count_if(amplified[0] | deleted[0]).alias("events_first"),
        F.count_if(amplified[1] | deleted[1]).alias("events_second"),
        F.count_if((amplified[0] & amplified[1]) | (deleted[0] & deleted[1])).alias("events_both"))
