"""Gene-level copy-number re-call and focal filter.

For every tumor: the genome fraction with elevated major copy number decides
genome doubling; each gene's fitted (total, minor) copy numbers are re-called
through the state lookup; amplifications and deep deletions that are not
focal (long segment, many genes, low clonal fraction) are filtered; filtered
deep deletions of tumor-suppressor genes are listed for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncosieve.functions import is_member, r_ifelse, safe_ratio, str_c_key, null_text
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.schemas import SCHEMAS

AMP_CALLS = ("AMP", "AMP (LOH)", "AMP (BALANCED)")
HOMDEL = "HOMDEL"
ILLOGICAL = "ILLOGICAL"
TUMOR = ("batch_id", "Tumor_Sample_Barcode")
SEGMENT = ("batch_id", "Tumor_Sample_Barcode", "chr", "seg_start", "seg_end")
LOOKUP_ROWS_BOUND = 100_000


def with_segment_fields(genes: DataFrame) -> DataFrame:
    """Add ``mcn_em`` = tcn_em - lcn_em and ``seg_len`` = seg_end - seg_start."""
    return genes.withColumns({
        "mcn_em": F.col("tcn_em") - F.col("lcn_em"),
        "seg_len": F.col("seg_end") - F.col("seg_start"),
    })


def elevated_fraction(genes: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per tumor: length share of its distinct segments with major copy number >= 2.

    NULL when any segment length is unknown or the total length is 0; a
    segment with unknown major copy number counts in the total only.
    """
    segs = (with_segment_fields(genes)
            .select(*TUMOR, "chr", "seg_start", "seg_end", "mcn_em", "seg_len").distinct())
    agg = segs.groupBy(*TUMOR).agg(
        F.sum(F.when(F.col("mcn_em") >= t.elevated_major_cn, F.col("seg_len")).otherwise(0)).alias("_num"),
        F.sum("seg_len").alias("_den"),
        F.max(F.col("seg_len").isNull()).alias("_any_null"),
    )
    frac = F.when(F.col("_any_null"), F.lit(None).cast("double")).otherwise(
        safe_ratio(F.coalesce(F.col("_num"), F.lit(0)), F.col("_den")))
    return agg.select(*TUMOR, frac.alias("frac"))


def wgd_label(frac, t: Thresholds = DEFAULTS):
    return r_ifelse(frac > t.wgd_fraction, F.lit("WGD"), F.lit("no WGD"))


def genome_doubling(genes: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per tumor: re-called genome doubling label and the label given in the input."""
    given = genes.groupBy(*TUMOR).agg(F.min("WGD").alias("WGD_given"))
    return (elevated_fraction(genes, t).join(given, list(TUMOR))
            .select(*TUMOR, wgd_label(F.col("frac"), t).alias("WGD_em"), "WGD_given", "frac"))


def segment_gene_count(genes: DataFrame) -> DataFrame:
    """Add ``count``: genes on the same tumor segment (NULL ends compare equal).

    A window count: one group is one segment of one tumor, bounded by the
    number of genes on a chromosome, whatever the size of the cohort.
    """
    return genes.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy(*SEGMENT)))


def lookup_first_match(lookup: DataFrame) -> DataFrame:
    """Per (WGD, mcn, lcn): call and number of its first listed row, and the row count."""
    return (lookup.groupBy("WGD", "mcn", "lcn")
            .agg(F.min_by(F.struct("FACETS_CALL", "FACETS_CNA"), "row_no").alias("_first"),
                 F.count(F.lit(1)).alias("rows"))
            .select("WGD", "mcn", "lcn", "_first.FACETS_CALL", "_first.FACETS_CNA", "rows"))


def call_numbers(lookup: DataFrame) -> DataFrame:
    """Per call text: the number of its first listed row."""
    return (lookup.groupBy("FACETS_CALL")
            .agg(F.min_by("FACETS_CNA", "row_no").alias("FACETS_CNA")))


def small_reference(df: DataFrame):
    """A function marking tables derived from ``df`` for broadcast, when ``df`` itself
    is proven to hold at most ``LOOKUP_ROWS_BOUND`` rows (one bounded count).

    Grouped or filtered tables of a reference table are never larger than it,
    so one count proves the bound for all of them.
    """
    small = df.limit(LOOKUP_ROWS_BOUND + 1).count() <= LOOKUP_ROWS_BOUND
    return F.broadcast if small else (lambda derived: derived)


def recall(genes: DataFrame, lookup: DataFrame, t: Thresholds = DEFAULTS, mark=None) -> DataFrame:
    """Add WGD_em, frac, mcn_em, seg_len, emtag and the re-call ``FACETS_CALL_em``.

    The state key (WGD_em, mcn_em, lcn_em) is looked up (first listed row
    wins); an unmatched key keeps its text. Total copy number at or above
    ``amp_total_cn`` is 'AMP'; a call with both copy numbers known that is
    not one of the lookup's calls is 'ILLOGICAL'.
    """
    mark = mark or small_reference(lookup)
    wgd = elevated_fraction(genes, t).withColumn("WGD_em", wgd_label(F.col("frac"), t))
    out = with_segment_fields(genes).join(wgd, list(TUMOR), "left")
    out = out.withColumn("emtag", str_c_key(F.col("WGD_em"), F.col("mcn_em"), F.col("lcn_em"), sep=";"))
    first = mark(lookup_first_match(lookup).select(
        F.col("WGD").alias("WGD_em"), F.col("mcn").alias("mcn_em"), F.col("lcn").alias("lcn_em"),
        F.col("FACETS_CALL").alias("_call_lu")))
    out = out.join(first, ["WGD_em", "mcn_em", "lcn_em"], "left")
    out = out.withColumn("_call0", F.when(F.col("emtag").isNull(), null_text())
                         .otherwise(F.coalesce(F.col("_call_lu"), F.col("emtag"))))
    known = mark(lookup.select(F.col("FACETS_CALL").alias("_call0")).distinct()
                 .withColumn("_known", F.lit(True)))
    out = out.join(known, ["_call0"], "left")
    both = F.col("tcn_em").isNotNull() & F.col("lcn_em").isNotNull()
    call = (F.when(F.col("tcn_em").isNull(), null_text())
            .when(F.col("tcn_em") >= t.amp_total_cn, "AMP")
            .when(both & F.col("_known").isNull(), ILLOGICAL)
            .otherwise(F.col("_call0")))
    return out.withColumn("FACETS_CALL_em", call).drop("_call_lu", "_call0", "_known")


def with_cf_cut(genes: DataFrame, cuts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Attach the tumor's clonal-fraction cut; an unmatched tumor gets ``no_purity_cut``."""
    return (genes.join(cuts.select(*TUMOR, "CFcut"), list(TUMOR), "left")
            .withColumn("CFcut", F.coalesce(F.col("CFcut"), F.lit(t.no_purity_cut))))


def focal_filter(recalled: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Keep focal amplifications and deep deletions, mark the rest 'ccs_filter'.

    Needs ``FACETS_CALL_em``, ``seg_len``, ``count``, ``tcn_em``, ``cf_em``,
    ``CFcut``. Keeps the call before filtering as ``FACETS_CALL_ori``.
    Other calls pass unchanged; an undecided test makes the call NULL.
    """
    c = F.col
    call = c("FACETS_CALL_em")
    short = c("seg_len") < t.focal_length
    few = c("count") <= t.focal_genes
    amp_keep = is_member(call, AMP_CALLS) & short & (
        (c("tcn_em") > t.high_amp_total_cn) | few | (c("cf_em") > c("CFcut")))
    homdel_keep = (F.coalesce(call == HOMDEL, F.lit(False))) & short & few
    filtered = F.when(~is_member(call, AMP_CALLS + (HOMDEL,)), call).otherwise(
        r_ifelse(amp_keep, call, r_ifelse(homdel_keep, call, F.lit(t.filter_tag))))
    return recalled.withColumns({"FACETS_CALL_ori": call, "FACETS_CALL_em": filtered})


def filter_reasons(filtered: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per batch and call before the focal filter (amplifications and deep
    deletions only): gene rows and tumors by outcome.

    ``reason`` is 'kept', 'undecided' (a tested value is missing), or for a
    filtered call the first test it failed: 'long_segment' (segment of
    ``focal_length`` or more), 'many_genes' (a deep deletion on a segment
    with more than ``focal_genes`` genes) or 'amp_not_supported' (an
    amplification with neither a high copy number, few genes nor a clonal
    fraction above the cut).
    """
    c = F.col
    call = c("FACETS_CALL_ori")
    long_segment = F.coalesce(c("seg_len") >= t.focal_length, F.lit(False))
    reason = (F.when(c("FACETS_CALL_em").isNull(), "undecided")
              .when(c("FACETS_CALL_em") != t.filter_tag, "kept")
              .when(long_segment, "long_segment")
              .when(call == HOMDEL, "many_genes")
              .otherwise("amp_not_supported"))
    return (filtered.where(is_member(call, AMP_CALLS + (HOMDEL,)))
            .groupBy("batch_id", call.alias("call"), reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("genes"), F.count_distinct("Tumor_Sample_Barcode").alias("tumors")))


def tumor_suppressors(annotation: DataFrame) -> DataFrame:
    """Distinct gene symbols marked as tumor suppressors (NULL marks count as not)."""
    return annotation.where(F.col("tsg")).select("hugoSymbol").distinct()


# Working columns of the filter, in the order a manual review reads them: genome
# doubling, state key, segment length and gene count, clonal-fraction cut,
# the call before and after the focal filter and its numeric code.
REVIEW_WORKING_COLUMNS = ("WGD_em", "frac", "mcn_em", "emtag", "seg_len", "count", "CFcut",
                          "FACETS_CALL_ori", "FACETS_CALL_em", "FACETS_CNA_em")


def tsg_review(filtered: DataFrame, annotation: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Filtered deep deletions of tumor-suppressor genes on segments shorter than
    ``review_length``: the gene row's own columns, then the filter's working columns."""
    tsg = small_reference(annotation)(
        tumor_suppressors(annotation).withColumnRenamed("hugoSymbol", "Hugo_Symbol"))
    own = [c for c in filtered.columns if c not in REVIEW_WORKING_COLUMNS]
    gene_columns = [c.split()[0] for c in SCHEMAS["gene_cna"].split(",")]
    own = [c for c in gene_columns if c in own] + [c for c in own if c not in gene_columns]
    return (filtered.where((F.col("FACETS_CALL_em") == t.filter_tag) & (F.col("FACETS_CALL_ori") == HOMDEL)
                           & (F.col("seg_len") < t.review_length))
            .join(tsg, ["Hugo_Symbol"], "left_semi")
            .select(*own, *REVIEW_WORKING_COLUMNS))


def numeric_call(filtered: DataFrame, lookup: DataFrame, t: Thresholds = DEFAULTS, mark=None) -> DataFrame:
    """Add ``FACETS_CNA_em``: the call's first listed number, 0 for filtered calls,
    NULL for illogical ones (and for text the lookup does not know)."""
    mark = mark or small_reference(lookup)
    numbers = mark(call_numbers(lookup).select(
        F.col("FACETS_CALL").alias("FACETS_CALL_em"), F.col("FACETS_CNA").alias("_cna_lu")))
    out = filtered.join(numbers, ["FACETS_CALL_em"], "left")
    cna = (F.when(F.col("FACETS_CALL_em") == t.filter_tag, F.lit(0))
           .when(F.col("FACETS_CALL_em") == ILLOGICAL, F.lit(None).cast("int"))
           .otherwise(F.col("_cna_lu")))
    return out.withColumn("FACETS_CNA_em", cna.cast("int")).drop("_cna_lu")


def final_gene_table(numbered: DataFrame, original_columns: list[str]) -> DataFrame:
    """Original columns without the old call, number and major copy number;
    the new ``FACETS_CNA`` and ``FACETS_CALL`` last."""
    keep = [c for c in original_columns if c not in ("FACETS_CNA", "FACETS_CALL", "mcn")]
    return numbered.select(*keep, F.col("FACETS_CNA_em").alias("FACETS_CNA"),
                           F.col("FACETS_CALL_em").alias("FACETS_CALL"))


def filter_gene_calls(genes: DataFrame, lookup: DataFrame, cuts: DataFrame,
                      t: Thresholds = DEFAULTS) -> DataFrame:
    """Whole re-call and filter chain with every working column kept.

    Every step is keyed by the tumor or finer (genes per segment, genome
    doubling, clonal-fraction cut), so one partitioning of the gene rows by
    tumor serves them all and the gene table is shuffled once. A tumor's
    rows are bounded by the number of genes, so the key cannot be hot.
    """
    mark = small_reference(lookup)
    genes = genes.repartition(*TUMOR)
    out = recall(segment_gene_count(genes), lookup, t, mark)
    out = with_cf_cut(out, cuts, t)
    return numeric_call(focal_filter(out, t), lookup, t, mark)


def filter_pair_calls(genes: DataFrame, lookup: DataFrame, purity: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """``filter_gene_calls`` for gene rows that also carry a ``normal``: each tumor/normal pair counts as a tumor of its own."""
    pair = F.struct("Tumor_Sample_Barcode", "normal")
    cuts = purity.withColumnsRenamed({"T": "Tumor_Sample_Barcode", "N": "normal"}).select(
        "batch_id", pair.alias("Tumor_Sample_Barcode"), "CFcut")
    filtered = filter_gene_calls(genes.withColumn("Tumor_Sample_Barcode", pair).drop("normal"), lookup, cuts, t)
    return filtered.withColumns({"normal": F.col("Tumor_Sample_Barcode.normal"),
                                 "Tumor_Sample_Barcode": F.col("Tumor_Sample_Barcode.Tumor_Sample_Barcode")})


def call_changes(numbered: DataFrame) -> DataFrame:
    """Per batch: genes by original call and new filtered call (NULL kept as its own value)."""
    return (numbered.groupBy("batch_id", F.col("FACETS_CALL").alias("FACETS_CALL_original"),
                             F.col("FACETS_CALL_em").alias("FACETS_CALL_filtered"))
            .agg(F.count(F.lit(1)).alias("genes")))


def call_distribution(genes: DataFrame) -> DataFrame:
    """Per batch: genes and tumors by incoming call and genome-doubling label."""
    return (genes.groupBy("batch_id", "WGD", "FACETS_CALL")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Tumor_Sample_Barcode").alias("tumors")))
