"""Verdicts of the mutation post-filter and the tagging of the call table.

Flow for one run over all batches:

1. calls matched to first-caller records (site or deletion anchor) carry the
   record's flags (mapping quality, strand, total-strand bias);
2. each call also carries its second-caller rescue mark and the tumor and
   matched-normal fillout evidence at its allele;
3. ``removefinal`` is decided per matched row by ordered null-aware tests;
4. second-caller-only calls get their own, simpler verdict;
5. every distinct original call is tagged when any verdict row of its
   ``var_tag`` says remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncosieve.functions import r_ifelse, null_text
from oncosieve.operators.calls import content_columns, var_alli, var_tag
from oncosieve.operators.fillouts import fillout_keep_first, with_normal_fillout, with_site_fillouts
from oncosieve.operators.flags import with_record_flags
from oncosieve.operators.records import (
    first_caller, records_by_site, with_rescue_flag,
)
from oncosieve.settings import DEFAULTS, Thresholds

RECORD_FLAG_COLUMNS = ("info_TYPE", "NM", "MQ", "VD", "forA", "revA", "forR", "revR",
                       "fortot", "revtot", "LMQ", "strandfilt2", "refbias", "refbiasfix")


def matched_evidence(current: DataFrame, vcf: DataFrame, fillouts: DataFrame,
                     t: Thresholds = DEFAULTS, sited: DataFrame | None = None) -> DataFrame:
    """One row per (call, first-caller record, kind) with every evidence column.

    ``sited`` are the first caller's records as ``records_by_site`` gives them,
    where they are known already; ``vcf`` then needs the second caller's only.
    """
    def flagged(records: DataFrame, *more: str) -> DataFrame:
        place = ["batch_id", "sample_id", "CHROM", "POS", "source_file", "line_no", *more]
        return with_record_flags(records.select(*place, "INFO", "FORMAT", "SAMPLE"), t).select(*place, *RECORD_FLAG_COLUMNS)

    records = (records_by_site(flagged(first_caller(vcf)), current) if sited is None
               else flagged(sited, "site_pos", "kind"))
    # The rescue mark, the fillouts and the records all come by the call's site
    # (batch, tumor, chrom, pos), so one shuffle of the calls serves them.
    calls = with_site_fillouts(with_rescue_flag(current, vcf), current, fillout_keep_first(fillouts), t)
    site = {"batch_id": "batch_id", "sample_id": "Tumor_Sample_Barcode", "CHROM": "Chromosome", "site_pos": "Start_Position"}
    found = records.select(
        *[F.col(c).alias(as_name) for c, as_name in site.items()], F.col("POS").alias("record_pos"),
        F.col("source_file").alias("record_file"), F.col("line_no").alias("record_line"), *RECORD_FLAG_COLUMNS, "kind")
    added = [c for c in found.columns if c not in site.values()]
    return calls.join(found, list(site.values())).select(*calls.columns, *added)


def with_diagnostics(matched: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Interim flags: remove, strandfiltnew, removenew and strandtog."""
    c = F.col
    rescued = c("mutres") == "rescue"
    out = matched.withColumns({
        "remove": F.when(rescued, "ok").otherwise(
            r_ifelse(c("strandfilt2") == "remove", F.lit("remove"),
                     r_ifelse(c("LMQ") == "remove", F.lit("remove"), F.lit("ok")))),
        "strandfiltnew": r_ifelse(c("strandfilt2") == "remove",
                                  r_ifelse(c("refbias") == "keep", F.lit("ok"), F.lit("remove")),
                                  c("strandfilt2")),
    })
    fillout_says = r_ifelse(c("Tfill_Filt"), F.lit("remove"), F.lit("ok"))
    rescue_or_fillout = F.when(rescued, "ok").otherwise(fillout_says)
    return out.withColumns({
        "removenew": F.when(rescued, "ok").otherwise(
            r_ifelse(c("strandfiltnew") == "remove", F.lit("remove"),
                     r_ifelse(c("LMQ") == "remove", F.lit("remove"), F.lit("ok")))),
        "strandtog": r_ifelse(
            c("strandfilt2") == "ok", F.lit("ok"),
            r_ifelse(c("refbias") == "keep",
                     r_ifelse(c("MQ") > t.rescue_mapq, F.lit("ok"), rescue_or_fillout),
                     rescue_or_fillout)),
    })


PASSED = "passed"


def first_caller_tests(t: Thresholds = DEFAULTS) -> list[tuple[str, object, object]]:
    """The ordered tests of the first-caller verdict as (name, test, outcome).

    The first test that holds decides; a NULL outcome means the deciding
    input is missing. Every test is reached only when the earlier ones are
    false (never NULL), so no test is skipped by a missing value. When none
    holds the call passes (``PASSED``, 'ok').
    """
    c = F.col
    not_snv = c("TYPE") != "SNV"
    ok, remove, missing = F.lit("ok"), F.lit("remove"), null_text()
    return [
        ("set_missing", c("set").isNull(), missing),
        ("not_first_caller", c("set") != "VarDict", ok),
        ("hotspot_missing", c("hotspot_whitelist").isNull(), missing),
        ("hotspot", c("hotspot_whitelist"), ok),
        ("normal_missing", c("Nfill_altcount").isNull(), missing),
        ("normal_reads", c("Nfill_altcount") > t.normal_alt_reads, remove),
        ("type_missing", c("TYPE").isNull(), missing),
        ("indel_quality_missing", not_snv & c("LMQ").isNull(), missing),
        ("indel_quality", not_snv & (c("LMQ") == "remove"), remove),
        ("strand_missing", c("strandfilt2").isNull(), missing),
        ("strand_ok", c("strandfilt2") == "ok", ok),
        ("refbias_missing", c("refbiasfix").isNull(), missing),
        ("refbias_keep", c("refbiasfix") == "keep", ok),
        ("rescued", c("mutres") == "rescue", ok),
        ("fillout_missing", c("Tfill_forMAF").isNull(), remove),
        ("fillout_one_strand", c("Tfill_forMAF") == 0, remove),
    ]


def _first_holding(tests, pick: int, otherwise):
    chain = None
    for test in tests:
        chain = F.when(test[1], test[pick]) if chain is None else chain.when(test[1], test[pick])
    return chain.otherwise(otherwise)


def first_caller_removefinal(t: Thresholds = DEFAULTS):
    """The seventeen ordered tests of the first-caller verdict (NULL-aware)."""
    return _first_holding(first_caller_tests(t), 2, F.lit("ok"))


def first_caller_decided_by(t: Thresholds = DEFAULTS):
    """Name of the test that decided the first-caller verdict (``PASSED`` when none held)."""
    return _first_holding(first_caller_tests(t), 0, F.lit(PASSED))


def first_caller_verdict(current: DataFrame, vcf: DataFrame, fillouts: DataFrame,
                         t: Thresholds = DEFAULTS, sited: DataFrame | None = None) -> DataFrame:
    """Matched rows (see ``matched_evidence``) with diagnostics, ``removefinal``, ``var_tag`` and ``var_alli``."""
    return with_first_verdict(matched_evidence(current, vcf, fillouts, t, sited), t)


def with_first_verdict(matched: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """What ``first_caller_verdict`` adds to each row of ``matched_evidence``."""
    return with_diagnostics(matched, t).withColumns({
        "removefinal": first_caller_removefinal(t),
        "decided_by": first_caller_decided_by(t),
        "var_tag": var_tag(),
        "var_alli": var_alli(),
    })


def second_caller_only_verdicts(current: DataFrame, fillouts: DataFrame,
                                t: Thresholds = DEFAULTS) -> DataFrame:
    """Verdict for distinct calls made by the second caller alone.

    Hotspots are kept; otherwise more than ``normal_alt_reads`` alternate
    reads in the matched normal removes the call.
    """
    calls = (current.where(F.col("set") == "MuTect")
             .select("batch_id", "Tumor_Sample_Barcode", "Matched_Norm_Sample_Barcode", "Chromosome",
                     "Start_Position", "End_Position", "Reference_Allele", "Tumor_Seq_Allele2",
                     "hotspot_whitelist")
             .distinct())
    out = with_normal_fillout(calls, fillout_keep_first(fillouts), t)
    c = F.col
    verdict = (F.when(c("hotspot_whitelist").isNull(), null_text())
               .when(c("hotspot_whitelist"), "ok")
               .when(c("Nfill_altcount").isNull(), null_text())
               .when(c("Nfill_altcount") > t.normal_alt_reads, "remove")
               .otherwise("ok"))
    return out.withColumns({"removefinal": verdict, "var_tag": var_tag(), "var_alli": var_alli()})


def removed_tags(first_verdict: DataFrame, second_verdict: DataFrame) -> DataFrame:
    """Distinct (batch, var_tag) that any verdict row removes; NULL tags never match."""
    def removed(df: DataFrame) -> DataFrame:
        return df.where((F.col("removefinal") == "remove") & F.col("var_tag").isNotNull()) \
                 .select("batch_id", "var_tag")
    return removed(first_verdict).unionByName(removed(second_verdict)).distinct()


def tag_calls(current: DataFrame, first_verdict: DataFrame, second_verdict: DataFrame,
              t: Thresholds = DEFAULTS) -> DataFrame:
    """Distinct original calls with ``var_tag``, ``var_alli``, ``removefinal``
    and FILTER rewritten: 'PASS' becomes the tag, other values get ',<tag>'
    appended when removed; NULL FILTER stays NULL."""
    return with_tags(calls_with_removal(current, first_verdict, second_verdict), t)


def calls_with_removal(current: DataFrame, first_verdict: DataFrame, second_verdict: DataFrame) -> DataFrame:
    """Distinct original calls; ``_removed`` is true where a verdict removes them, else null.

    The rows come out in ranges of batch and tag, so few tasks hold rows of the
    same batch and they can be written per batch as they are.
    """
    # Equal calls and the tags to remove meet in one shuffle of the calls.
    base = current.select(content_columns(current)).withColumns({"var_tag": var_tag(), "_call": F.lit(True)})
    gone = removed_tags(first_verdict, second_verdict).where("batch_id IS NOT NULL").withColumn("_removed", F.lit(True))
    tag = ["batch_id", "var_tag"]
    return (base.unionByName(gone, allowMissingColumns=True).repartitionByRange(*tag)
            .withColumn("_removed", F.max("_removed").over(Window.partitionBy(*tag)))
            .where("_call").drop("_call").distinct().drop("var_tag"))


def with_tags(calls: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """What ``tag_calls`` adds to each row of ``calls_with_removal``."""
    removed = F.coalesce(F.col("_removed"), F.lit(False))
    tag = t.filter_tag
    first = ["batch_id", var_tag().alias("var_tag")]
    return (calls.select(*first, *[c for c in calls.columns if c != "batch_id"]).withColumns({
        "var_alli": var_alli(),
        "removefinal": F.when(removed, "remove").otherwise("ok"),
        "FILTER": F.when(removed & (F.col("FILTER") == "PASS"), F.lit(tag))
                   .when(removed, F.concat(F.col("FILTER"), F.lit("," + tag)))
                   .otherwise(F.col("FILTER")),
    }).drop("_removed"))
