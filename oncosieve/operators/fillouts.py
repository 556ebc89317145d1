"""Allele fillouts: keep-first dedupe, strand metrics, call evidence,
patient site lists and allele counting from read observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import barcode_cut, safe_ratio
from oncosieve.session import holds_at_most
from oncosieve.settings import DEFAULTS, Thresholds

FILLOUT_KEY = ("batch_id", "sample_role", "barcode", "Chromosome", "Start_Position",
               "Reference_Allele", "Tumor_Seq_Allele1")
COUNT_COLUMNS = ("refcount", "altcount", "totcount", "VF", "totcountFor", "refcountFor", "altcountFor")
SITE_KEY = ("batch_id", "sample", "chr", "pos", "ref", "alt")


def fillout_keep_first(fillouts: DataFrame) -> DataFrame:
    """One row per (batch, role, sample, site, allele): the earliest line wins.

    Written as a grouped ``min`` over a struct led by (source_file, line_no)
    so the pick is an aggregate rather than a window over each key. The rows are
    dealt without the role, as calls look them up by the role's own barcode:
    one shuffle serves both. Fillouts without a role column serve either role.
    """
    unrolled = [c for c in FILLOUT_KEY if c != "sample_role"]
    key = FILLOUT_KEY if "sample_role" in fillouts.columns else unrolled
    first = (fillouts.withColumn("barcode", barcode_cut(F.col("Tumor_Sample_Barcode")))
             .repartition(*unrolled)
             .groupBy(*key)
             .agg(F.min(F.struct("source_file", "line_no", *COUNT_COLUMNS)).alias("_first")))
    return first.select(*key, *[F.col(f"_first.{c}").alias(c)
                                        for c in ("source_file", "line_no") + COUNT_COLUMNS])


def forward_fraction(alt_forward: Column, alt: Column) -> Column:
    """Share of alternate reads on the forward strand; NULL without alternate reads."""
    return safe_ratio(alt_forward, alt)


def folded_fraction(fraction: Column) -> Column:
    """Fold a strand fraction to the minor strand: f if f <= 0.5 else 1 - f."""
    return F.when(fraction.isNull(), F.lit(None).cast("double")) \
            .when(fraction > 0.5, 1 - fraction).otherwise(fraction)


def fillout_strand_metrics(fillouts: DataFrame) -> DataFrame:
    """forVAF, folded forMAF, favoured strand and the one-strand flag per fillout line."""
    for_vaf = forward_fraction(F.col("altcountFor"), F.col("altcount"))
    out = fillouts.withColumn("forVAF", for_vaf)
    out = out.withColumns({
        "forMAF": folded_fraction(F.col("forVAF")),
        "FavStrand": F.when(F.col("forVAF").isNull(), F.lit(None).cast("string"))
                      .when(F.col("forVAF") > 0.5, "For").otherwise("Rev"),
    })
    return out.withColumn("Filt", F.col("forMAF").isNull() | (F.col("forMAF") == 0))


def _role_fillouts(first: DataFrame, role: str, barcode_as: str, prefix: str) -> DataFrame:
    own = first.where(F.col("sample_role") == role) if "sample_role" in first.columns else first
    return own.select(
        "batch_id",
        F.col("barcode").alias(barcode_as),
        "Chromosome", "Start_Position", "Reference_Allele",
        F.col("Tumor_Seq_Allele1").alias("Tumor_Seq_Allele2"),
        F.col("altcount").alias(f"{prefix}_altcount"),
        F.col("totcount").alias(f"{prefix}_totcount"),
        F.col("altcountFor").alias(f"{prefix}_altcountFor"),
        F.lit(True).alias(f"_{prefix}_matched"),
    )


def with_tumor_fillout(current: DataFrame, first: DataFrame) -> DataFrame:
    """Attach the tumor's own fillout at the call's allele: Tfill_altcount,
    Tfill_forMAF (minor-strand share of alternate reads) and Tfill_Filt
    (no alternate read on the minor strand; NULL when there is no fillout)."""
    fill = _role_fillouts(first, "tumor", "Tumor_Sample_Barcode", "Tfill")
    out = current.join(fill, ["batch_id", "Tumor_Sample_Barcode", "Chromosome", "Start_Position",
                              "Reference_Allele", "Tumor_Seq_Allele2"], "left")
    f = forward_fraction(F.col("Tfill_altcountFor"), F.col("Tfill_altcount"))
    out = out.withColumn("Tfill_forMAF", F.least(f, 1 - f))
    out = out.withColumn(
        "Tfill_Filt",
        F.when(F.col("_Tfill_matched").isNull(), F.lit(None).cast("boolean"))
         .otherwise(F.col("Tfill_forMAF").isNull() | (F.col("Tfill_forMAF") == 0)))
    return out.drop("_Tfill_matched", "Tfill_totcount", "Tfill_altcountFor")


def with_normal_fillout(current: DataFrame, first: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Attach the matched normal's alternate read count and ``normreads``."""
    fill = _role_fillouts(first, "normal", "Matched_Norm_Sample_Barcode", "Nfill")
    out = current.join(fill, ["batch_id", "Matched_Norm_Sample_Barcode", "Chromosome", "Start_Position",
                              "Reference_Allele", "Tumor_Seq_Allele2"], "left")
    out = out.withColumn(
        "normreads",
        F.when(F.col("Nfill_altcount").isNull(), F.lit(None).cast("string"))
         .when(F.col("Nfill_altcount") > t.normal_alt_reads, "remove").otherwise("ok"))
    return out.drop("_Nfill_matched", "Nfill_totcount", "Nfill_altcountFor")


def with_site_fillouts(calls: DataFrame, current: DataFrame, first: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """``calls``, some or all rows of ``current``, with their tumor's and their normal's fillout.

    The fillouts are looked up for the distinct called alleles, which are narrow
    rows, and gathered per site of a tumor (a site has few alleles). Calls that
    are dealt by their sites already are not shuffled again.
    """
    site = ["batch_id", "Tumor_Sample_Barcode", "Chromosome", "Start_Position"]
    allele = ["Reference_Allele", "Tumor_Seq_Allele2"]
    normal = "Matched_Norm_Sample_Barcode"
    called = current.select(*site, *allele, normal).repartition(*site, *allele).distinct()
    found = with_normal_fillout(with_tumor_fillout(called, first), first, t)
    added = [c for c in found.columns if c not in called.columns]
    sites = found.groupBy(*site).agg(F.collect_list(F.struct(*allele, normal, *added)).alias("_alleles"))

    def same_call(found: Column) -> Column:
        return (found[allele[0]].eqNullSafe(F.col(allele[0])) & found[allele[1]].eqNullSafe(F.col(allele[1]))
                & found[normal].eqNullSafe(F.col(normal)))

    out = calls.join(sites, site, "left").withColumn("_own", F.get(F.filter("_alleles", same_call), F.lit(0)))
    return out.select(*calls.columns, *[F.col(f"_own.{c}").alias(c) for c in added])


SAMPLE_LIST_BROADCAST_ROWS = 500_000


def patient_site_lists(current: DataFrame, t: Thresholds = DEFAULTS, salt_buckets: int = 32,
                       broadcast_rows: int = SAMPLE_LIST_BROADCAST_ROWS) -> DataFrame:
    """Every sample of a patient (its tumors and their matched normals) at
    every distinct call site of that patient in the batch.

    The per-patient sample list has one row per sample. When a bounded
    count proves it holds at most ``broadcast_rows`` rows it is broadcast,
    so the distinct sites are expanded where they are, without another
    shuffle. Beyond that the join is a shuffle join, salted because one
    patient may hold a large share of all sites: sites are spread over
    ``salt_buckets`` by a hash of the site and the sample list is
    replicated to every bucket.
    """
    calls = current.withColumn("patient", t.patient(F.col("batch_id"), F.col("Tumor_Sample_Barcode")))
    sites = calls.select("batch_id", "patient", "Chromosome", "Start_Position",
                         "Reference_Allele", "Tumor_Seq_Allele2").distinct()
    samples = (calls.select("batch_id", "patient", F.explode(F.array(
        F.struct(F.col("Tumor_Sample_Barcode").alias("sample"), F.lit("tumor").alias("sample_role")),
        F.struct(F.col("Matched_Norm_Sample_Barcode").alias("sample"), F.lit("normal").alias("sample_role")),
    )).alias("s")).select("batch_id", "patient", "s.sample", "s.sample_role").distinct())
    columns = ("batch_id", "patient", "sample", "sample_role", "Chromosome", "Start_Position",
               "Reference_Allele", "Tumor_Seq_Allele2")
    if holds_at_most(samples, broadcast_rows):
        return sites.join(F.broadcast(samples), ["batch_id", "patient"]).select(*columns)
    salted_sites = sites.withColumn("_salt", F.pmod(F.xxhash64(
        "Chromosome", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele2"), F.lit(salt_buckets)))
    salted_samples = samples.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_sites.join(salted_samples, ["batch_id", "patient", "_salt"]).select(*columns)


def observation_counts(observations: DataFrame) -> DataFrame:
    """Read counts per (batch, sample, site, allele) from one-row-per-read observations.

    A plain grouped aggregate: partial counts are combined map-side, so a
    site with very many reads never sends its reads through one task.
    """
    fwd = F.col("is_forward")
    return observations.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("totcount"),
        F.count_if(F.col("ref_seen")).alias("refcount"),
        F.count_if(F.col("alt_seen")).alias("altcount"),
        F.count_if(fwd).alias("totcountFor"),
        F.count_if(F.col("ref_seen") & fwd).alias("refcountFor"),
        F.count_if(F.col("alt_seen") & fwd).alias("altcountFor"),
    )


def allele_fillout_counts(site_lists: DataFrame, observations: DataFrame) -> DataFrame:
    """Allele counts for every site-list row, zero when no read matches."""
    sites = site_lists.select(
        "batch_id", "sample",
        F.col("Chromosome").alias("chr"), F.col("Start_Position").alias("pos"),
        F.col("Reference_Allele").alias("ref"), F.col("Tumor_Seq_Allele2").alias("alt"),
    )
    counts = observation_counts(observations)
    out = sites.join(counts, list(SITE_KEY), "left")
    names = ("totcount", "refcount", "altcount", "totcountFor", "refcountFor", "altcountFor")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in names})
    return out.select(*SITE_KEY, *names, safe_ratio(F.col("altcount"), F.col("totcount")).alias("VF"))


def counts_as_fillouts(counts: DataFrame) -> DataFrame:
    """Allele counts in the shape of delivered fillouts, without a role: they serve a sample as a tumor and as a normal."""
    return counts.select(
        "batch_id", F.col("sample").alias("Tumor_Sample_Barcode"), F.col("chr").alias("Chromosome"),
        F.col("pos").alias("Start_Position"), F.col("ref").alias("Reference_Allele"), F.col("alt").alias("Tumor_Seq_Allele1"),
        *COUNT_COLUMNS, F.lit("counted").alias("source_file"), F.lit(0).cast("bigint").alias("line_no"))
