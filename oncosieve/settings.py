"""Tunable thresholds of the mutation and copy-number filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Every cut-off used by the filters, with the published defaults.

    Mutation filter: a call is removed when the matched normal shows more
    than ``normal_alt_reads`` alternate reads; alternate-read strand bias is
    only judged with at least ``min_var_depth`` supporting reads; indels with
    more than ``max_mismatches`` mismatches or a mapping quality below
    ``min_indel_mapq`` are flagged; total-strand bias only rescues a call at a
    mapping quality above ``rescue_mapq``.

    Copy-number filter: genome doubling when the elevated major copy-number
    fraction exceeds ``wgd_fraction``; total copy number of
    ``amp_total_cn`` or more is an amplification; amplifications and deep
    deletions are kept only on segments shorter than ``focal_length`` and
    with at most ``focal_genes`` genes (amplifications also when the total
    copy number exceeds ``high_amp_total_cn`` or the clonal fraction exceeds
    the purity-derived cut); the clonal-fraction cut is
    ``purity_factor`` x purity, or ``no_purity_cut`` when purity is unknown;
    filtered tumor-suppressor deletions on segments shorter than
    ``review_length`` go to manual review.

    Tumors whose barcodes share the first ``patient_prefix`` characters belong
    to one patient; in the batches of ``long_prefix_batches`` it takes
    ``long_patient_prefix`` characters.
    """

    normal_alt_reads: int = 3
    min_var_depth: int = 10
    max_mismatches: float = 2.0
    min_indel_mapq: float = 55.0
    rescue_mapq: float = 40.0
    filter_tag: str = "ccs_filter"

    patient_prefix: int = 10
    long_patient_prefix: int = 12
    long_prefix_batches: tuple[str, ...] = ()

    wgd_fraction: float = 0.5
    elevated_major_cn: int = 2
    amp_total_cn: int = 6
    high_amp_total_cn: int = 8
    focal_length: int = 10_000_000
    focal_genes: int = 10
    review_length: int = 25_000_000
    purity_factor: float = 0.6
    no_purity_cut: float = 10.0

    def patient(self, batch: Column, tumor: Column) -> Column:
        """The patient that a tumor barcode of a batch belongs to."""
        usual = F.substring(tumor, 1, self.patient_prefix)
        if not self.long_prefix_batches:
            return usual
        return F.when(batch.isin(*self.long_prefix_batches),
                      F.substring(tumor, 1, self.long_patient_prefix)).otherwise(usual)


DEFAULTS = Thresholds()
