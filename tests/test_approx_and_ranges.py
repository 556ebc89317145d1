"""Approximate aggregates against exact values, and the binned range join
against a brute-force overlap search."""

import math

import pandas as pd
import pytest

from builders import table
from oncosieve.operators import gene_level as gl
from oncosieve.plans import reports
from oncosieve.sources.tables import read_table


def exact_current(spark, folder):
    calls = read_table(spark, folder, "mutation_calls").toPandas()
    newest = calls.groupby("source_file")["file_time"].transform("max")
    return calls[calls["file_time"] == newest]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, name):
    folder = f"{data_root}/{name}"
    cur = exact_current(spark, folder)
    cur = cur[cur["t_depth"].fillna(0) > 0].copy()
    cur["vaf"] = cur["t_alt_count"] / cur["t_depth"]
    got = reports.approx_allele_fraction_quantiles(spark, folder).toPandas()
    assert len(got) == cur.groupby(["batch_id", "Variant_Type"]).ngroups
    for _, row in got.iterrows():
        values = sorted(cur[(cur.batch_id == row.batch_id) & (cur.Variant_Type == row.Variant_Type)]["vaf"].dropna())
        n = len(values)
        assert row["values"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_distinct_sites_within_five_percent(spark, data_root, name):
    folder = f"{data_root}/{name}"
    cur = exact_current(spark, folder)
    got = {r["batch_id"]: (r["sites"], r["rows"]) for r in reports.approx_distinct_sites(spark, folder).collect()}
    exact = {b: (g[["Chromosome", "Start_Position"]].drop_duplicates().shape[0], len(g))
             for b, g in cur.groupby("batch_id")}
    exact[None] = (cur[["Chromosome", "Start_Position"]].drop_duplicates().shape[0], len(cur))
    assert set(got) == set(exact)
    for key, (sites, rows) in exact.items():
        assert rows == got[key][1]
        assert abs(got[key][0] - sites) <= 0.05 * sites


def brute_force_gene_calls(segments, targets, pairs):
    pairs = pairs[(pairs["N"] != "na") & (pairs["T"] != "na")].drop_duplicates(["batch_id", "N", "T"])
    first = segments.groupby(["batch_id", "sample"])["source_file"].transform("min")
    segments = segments[segments.source_file == first]
    out = {}
    for _, p in pairs.iterrows():
        segs = segments[(segments.batch_id == p.batch_id) & (segments["sample"] == f"{p['T']}__{p['N']}")]
        for _, g in targets.iterrows():
            best = None
            for _, s in segs[segs.chr == g.chr].iterrows():
                if g.gene_start <= s.seg_end and g.gene_end >= s.seg_start:
                    ov = min(g.gene_end, s.seg_end) - max(g.gene_start, s.seg_start) + 1
                    if best is None or ov > best[0] or (ov == best[0] and s.seg_start < best[1]):
                        best = (ov, s.seg_start, s.seg_end, s.tcn_em)
            if best:
                out[(p.batch_id, p["T"], p["N"], g.Hugo_Symbol)] = (best[1], best[2], best[3])
    return out


def test_binned_overlap_equals_brute_force(spark):
    def seg(s, c, a, b, tcn, f="/fit/a/run1/x.cncf.txt"):
        return dict(sample=s, chr=c, seg_start=a, seg_end=b, num_mark=10, tcn_em=tcn, lcn_em=1, cf_em=0.5,
                    batch_id="B1", source_file=f)

    pair = "T1__N1"
    segments = [seg(pair, "1", 1, 999, 2), seg(pair, "1", 1000, 2500, 3), seg(pair, "1", 2501, 9000, 4),
                seg(pair, "2", 500, 600, 5), seg(pair, "2", 550, 700, 6),
                seg(pair, "1", 1, 9000, 9, f="/fit/a/run2/x.cncf.txt"),
                seg("T2__N2", "1", 1, 5000, 1)]
    targets = [dict(Hugo_Symbol=f"G{i}", chr=c, gene_start=a, gene_end=b) for i, (c, a, b) in enumerate([
        ("1", 900, 1100), ("1", 999, 1000), ("1", 2000, 3100), ("1", 9000, 9500), ("1", 9001, 9100),
        ("2", 560, 590), ("2", 600, 650), ("3", 1, 10)])]
    pairs = [dict(N="N1", T="T1", batch_id="B1", source_file="p", line_no=1),
             dict(N="N1", T="T1", batch_id="B1", source_file="p", line_no=2),
             dict(N="na", T="T2", batch_id="B1", source_file="p", line_no=3)]
    seg_df, tgt_df, pair_df = (table(spark, "cn_segments", segments), table(spark, "gene_targets", targets),
                               table(spark, "sample_pairs", pairs))
    want = brute_force_gene_calls(pd.DataFrame(segments), pd.DataFrame(targets), pd.DataFrame(pairs))
    for width in (100, 1000, 5_000_000):
        got = {(r.batch_id, r.Tumor_Sample_Barcode, r.normal, r.Hugo_Symbol): (r.seg_start, r.seg_end, r.tcn_em)
               for r in gl.gene_level_calls(seg_df, tgt_df, pair_df, bin_width=width).collect()}
        assert got == want
