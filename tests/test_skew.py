"""Hot keys are spread over many tasks.

One call file (or one patient) holding most of the rows must not land in
a single shuffle partition of the joins keyed by it. The check runs with
broadcasting and partition coalescing off, as on data too large to
broadcast, and counts the rows of each partition of the join's output.
"""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from builders import T0, T1, call, table
from oncosieve.operators.calls import newest_delivery
from oncosieve.operators.fillouts import patient_site_lists

HOT_FILE = "/store/mafs/HOT.muts.maf"
PARTITIONS = 8


@contextmanager
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def largest_partition_share(df) -> float:
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"))
             .collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed_calls(spark):
    # Made-up calls: one file delivered twice holds 90% of the rows.
    rows = [call(i, 1000 + i, source_file=HOT_FILE, file_time=T1) for i in range(1800)]
    rows += [call(i, 1000 + i, source_file=HOT_FILE, file_time=T0) for i in range(200)]
    rows += [call(i, 5000 + i, source_file=f"/store/mafs/F{f}.muts.maf", Tumor_Sample_Barcode=f"s_C_F{f:05d}_T001_d",
                  Matched_Norm_Sample_Barcode=f"s_C_F{f:05d}_N001_d") for f in range(20) for i in range(10)]
    return table(spark, "mutation_calls", rows)


def test_hot_file_spread_over_partitions(spark, skewed_calls):
    # A file list too long to broadcast (bound 0) takes the salted shuffle join.
    with no_broadcast(spark):
        current = newest_delivery(skewed_calls, spread_by=("line_no",), broadcast_rows=0)
        assert current.count() == 1800 + 200
        assert largest_partition_share(current) < 0.5


def test_hot_patient_site_expansion_spread_over_partitions(spark, skewed_calls):
    with no_broadcast(spark):
        current = newest_delivery(skewed_calls, spread_by=("line_no",), broadcast_rows=0)
        sites = patient_site_lists(current, broadcast_rows=0)
        assert sites.count() == 2 * 1800 + 2 * 200
        assert largest_partition_share(sites) < 0.5


def test_broadcast_and_shuffle_paths_agree(spark, skewed_calls):
    with no_broadcast(spark):
        shuffled = patient_site_lists(newest_delivery(skewed_calls, broadcast_rows=0), broadcast_rows=0)
    broadcast = patient_site_lists(newest_delivery(skewed_calls))
    assert shuffled.exceptAll(broadcast).count() == 0
    assert broadcast.exceptAll(shuffled).count() == 0
