"""Allele counts maintained from read observations arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.operators.fillouts import SITE_KEY
from oncosieve.session import scratch_path
from oncosieve.sources.sinks import finished_batches, mark_finished, written_values
from oncosieve.streaming.common import epoch_path, run_available, table_stream

SCHEMA = "batch_id string, sample string, chr string, pos bigint, ref string, alt string"
COUNTS = ("totcount", "refcount", "altcount", "altcountFor")


def partial_counts(observations: DataFrame) -> DataFrame:
    """Counts of one micro-batch of observations per (batch, sample, site, allele)."""
    return observations.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("totcount"),
        F.count_if(F.col("ref_seen")).alias("refcount"),
        F.count_if(F.col("alt_seen")).alias("altcount"),
        F.count_if(F.col("alt_seen") & F.col("is_forward")).alias("altcountFor"))


def merge_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*SITE_KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


COMPACT_AFTER = 50


def counted_so_far(spark: SparkSession, state: str) -> tuple[DataFrame, list[str]]:
    """All partial counts below ``state``, and the micro-batches among them that no compaction has added up yet."""
    epochs = written_values(spark, f"{state}/partials", "epoch")
    compacted = finished_batches(spark, f"{state}/compacted")
    newer = [e for e in epochs if not compacted or e > compacted[-1]]
    paths = [f"{state}/compacted/through={e}" for e in compacted[-1:]] + [f"{state}/partials/epoch={e}" for e in newer]
    schema = f"{SCHEMA}, {', '.join(f'{c} bigint' for c in COUNTS)}"
    return (spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)), newer


def compact(spark: SparkSession, state: str) -> None:
    """Add up all partial counts into one table that takes their place.

    The table is named for the last micro-batch in it and counts only once its
    record is written, so after a stop the partial counts are still read as
    they were, and none is read twice.
    """
    partials, newer = counted_so_far(spark, state)
    if newer:
        merge_counts(partials).write.mode("overwrite").parquet(f"{state}/compacted/through={newer[-1]}")
        mark_finished(spark, f"{state}/compacted", newer[-1:])


def update_allele_counts(spark: SparkSession, stream: DataFrame, state: str, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Consume newly arrived observation files of ``stream``; the merged counts.

    Calling again with the same ``state`` resumes from the saved progress. An
    update reads one table of earlier counts and at most ``compact_after``
    micro-batches, besides those that have just arrived.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        partial_counts(batch).write.mode("overwrite").parquet(epoch_path(f"{state}/partials", epoch_id))

    run_available(stream, handle, f"{state}/checkpoint")
    if len(counted_so_far(spark, state)[1]) > compact_after:
        compact(spark, state)
    return merge_counts(counted_so_far(spark, state)[0])


def stream_allele_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations of ``folder`` through a fresh state folder; the final counts."""
    return update_allele_counts(spark, table_stream(spark, folder, "read_observations"),
                                scratch_path(spark, "allele-count-stream"))


STREAM_ALLELE_COUNTS_SQL = """
SELECT batch_id, sample, chr, pos, ref, alt, count(*)::BIGINT AS totcount,
       count(*) FILTER (WHERE ref_seen)::BIGINT AS refcount, count(*) FILTER (WHERE alt_seen)::BIGINT AS altcount,
       count(*) FILTER (WHERE alt_seen AND is_forward)::BIGINT AS altcountFor
FROM read_observations GROUP BY ALL"""
