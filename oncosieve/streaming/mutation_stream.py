"""Incremental mutation post-filter: re-tag the batches touched by newly arrived call files.

Each micro-batch of call rows is landed under its micro-batch id, a folder per
batch; the batches it touches are then tagged again from all landed rows of those
batches (newest delivery of each file), and their partitions of the
tagged table are overwritten. After all files have arrived the tagged
table equals that of one full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncosieve.operators import calls as calls_ops
from oncosieve.operators import verdicts as verdict_ops
from oncosieve.plans.jobs import TAGGED, read_tagged, written_verdicts
from oncosieve.session import scratch_path
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.sinks import write_partitioned, written_values
from oncosieve.sources.tables import TableSet
from oncosieve.streaming.common import epoch_path, run_available, table_stream


NO_BATCH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a batch


def retag_batches(spark: SparkSession, folder: str, landed: DataFrame, batches: list[str], out: str,
                  t: Thresholds = DEFAULTS) -> None:
    """Tag the given batches again from their landed call rows."""
    tables = TableSet(spark, folder)
    current = calls_ops.current_calls(landed)
    vcf = tables.vcf_records.where(F.col("batch_id").isin(batches))
    fillouts = tables.allele_fillouts.where(F.col("batch_id").isin(batches))
    first, second = written_verdicts(spark, current, vcf, fillouts, batches, out, t)
    write_partitioned(verdict_ops.calls_with_removal(current, first, second), f"{out}/{TAGGED}", "batch_id",
                      finish=lambda rows: verdict_ops.with_tags(rows, t), gathered=True)


def landed_calls(spark: SparkSession, landing: str, schema: StructType, batches: list[str]) -> DataFrame:
    """All landed call rows of some batches; the folders of other batches aren't opened."""
    names = [f.name for f in schema]
    return spark.read.schema(schema).parquet(landing).where(F.col("batch_id").isin(batches)).select(*names)


def update_mutation_filter(spark: SparkSession, folder: str, stream: DataFrame, out: str,
                           t: Thresholds = DEFAULTS) -> DataFrame:
    """Consume newly arrived call files of ``stream``; the tagged calls so far.

    Caller records and fillouts are read from ``folder``; calling again with
    the same ``out`` resumes from the saved progress.
    """
    landing = f"{out}/landed_calls"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        arrived = epoch_path(landing, epoch_id)
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(arrived)
        if touched := [b for b in written_values(spark, arrived) if b != NO_BATCH]:
            retag_batches(spark, folder, landed_calls(spark, landing, batch.schema, touched), touched, out, t)

    run_available(stream, handle, f"{out}/checkpoint")
    return read_tagged(spark, folder, out)


def mutation_filter_stream(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Stream the call table of ``folder`` through the incremental filter; the tagged calls."""
    return update_mutation_filter(spark, folder, table_stream(spark, folder, "mutation_calls"),
                                  scratch_path(spark, "mutation-filter-stream"), t)
