"""Running per-batch call and tumor counts from call-file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.operators.calls import newest_delivery
from oncosieve.session import scratch_path
from oncosieve.streaming.common import epoch_path, run_available, table_stream


def delivery_summary(calls: DataFrame) -> DataFrame:
    """Rows per (batch, file, delivery time, tumor): the only state the counts need."""
    return (calls.groupBy("batch_id", "source_file", "file_time", "Tumor_Sample_Barcode")
            .agg(F.count(F.lit(1)).alias("rows")))


def counts_from_summaries(summaries: DataFrame) -> DataFrame:
    """Per batch: rows and distinct tumors of the newest delivery of each file, and the
    latest delivery time seen (replaced deliveries included)."""
    merged = summaries.groupBy("batch_id", "source_file", "file_time", "Tumor_Sample_Barcode") \
                      .agg(F.sum("rows").alias("rows"))
    current = newest_delivery(merged)
    last = merged.groupBy("batch_id").agg(F.max("file_time").alias("last_delivery"))
    counts = current.groupBy("batch_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("Tumor_Sample_Barcode").alias("tumors"))
    return counts.join(last, ["batch_id"], "right").select(
        "batch_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("tumors", F.lit(0)).cast("bigint").alias("tumors"), "last_delivery")


def update_call_counts(spark: SparkSession, stream: DataFrame, state: str) -> DataFrame:
    """Consume newly arrived call files of ``stream`` and return the current counts.

    ``state`` holds the stream checkpoint and one summary folder per micro-batch;
    calling again with the same ``state`` resumes from the saved progress.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        delivery_summary(batch).write.mode("overwrite").parquet(epoch_path(f"{state}/summaries", epoch_id))

    run_available(stream, handle, f"{state}/checkpoint")
    return counts_from_summaries(spark.read.parquet(f"{state}/summaries"))


def stream_batch_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the call table of ``folder`` through a fresh state folder; the final counts."""
    return update_call_counts(spark, table_stream(spark, folder, "mutation_calls"),
                              scratch_path(spark, "call-count-stream"))


STREAM_BATCH_CALL_COUNTS_SQL = """
WITH d AS (SELECT source_file, max(file_time) AS newest FROM mutation_calls GROUP BY ALL),
cur AS (SELECT m.* FROM mutation_calls m JOIN d ON m.source_file = d.source_file AND m.file_time = d.newest)
SELECT b.batch_id, coalesce(c.n, 0)::BIGINT AS "rows", coalesce(c.tumors, 0)::BIGINT AS tumors, b.last_delivery
FROM (SELECT batch_id, max(file_time) AS last_delivery FROM mutation_calls GROUP BY ALL) b
LEFT JOIN (SELECT batch_id, count(*) AS n, count(DISTINCT Tumor_Sample_Barcode) AS tumors FROM cur GROUP BY ALL) c
  ON b.batch_id = c.batch_id"""
