"""Releases of the tagged call table, brought up to date when call files are delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncosieve.plans.jobs import read_tagged
from oncosieve.plans.sql_parts import (
    CURRENT_CALLS_CTE, FIRST_FILLOUTS_CTE, FIRST_VERDICT_CTE, FLAGS_CTE, SECOND_ONLY_CTE, TAGGED_CTE,
)
from oncosieve.session import scratch_path, sized_broadcast
from oncosieve.settings import DEFAULTS, Thresholds
from oncosieve.sources.sinks import batch_ids, finished_batches, is_written, mark_finished
from oncosieve.sources.tables import TableSet
from oncosieve.streaming.mutation_stream import retag_batches

RELEASED = ("batch_id", "var_tag", "FILTER")
CHANGES = "batch_id string, var_tag string, FILTER string, change string"


def _newest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("source_file").agg(F.max("file_time").alias("file_time"))


def update_release(spark: SparkSession, folder: str, out: str, calls: DataFrame | None = None,
                   t: Thresholds = DEFAULTS) -> DataFrame:
    """Tag the batches again whose call files are new or were delivered again; what that added or withdrew.

    ``out`` remembers the delivery of each file that its tagged calls come from.
    Other batches are neither read nor written. What the changed batches held
    before is set aside first, so a stopped update, run again, lists the same
    changes. ``calls`` overrides the call table of ``folder``.
    """
    calls = TableSet(spark, folder).mutation_calls if calls is None else calls
    deliveries, releases = f"{out}/deliveries", f"{out}/releases"
    news = _newest(calls)
    if is_written(spark, deliveries):
        news = news.join(_newest(spark.read.parquet(deliveries)), ["source_file", "file_time"], "left_anti")
    changed = batch_ids(calls.join(sized_broadcast(news.select("source_file")), "source_file", "left_semi"))
    if not changed:
        return spark.createDataFrame([], CHANGES)

    def released() -> DataFrame:
        return read_tagged(spark, folder, out).where(F.col("batch_id").isin(changed)).select(*RELEASED).distinct()

    name = str(news.agg(F.sum(F.xxhash64("source_file", "file_time") % (1 << 31))).first()[0])
    if name not in finished_batches(spark, releases):
        released().write.mode("overwrite").parquet(f"{releases}/{name}/before")
        news.write.mode("overwrite").parquet(f"{releases}/{name}/news")
        mark_finished(spark, releases, [name])
    retag_batches(spark, folder, calls.where(F.col("batch_id").isin(changed)), changed, out, t)
    spark.read.parquet(f"{releases}/{name}/news").write.mode("append").parquet(deliveries)
    before, after = spark.read.parquet(f"{releases}/{name}/before"), released()
    return after.subtract(before).withColumn("change", F.lit("added")).union(
        before.subtract(after).withColumn("change", F.lit("withdrawn")))


def earlier_deliveries(calls: DataFrame) -> DataFrame:
    """``calls`` without the newest delivery of each file that was delivered more than once."""
    again = calls.groupBy("source_file").agg(F.max("file_time").alias("file_time"), F.min("file_time").alias("first")).where(
        "first < file_time")
    return calls.join(sized_broadcast(again.drop("first")), ["source_file", "file_time"], "left_anti").select(*calls.columns)


def release_changes(spark: SparkSession, folder: str, t: Thresholds = DEFAULTS) -> DataFrame:
    """Release the calls as they were before the newest deliveries, then bring them up to date; the changes."""
    out = scratch_path(spark, "releases")
    calls = TableSet(spark, folder).mutation_calls
    update_release(spark, folder, out, earlier_deliveries(calls), t)
    return update_release(spark, folder, out, calls, t)


_RELEASE = "," + FLAGS_CTE + "," + FIRST_FILLOUTS_CTE + "," + FIRST_VERDICT_CTE + "," + SECOND_ONLY_CTE + "," + TAGGED_CTE + """
SELECT DISTINCT batch_id, Tumor_Sample_Barcode || ':' || Chromosome || ':' || Start_Position || ':' || End_Position
       || ':' || Reference_Allele || ':' || Tumor_Seq_Allele2 AS var_tag, "FILTER" FROM tagged"""
_NEW = "(WITH" + CURRENT_CALLS_CTE + _RELEASE + ")"
_OLD = "(WITH" + CURRENT_CALLS_CTE.replace("max(file_time)", "coalesce(max(file_time, 2)[2], max(file_time))").replace(
    "FROM mutation_calls GROUP BY source_file", "FROM (SELECT DISTINCT source_file, file_time FROM mutation_calls) GROUP BY source_file",
) + _RELEASE + ")"
RELEASE_CHANGES_SQL = f"""
SELECT *, 'added' AS change FROM ({_NEW} EXCEPT {_OLD})
UNION ALL SELECT *, 'withdrawn' FROM ({_OLD} EXCEPT {_NEW})"""

