"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oncosieve.sources.schemas import SCHEMAS
from oncosieve.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, table: str, name_glob: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder`` whose names match ``name_glob``.

    Each micro-batch takes every file that has arrived (oldest first), so a
    batch delivered as many files is processed once per trigger, not once
    per file; ``files_per_trigger`` caps a micro-batch where memory needs it.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The files of one input table of ``folder`` as a stream.

    A table stored as a folder of Parquet files streams that folder; a table
    stored as a single file streams it from its parent folder by name.
    """
    path = table_path(folder, table)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return file_stream(spark, path, table)
    return file_stream(spark, folder.rstrip("/"), table, name_glob=f"{table}.parquet")


def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/epoch={epoch_id:012d}"


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
