"""Partitioned writers and the finished-batch bookkeeping of restartable jobs.

Outputs are Parquet datasets partitioned by ``batch_id`` (and further keys
where a job writes per sample or per kind). Writes use dynamic partition
overwrite, so re-running a batch replaces exactly that batch's partitions.
Spark moves partition folders into place one by one, so a stopped write can
leave some of them. A batch therefore counts as finished only by a record of
its own, written after the whole write has returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_partitioned(df: DataFrame, path: str, *partition_cols: str,
                      finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, gathered: bool = False,
                      **counts: Column) -> dict[str, int]:
    """Overwrite only the partitions present in ``df``.

    ``finish`` adds columns that follow from a row's others, after the rows have been dealt to files: they aren't shuffled.
    Rows that are ``gathered``, so that few tasks hold rows of the same partition, are written as they lie.
    ``counts`` are named aggregates over the written rows. They are gathered by
    the tasks that write, so they cost no pass of their own, and returned.
    """
    # Rows of a partition meet before the write, in files that follow its size; large ones are split.
    rows, seen = finish(df if gathered else df.hint("rebalance", *partition_cols)), Observation()
    if counts:
        rows = rows.observe(seen, *(value.alias(name) for name, value in counts.items()))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(*partition_cols).parquet(path))
    return seen.get if counts else {}


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to ``path``; a write without rows may leave no folder."""
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


# By default each folder is listed by a task of its own, which takes far longer than the listing.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written by ``write_partitioned`` with the schema of ``like``
    (an empty write leaves no data file to infer a schema from, or no folder at all)."""
    if not is_written(spark, path):
        return spark.createDataFrame([], like.schema)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_partitioned(spark: SparkSession, path: str, column: str = "batch_id") -> DataFrame:
    """Read a partitioned table with ``column`` as text: batch ``00123`` is not the number 123."""
    fields = [StructField(f.name, StringType()) if f.name == column else f for f in spark.read.parquet(path).schema]
    return spark.read.schema(StructType(fields)).parquet(path)


# Column names of the delivered copy-number files, which contain dots; the
# tables carry them with underscores, since dotted names need quoting in SQL.
DOTTED_NAMES = {"seg_start": "seg.start", "seg_end": "seg.end", "tcn_em": "tcn.em",
                "lcn_em": "lcn.em", "cf_em": "cf.em"}


def write_tsv(df: DataFrame, path: str, *partition_cols: str,
              names: dict[str, str] | None = None) -> None:
    """Tab-separated text export: header, no quoting, missing values as ``NA``.

    Column names listed in ``names`` (default: the dotted copy-number names)
    are restored on the way out. With ``partition_cols`` one folder is
    written per value (e.g. per batch) and only those folders are replaced;
    without them the target must not exist yet.
    """
    names = DOTTED_NAMES if names is None else names
    out = df.withColumnsRenamed({k: v for k, v in names.items() if k in df.columns})
    writer = (out.write.option("sep", "\t").option("header", True).option("quote", "").option("escape", "")
              .option("nullValue", "NA").option("emptyValue", ""))
    if partition_cols:
        writer = (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy(*partition_cols))
    else:
        writer = writer.mode("errorifexists")
    writer.csv(path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


FINISHED = "_finished"  # Spark's readers skip names that start with an underscore


def _escaped(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils


def written_values(spark: SparkSession, path: str, column: str = "batch_id") -> list[str]:
    """Values of ``column`` that have a partition folder below ``path``, finished or not."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(_escaped(spark).unescapePathName(n[len(prefix):]) for n in names if n.startswith(prefix))


def mark_finished(spark: SparkSession, path: str, batches: list[str]) -> None:
    """Record that all output of ``batches`` below ``path`` is written; also for batches without any rows."""
    for batch in batches:
        fs, jpath = hadoop_fs(spark, f"{path}/{FINISHED}/{_escaped(spark).escapePathName(batch)}")
        fs.create(jpath, True).close()


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    """Batches recorded as finished below ``path`` (a folder listing, no data read)."""
    fs, jpath = hadoop_fs(spark, f"{path}/{FINISHED}")
    if not fs.exists(jpath):
        return []
    return sorted(_escaped(spark).unescapePathName(status.getPath().getName()) for status in fs.listStatus(jpath))


def batch_ids(df: DataFrame, column: str = "batch_id") -> list[str]:
    """Distinct batch ids of ``df``: one aggregate over a single pruned column.

    The result has one entry per batch (a project), never per row, so it
    is small enough to hold on the driver and to use as a scan filter.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def pending_only(df: DataFrame, finished: list[str], column: str = "batch_id") -> DataFrame:
    """Rows of batches not yet finished.

    The finished list is a handful of batch names taken from a folder
    listing; as a literal ``NOT IN`` filter it is pushed into the scan.
    """
    if not finished:
        return df
    return df.where(~F.col(column).isin(finished))
