"""Session settings and shared-folder helpers.

The filters are plain DataFrame plans, so the settings that matter are the
ones that let Catalyst and adaptive execution re-plan at run time: adaptive
query execution with partition coalescing and skew-join splitting, and a
runtime broadcast threshold so that small sides (per-sample lists,
reference tables) are broadcast only after their real size is known.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


SHUFFLE_PARTITION_BYTES = 1 << 30


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES,
                           minimum: int = 200, maximum: int = 100_000) -> int:
    """Shuffle partitions for jobs reading ``input_bytes`` of (compressed) input.

    About one partition per ``partition_bytes`` of input, so that a join
    that shuffles the projected columns of every input row keeps its
    partitions within what one task sorts and hashes in memory; adaptive
    execution coalesces the partitions a smaller shuffle leaves nearly empty
    and splits skewed ones. Capped at ``maximum``, beyond which per-task
    scheduling and shuffle bookkeeping on the driver grow faster than the
    gain.
    """
    return min(maximum, max(minimum, -(-input_bytes // partition_bytes)))


def build_session(master: str | None = None, app_name: str = "oncosieve",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the filters rely on.

    ``input_bytes`` (the size of the input tables) sizes the shuffle
    partitions when ``shuffle_partitions`` is not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if not shuffle_partitions and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable progress write there. The
    setting is read from the session; it is an error for it to be missing,
    since a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def holds_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The bound is proven by a bounded count; a larger table is returned
    unmarked and joined by shuffle instead.
    """
    if holds_at_most(df, max_rows):
        return F.broadcast(df)
    return df
