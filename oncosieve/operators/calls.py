"""Mutation-call table: current delivery, cleaning, keys, pair manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncosieve.functions import safe_ratio, str_c_key
from oncosieve.session import holds_at_most

FILE_POSITION = ("source_file", "line_no", "file_time")
SITE = ("Chromosome", "Start_Position")
ALLELE = ("Chromosome", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele2")


SALT_BUCKETS = 16
FILE_LIST_BROADCAST_ROWS = 200_000


def newest_delivery(df: DataFrame, file_col: str = "source_file",
                    time_col: str = "file_time", salt_buckets: int = SALT_BUCKETS,
                    spread_by: tuple[str, ...] | None = None,
                    broadcast_rows: int = FILE_LIST_BROADCAST_ROWS) -> DataFrame:
    """Rows of the newest delivery (largest ``time_col``) of each file.

    A file may be delivered again with revised lines; only its newest
    delivery is current. The newest time per file is a small aggregate
    (map-side partial max), and rows are kept by a semi-join on
    (file, time).

    When the file list is proven to hold at most ``broadcast_rows`` files
    (a bounded count over the two key columns), it is broadcast and the
    rows are filtered where they are read, without a shuffle. Beyond that
    the join is a shuffle join, salted because one file can hold a large
    share of all rows: rows are spread over ``salt_buckets`` by a hash of
    ``spread_by`` (columns that differ between the rows of one delivery,
    such as the line number; the whole row when not given) and the
    one-row-per-file side is replicated to every bucket.
    """
    newest = df.groupBy(file_col).agg(F.max(time_col).alias(time_col))
    if holds_at_most(newest, broadcast_rows):
        return df.join(F.broadcast(newest), [file_col, time_col], "left_semi")
    newest = newest.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    spread = list(spread_by) if spread_by else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salt_buckets)))
    return salted.join(newest, [file_col, time_col, "_salt"], "left_semi").drop("_salt")


def missing_text_to_null(col: Column) -> Column:
    """NULL or the text 'NA' become NULL; an empty string stays ''."""
    return F.when(col == F.lit("NA"), F.lit(None).cast("string")).otherwise(col)


def current_calls(calls: DataFrame) -> DataFrame:
    """Typed, cleaned current calls.

    Newest delivery of each call file; ``TYPE`` and ``set`` with the
    missing-value text normalised; ``t_var_freq`` = alt / depth, NULL for a
    missing or zero depth. Repeated calls on different lines stay.
    """
    return (newest_delivery(calls, spread_by=("line_no",))
            .withColumns({
                "TYPE": missing_text_to_null(F.col("TYPE")),
                "set": missing_text_to_null(F.col("set")),
                "t_var_freq": safe_ratio(F.col("t_alt_count"), F.col("t_depth")),
            }))


def content_columns(calls: DataFrame) -> list[str]:
    """Columns that describe a call, as opposed to where and when it was delivered."""
    return [c for c in calls.columns if c not in FILE_POSITION + ("t_var_freq",)]


def var_tag(prefix: str = "") -> Column:
    """tumor:chrom:start:end:ref:alt, NULL when any part is NULL."""
    return str_c_key(*[F.col(prefix + c) for c in (
        "Tumor_Sample_Barcode", "Chromosome", "Start_Position", "End_Position",
        "Reference_Allele", "Tumor_Seq_Allele2")], sep=":")


def var_alli(prefix: str = "") -> Column:
    """tumor;chrom;start (site without allele), NULL when any part is NULL."""
    return str_c_key(*[F.col(prefix + c) for c in (
        "Tumor_Sample_Barcode", "Chromosome", "Start_Position")], sep=";")


def calls_distinct_pairs(current: DataFrame) -> DataFrame:
    """Distinct tumor/normal pairs per batch with their number of current calls."""
    return (current.groupBy("batch_id", "Tumor_Sample_Barcode", "Matched_Norm_Sample_Barcode")
            .agg(F.count(F.lit(1)).alias("calls")))
