"""Read the filter's input tables from a folder of Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside the
folder, read with its declared schema. Nothing is selected here: callers
project the columns they need and Catalyst prunes the scan to them and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncosieve.sources.schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableSet:
    """Lazy access to the input tables of one folder.

    Each table is read once per set: repeated uses share one relation, so
    its files are listed once and identical subplans can share their
    shuffles.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            df = read_table(self.spark, self.folder, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)
