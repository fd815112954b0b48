"""Named access to a folder of Parquet tables.

A folder holds one Parquet file (or directory) per table, named
``<table>.parquet``. Reads are lazy: only the tables a job touches are
opened, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


class Tables:
    """Lazy mapping from table name to DataFrame for one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def read_bronze(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """The trace tables of ``folder`` as a dict of DataFrames."""
    from fleetcost.sources.schemas import TRACE_TABLES

    t = Tables(spark, folder)
    return {n: t[n] for n in (names or TRACE_TABLES)}
