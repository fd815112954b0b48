"""Tables that are published together, as releases.

A release is a folder of tables of its own. Readers find the newest one in a small log,
to which publishing adds one row. That row is the only switch: until it is there, readers
see all tables of the release before, and afterwards all of the new one. A run that ends
before it leaves nothing that a reader would notice. Nothing is overwritten or deleted,
so a reader in the middle of an older release can finish.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.bronze import path_exists, write_parquet
from fleetcost.sources.tables import Tables

_LOG = "number bigint, release string"


def new_release(root: str) -> str:
    """A folder for the tables of a release that nobody reads yet."""
    return os.path.join(root, "releases", uuid.uuid4().hex)


def _log(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "published")
    return spark.read.schema(_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LOG)


def publish(spark: SparkSession, root: str, release: str) -> None:
    """Make a finished release the one that readers see. One job publishes to a root at a time."""
    last = _log(spark, root).agg(F.max("number")).first()[0] or 0
    row = spark.createDataFrame([(last + 1, os.path.basename(release))], _LOG).coalesce(1)
    write_parquet(row, os.path.join(root, "published"), mode="append")


def published(spark: SparkSession, root: str) -> Tables | None:
    """The tables of the newest release; None before the first."""
    release = _log(spark, root).agg(F.max_by("release", "number")).first()[0]
    return Tables(spark, os.path.join(root, "releases", release)) if release else None
