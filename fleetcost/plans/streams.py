"""Streaming jobs over a folder holding the usage-tick feed and prices.

Each job streams the feed to completion (``availableNow``) into a new
output folder with its own checkpoint under the session's shared folder,
and returns the published result read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import cost as C
from fleetcost.sources.tables import Tables, table_path
from fleetcost.sources.workspace import job_dir
from fleetcost.streaming import ticks as S


def stream_ticks_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the usage ticks into a day-partitioned Bronze table, each tick once."""
    root = job_dir(spark, "stream_ticks_to_bronze", fresh=True)
    out = os.path.join(root, "ticks")
    S.land_ticks(spark, table_path(folder, "usage_ticks"), out, os.path.join(root, "_checkpoint"))
    return S.read_landed(spark, out)


def _points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.price_points(t.price_quotes, t.tco_assumptions)


def stream_burn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Stream per-team, per-minute spend from the usage ticks, each tick counted once."""
    root = job_dir(spark, "stream_burn_rate", fresh=True)
    S.run_burn_rate(spark, table_path(folder, "usage_ticks"), _points(spark, folder), root,
                    os.path.join(root, "_checkpoint"), ended=True)
    return S.read_burn_rate(spark, root)


def stream_budget_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks and raise one alert per team and day when spend passes the budget."""
    root = job_dir(spark, "stream_budget_alerts", fresh=True)
    budgets, points = Tables(spark, folder).team_budgets, _points(spark, folder)
    S.run_budget_alerts(spark, table_path(folder, "usage_ticks"), points, budgets, root, os.path.join(root, "_checkpoint"))
    return S.read_alerts(spark, root, points, budgets)
