"""Data-quality gate jobs over a folder of trace tables and prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import quality as Q
from fleetcost.operators import usage as U
from fleetcost.operators.procurement import TRACE_END
from fleetcost.sources.tables import Tables

# Checks run at the end of the trace unless the caller names another time.
DEFAULT_AS_OF = TRACE_END


def _base(t: Tables) -> DataFrame:
    return U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks)


def gate_missing_end_time(spark: SparkSession, folder: str) -> DataFrame:
    """Warn when more than 35% of instances have no end time."""
    return Q.gate_missing_end_time(Tables(spark, folder).gpu_instances)


def gate_overuse(spark: SparkSession, folder: str) -> DataFrame:
    """Warn when more than 5% of usage rows read more GPU than requested."""
    return Q.gate_overuse(_base(Tables(spark, folder)))


def gate_missing_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Warn when more than 65% of worker keys have no sensor reading."""
    t = Tables(spark, folder)
    return Q.gate_missing_sensors(t.gpu_instances, t.gpu_sensors)


def gate_physical_cap(spark: SparkSession, folder: str, policy: str = "exclude") -> DataFrame:
    """Fail when allocated GPU-hours exceed 1.05 times what the fleet could provide in the window."""
    t = Tables(spark, folder)
    return Q.gate_physical_cap(_base(t), t.gpu_instances, t.machine_specs, policy=policy)


def gate_tag_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Report the workload tag fill rate (informational)."""
    return Q.gate_tag_fill(Tables(spark, folder).group_tags)


def gate_price_freshness(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fail when the newest priced quote is more than 48 hours old at the check time."""
    return Q.gate_price_freshness(Tables(spark, folder).price_quotes, as_of)


def gate_orphan_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Fail when any task names a job that the job table lacks."""
    t = Tables(spark, folder)
    return Q.gate_orphan_tasks(t.gpu_tasks, t.gpu_jobs)


def all_gates(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The seven gates as one frame."""
    return Q.union_gates([
        gate_missing_end_time(spark, folder), gate_overuse(spark, folder), gate_missing_sensors(spark, folder),
        gate_physical_cap(spark, folder), gate_tag_fill(spark, folder),
        gate_price_freshness(spark, folder, as_of), gate_orphan_tasks(spark, folder),
    ])
