"""Waste jobs over a folder of trace tables.

Each job takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import hourly as H
from fleetcost.operators import usage as U
from fleetcost.sources.tables import Tables


def _base(t: Tables) -> DataFrame:
    return U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks)


def _sums(t: Tables) -> DataFrame:
    return U.task_usage(t.gpu_sensors, t.gpu_instances, t.gpu_tasks)


def usage_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor reading joined to its worker's runs and its task, request positive and start known."""
    return _base(Tables(spark, folder))


def gpu_waste_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline waste: share of allocated GPU-hours unused over closed, sensor-covered runs."""
    return U.gpu_waste_summary(_sums(Tables(spark, folder)))


def waste_extend_censored(spark: SparkSession, folder: str) -> DataFrame:
    """Waste under the rejected policy that extends unfinished runs to the end of observation."""
    t = Tables(spark, folder)
    return U.waste_extend_censored(_base(t), t.gpu_instances)


def waste_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per task role holding more than 100 allocated GPU-hours."""
    return U.waste_by_role(_sums(Tables(spark, folder)))


def waste_by_gpu_type(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per requested GPU type, untyped tasks as their own group."""
    return U.waste_by_gpu_type(_sums(Tables(spark, folder)))


def waste_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation, its share and waste per task status."""
    return U.waste_by_status(_sums(Tables(spark, folder)))


def waste_by_workload_class(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per workload class."""
    return U.waste_by_workload_class(_sums(Tables(spark, folder)))


def overuse_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of usage rows whose reading exceeds the task's request."""
    return U.overuse_rate(_base(Tables(spark, folder)))


def overuse_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every usage row with a flag for readings above the task's request."""
    return U.overuse_flags(_base(Tables(spark, folder)))


def waste_by_user_top(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty users who left the most allocated GPU-hours unused, ranked."""
    t = Tables(spark, folder)
    return U.waste_by_user_top(_sums(t), t.gpu_jobs)


def task_requested_gpus(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-task GPU request: per-instance request times planned instances."""
    return U.task_requested_gpus(Tables(spark, folder).gpu_tasks)


def classify_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Workload class of each task row, from its role and planned instance count."""
    return U.classify_workload(Tables(spark, folder).gpu_tasks)


def hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated and used GPU-hours per clock hour and worker, prorated by overlap."""
    return H.hourly_usage(_base(Tables(spark, folder)))
