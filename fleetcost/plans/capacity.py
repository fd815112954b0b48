"""Capacity jobs over a folder of trace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import capacity as CA
from fleetcost.operators import patterns as PT
from fleetcost.sources.tables import Tables


def peak_gpu_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Most GPUs allocated at the same moment per GPU type and day, against the GPUs owned."""
    t = Tables(spark, folder)
    return CA.peak_gpu_allocation(t.gpu_instances, t.gpu_tasks, t.machine_specs)


def idle_machine_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Machine-hours with no run at all per GPU type, beside busy hours and those an unfinished run leaves open."""
    t = Tables(spark, folder)
    return CA.idle_machine_hours(t.gpu_instances, t.machine_specs)


def gpu_sharing_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Whole GPUs that fractional requests would occupy with and without sharing, per GPU type."""
    t = Tables(spark, folder)
    return CA.gpu_sharing_savings(t.gpu_instances, t.gpu_tasks)


def queue_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Time from a job's submission to its first worker start, per user and GPU type."""
    t = Tables(spark, folder)
    return CA.queue_delay(t.gpu_jobs, t.gpu_tasks, t.gpu_instances)


def gpu_memory_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requested GPU memory left unused per GPU type and role, on average and at peak."""
    t = Tables(spark, folder)
    return CA.gpu_memory_headroom(t.gpu_sensors, t.gpu_tasks, t.gpu_memory)


def usage_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Active hours, longest unbroken stretch and peak load of each cluster user and inference service."""
    t = Tables(spark, folder)
    cluster, unfinished = (f(t.gpu_instances, t.gpu_tasks, t.gpu_jobs) for f in (PT.cluster_load, PT.unfinished_runs))
    return PT.usage_patterns(cluster, unfinished, PT.serving_load(t.serving_requests))
