"""Profile jobs over a folder of trace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import profile as P
from fleetcost.sources.schemas import TRACE_TABLES
from fleetcost.sources.tables import Tables


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each trace table."""
    t = Tables(spark, folder)
    return P.table_sizes({n: t[n] for n in TRACE_TABLES})


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest start, latest end and span in days of the instance table."""
    return P.observation_window(Tables(spark, folder).gpu_instances)


def end_time_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of task, instance and job rows with no end time."""
    t = Tables(spark, folder)
    return P.end_time_null_rates(t.gpu_tasks, t.gpu_instances, t.gpu_jobs)


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Among instances with both times, those ending before they start and those of zero length."""
    return P.duration_anomalies(Tables(spark, folder).gpu_instances)


def gpu_request_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve most frequent GPU request sizes with their share of task rows."""
    return P.gpu_request_distribution(Tables(spark, folder).gpu_tasks)


def gpu_request_range(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks with no GPU request and with a request above one whole GPU."""
    return P.gpu_request_range(Tables(spark, folder).gpu_tasks)


def role_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve most frequent task roles with their share of task rows."""
    return P.role_distribution(Tables(spark, folder).gpu_tasks)


def tag_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often the workload and GPU-spec tags are filled."""
    return P.tag_fill_rates(Tables(spark, folder).group_tags)


def workload_tag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every workload tag value with its share of filled rows."""
    return P.workload_tag_distribution(Tables(spark, folder).group_tags)


def cluster_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Machines and GPUs per GPU type in the inventory."""
    return P.cluster_composition(Tables(spark, folder).machine_specs)


def utilization_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count, zero share, mean, exact median and P90, and max of GPU utilization readings."""
    return P.utilization_distribution(Tables(spark, folder).gpu_sensors)


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct worker keys with sensor readings over distinct worker keys among instances."""
    t = Tables(spark, folder)
    return P.sensor_coverage(t.gpu_instances, t.gpu_sensors)


def join_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the sensor-to-instance join on three and on five keys, beside the sensor row count."""
    t = Tables(spark, folder)
    return P.join_fanout_check(t.gpu_sensors, t.gpu_instances)


def instance_key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """NULL key parts, keys repeated by retries and exact repeated rows of the instance table."""
    return P.instance_key_quality(Tables(spark, folder).gpu_instances)


def utilization_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """P50, P90 and P99 of GPU utilization from a mergeable quantile sketch."""
    return P.utilization_quantiles_approx(Tables(spark, folder).gpu_sensors)


def distinct_workers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor coverage from HyperLogLog estimates of distinct worker keys."""
    t = Tables(spark, folder)
    return P.distinct_workers_approx(t.gpu_instances, t.gpu_sensors)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing values, distinct values and range of every column of the cluster and serving traces."""
    return P.column_profile(Tables(spark, folder))
