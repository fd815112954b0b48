"""Cost, model and fleet jobs over a folder of trace tables and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import cost as C
from fleetcost.operators import hourly as H
from fleetcost.operators import losses as LO
from fleetcost.operators import model as MD
from fleetcost.operators import savings as SV
from fleetcost.operators import usage as U
from fleetcost.sources.bronze import write_parquet
from fleetcost.sources.tables import Tables
from fleetcost.sources.workspace import job_dir


class TraceContext:
    """Frames shared by the cost jobs, built lazily from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.t = Tables(spark, folder)

    def base(self) -> DataFrame:
        t = self.t
        return U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks)

    def typed_usage(self) -> DataFrame:
        return H.typed_hourly_usage(self.base())

    def usage(self, *keys: str) -> DataFrame:
        """Hourly usage summed to (hour, *keys); the worker is no key here."""
        return H.task_usage_by(self.t.gpu_sensors, self.t.gpu_instances, self.t.gpu_tasks, list(keys))

    def stored_usage(self, *keys: str) -> DataFrame:
        """Like :meth:`usage`, written to the shared folder and read from there.

        For jobs that use the sums more than once: the usage join and the hour
        split then run once.
        """
        path = job_dir(self.spark, "hourly_sums", fresh=True)
        write_parquet(self.usage(*keys), path)
        return self.spark.read.parquet(path)

    def points(self) -> DataFrame:
        return C.price_points(self.t.price_quotes, self.t.tco_assumptions)

    def points_detail(self) -> DataFrame:
        return C.price_points_detail(self.t.price_quotes, self.t.tco_assumptions)

    def priced(self) -> DataFrame:
        return C.attach_price(self.typed_usage(), self.points())

    def priced_by(self, *keys: str) -> DataFrame:
        """Usage summed to (hour, *keys) and priced; ``keys`` include gpu_type."""
        return C.price_usage(self.usage(*keys), self.points())

    def fleet(self) -> DataFrame:
        return MD.fleet_gpus(self.t.machine_specs)

    def fleet_util(self) -> DataFrame:
        return MD.fleet_utilization(self.stored_usage("gpu_type"), self.t.machine_specs)


def price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned price points: one USD and KRW price per GPU-hour per
    (type, region, plan, valid_from), with the end of its validity."""
    return TraceContext(spark, folder).points()


def attach_price(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly usage pieces per worker, priced at the on-demand kr-1 price of their own GPU type in force at the hour."""
    return TraceContext(spark, folder).priced()


def waste_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Money spent on allocated but unused GPU-hours per GPU type, with the hours no price covers."""
    return C.waste_cost(TraceContext(spark, folder).priced_by("gpu_type"))


def effective_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What one used GPU-hour really cost per GPU type: allocation cost over
    used hours, for types with at least 10 used hours."""
    return C.effective_unit_cost(TraceContext(spark, folder).priced_by("gpu_type"))


def job_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Job cost fact: allocated and used GPU-hours, cost, waste cost and priced share per job."""
    return C.job_cost(TraceContext(spark, folder).priced_by("job_name", "gpu_type"))


def spot_price_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly spot price per (type, region), carried forward between quotes: the price series to forecast."""
    return C.spot_price_hourly(TraceContext(spark, folder).points())


def dim_gpu_type(spark: SparkSession, folder: str) -> DataFrame:
    """GPU type dimension: fleet size, current equivalent part and price availability for every type seen."""
    t = Tables(spark, folder)
    return MD.dim_gpu_type(t.machine_specs, t.gpu_tasks, t.gpu_mapping, t.price_quotes)


def dim_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Workload-class dimension: roles per class, task rows, planned instances and interruption sensitivity."""
    return MD.dim_workload(Tables(spark, folder).gpu_tasks)


def dim_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Machine dimension: each machine once, with capacities and whether inventory and trace agree on it."""
    t = Tables(spark, folder)
    return MD.dim_machine(t.machine_specs, t.gpu_instances)


def map_gpu_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Closed GPU-hours per trace type restated in a current part by its performance factor."""
    ctx = TraceContext(spark, folder)
    return MD.map_gpu_generation(ctx.base(), ctx.t.gpu_mapping)


def sensor_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and hour, GPU use from worker sensors beside the machine's own GPU reading."""
    ctx = TraceContext(spark, folder)
    return MD.sensor_crosscheck(ctx.base(), ctx.t.machine_metrics)


def fleet_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Used GPU-hours over owned GPU capacity per hour and GPU type, idle hours included."""
    return TraceContext(spark, folder).fleet_util()


def waste_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Waste per user, workload class, GPU type, day and in total, in one grouping-sets pass."""
    ctx = TraceContext(spark, folder)
    return MD.waste_rollup(ctx.usage("job_name", "workload_class", "gpu_type"), ctx.t.gpu_jobs)


def exclusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per GPU type, the allocation the censored-run exclusion removes and the sensor coverage of its workers."""
    ctx = TraceContext(spark, folder)
    t = ctx.t
    return MD.exclusion_report(ctx.base(), t.gpu_instances, t.gpu_tasks, t.gpu_sensors)


def failed_run_cost(spark: SparkSession, folder: str) -> DataFrame:
    """GPU-hours and money spent on runs that ended in failure, per GPU type and workload class."""
    ctx = TraceContext(spark, folder)
    return LO.failed_run_cost(ctx.t.gpu_instances, ctx.t.gpu_tasks, ctx.points())


def waste_actions(spark: SparkSession, folder: str) -> DataFrame:
    """GPU-hours and money freed per user by taking GPUs from parameter servers and stopping idle notebooks."""
    ctx = TraceContext(spark, folder)
    path = job_dir(spark, "avoidable_usage", fresh=True)
    write_parquet(LO.avoidable_usage(ctx.base()), path)
    return LO.waste_actions(spark.read.parquet(path), ctx.t.gpu_jobs, ctx.points())


def request_rightsizing(spark: SparkSession, folder: str) -> DataFrame:
    """Smaller GPU requests for recurring work, and the GPU-hours and money they free."""
    ctx = TraceContext(spark, folder)
    path = job_dir(spark, "recurring_runs", fresh=True)
    write_parquet(SV.recurring_runs(ctx.t.gpu_sensors, ctx.t.gpu_instances, ctx.t.gpu_tasks, ctx.t.group_tags), path)
    return SV.request_rightsizing(spark.read.parquet(path), ctx.points())


def spot_interruption_breakeven(spark: SparkSession, folder: str) -> DataFrame:
    """How rare spot interruptions must be before spot costs less than on-demand, lost work included."""
    ctx = TraceContext(spark, folder)
    return SV.spot_interruption_breakeven(ctx.t.gpu_instances, ctx.t.gpu_tasks, ctx.points())


def token_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Serving cost per thousand input plus output tokens, per hour and service."""
    t = Tables(spark, folder)
    return C.token_cost(t.serving_requests, t.serving_costs)
