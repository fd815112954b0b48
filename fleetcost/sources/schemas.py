"""Fixed schemas of the trace tables.

Columns are in CSV position order. Every stored number is DOUBLE and every
other column is STRING; all are nullable. Schemas are declared, never
inferred, because sampling can pick the wrong type for sparse columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TRACE_SCHEMAS: dict[str, T.StructType] = {
    "gpu_jobs": _schema(
        ("job_name", _S), ("inst_id", _S), ("user", _S), ("status", _S),
        ("start_time", _D), ("end_time", _D),
    ),
    "gpu_tasks": _schema(
        ("job_name", _S), ("task_name", _S), ("inst_num", _D), ("status", _S),
        ("start_time", _D), ("end_time", _D), ("plan_cpu", _D), ("plan_mem", _D),
        ("plan_gpu", _D), ("gpu_type", _S),
    ),
    "gpu_instances": _schema(
        ("job_name", _S), ("task_name", _S), ("inst_name", _S), ("worker_name", _S),
        ("inst_id", _S), ("status", _S), ("start_time", _D), ("end_time", _D),
        ("machine", _S),
    ),
    "gpu_sensors": _schema(
        ("job_name", _S), ("task_name", _S), ("worker_name", _S), ("inst_id", _S),
        ("machine", _S), ("gpu_name", _S), ("cpu_usage", _D), ("gpu_wrk_util", _D),
        ("avg_mem", _D), ("max_mem", _D), ("avg_gpu_wrk_mem", _D), ("max_gpu_wrk_mem", _D),
        ("read", _D), ("write", _D), ("read_count", _D), ("write_count", _D),
    ),
    "group_tags": _schema(
        ("inst_id", _S), ("user", _S), ("gpu_type_spec", _S), ("group", _S), ("workload", _S),
    ),
    "machine_specs": _schema(
        ("machine", _S), ("gpu_type", _S), ("cap_cpu", _D), ("cap_mem", _D), ("cap_gpu", _D),
    ),
    "machine_metrics": _schema(
        ("worker_name", _S), ("machine", _S), ("start_time", _D), ("end_time", _D),
        ("machine_cpu_iowait", _D), ("machine_cpu_kernel", _D), ("machine_cpu_usr", _D),
        ("machine_gpu", _D), ("machine_load_1", _D), ("machine_net_receive", _D),
        ("machine_num_worker", _D), ("machine_cpu", _D),
    ),
}

TRACE_TABLES: tuple[str, ...] = tuple(TRACE_SCHEMAS)

# Percent-of-device columns that the Silver layer turns into device fractions.
PERCENT_COLUMNS = ("plan_gpu", "plan_cpu", "gpu_wrk_util", "cpu_usage")

USAGE_TICK_SCHEMA = _schema(
    ("tick_id", T.LongType()), ("ts", T.TimestampType()), ("team", _S), ("user", _S),
    ("job_name", _S), ("gpu_type", _S), ("region", _S), ("gpu_seconds", _D),
)

SERVING_REQUEST_SCHEMA = _schema(
    ("request_id", T.LongType()), ("ts", T.TimestampType()), ("service", _S),
    ("input_tokens", T.LongType()), ("output_tokens", T.LongType()),
)
