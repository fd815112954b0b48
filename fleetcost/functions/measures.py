"""Column expressions for GPU-hours, waste ratios and labels.

Requests (``plan_gpu``) and readings (``gpu_wrk_util``) are percent of one
device, so GPU-hours are ``seconds * percent / 360000``. Sums are taken over
``seconds * percent`` and divided once, which keeps integral inputs exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_SECONDS_PER_GPU_HOUR = 360000.0
NULL_LABEL = "<NULL>"


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    return safe_div(F.lit(100.0) * num.cast("double"), den.cast("double"))


def with_total(df, col: str, name: str):
    """Attach the grand total of ``col`` to every row of ``df``.

    The total is a one-row tree aggregate broadcast back to the rows, so the
    rows stay where they are (an unpartitioned window would pull them all
    into one task).
    """
    total = df.agg(F.sum(col).alias(name))
    return df.crossJoin(F.broadcast(total))


def count_where(cond: Column) -> Column:
    """Conditional count that stays NULL on empty input, as a sum of CASE."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def allocated_gpu_hours(seconds: Column, plan_gpu: Column) -> Column:
    """Aggregate: sum of seconds * plan_gpu, as GPU-hours."""
    return F.sum(seconds * plan_gpu) / F.lit(PERCENT_SECONDS_PER_GPU_HOUR)


def used_gpu_hours(seconds: Column, util: Column) -> Column:
    """Aggregate: sum over non-NULL readings of seconds * util, as GPU-hours.

    NULL when every reading is NULL; a NULL reading still counts as allocated
    (hence as waste) in :func:`allocated_gpu_hours`.
    """
    return F.sum(seconds * util) / F.lit(PERCENT_SECONDS_PER_GPU_HOUR)


def waste_ratio(used: Column, allocated: Column) -> Column:
    """1 - used / allocated; NULL when allocation is 0 or usage unknown."""
    return F.lit(1.0) - safe_div(used, allocated)


def label_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_LABEL))


# Workload classes by framework role; the first rule that applies wins.
DISTRIBUTED_ROLES = ["ps", "worker", "PyTorchWorker"]
SINGLE_ROLES = ["tensorflow"]
INTERACTIVE_ROLES = ["JupyterTask"]
AUXILIARY_ROLES = ["TensorboardTask", "evaluator"]


def workload_class(task_name: Column, inst_num: Column) -> Column:
    """Workload class of a task row from its role and planned instance count."""
    return (
        F.when(task_name.isin(DISTRIBUTED_ROLES) & (inst_num > 1), F.lit("distributed_training"))
        .when(task_name.isin(SINGLE_ROLES) & (inst_num == 1), F.lit("single_training"))
        .when(task_name.isin(INTERACTIVE_ROLES), F.lit("interactive"))
        .when(task_name.isin(AUXILIARY_ROLES), F.lit("auxiliary"))
        .otherwise(F.lit("other"))
    )


def strip_space(c: Column) -> Column:
    """Text without any white space at its ends, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_gpu_type(c: Column) -> Column:
    """Price-side GPU type normalisation: no white space around it, upper-cased."""
    return F.upper(strip_space(c))
