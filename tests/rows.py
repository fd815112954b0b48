"""Small hand-built trace tables for tests."""

from fleetcost.sources.schemas import TRACE_SCHEMAS


def frame(spark, table, rows):
    """A trace table from tuples in schema order."""
    return spark.createDataFrame(rows, TRACE_SCHEMAS[table])


def usage_tables(spark, runs):
    """Sensor, instance and task tables for ``runs`` of
    (job, task, worker, start, end, plan_gpu, util, inst_num, gpu_type)."""
    sensors, instances, tasks = [], [], []
    seen = set()
    for i, (job, task, worker, start, end, plan, util, inst_num, gtype) in enumerate(runs):
        sensors.append((job, task, worker, "i", "m", "gpu-0", 0.0, util) + (None,) * 8)
        instances.append((job, task, f"inst{i}", worker, "i", "Terminated", start, end, "m"))
        if (job, task) not in seen:
            seen.add((job, task))
            tasks.append((job, task, inst_num, "Terminated", start, end, 100.0, 10.0, plan, gtype))
    return (frame(spark, "gpu_sensors", sensors), frame(spark, "gpu_instances", instances),
            frame(spark, "gpu_tasks", tasks))
