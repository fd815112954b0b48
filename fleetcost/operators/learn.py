"""Learned challengers: run-time prediction and a boosted-tree demand model.

Both are scored against a simple baseline and reported side by side; the
baseline stays adopted unless the learned model clearly beats it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import timeaxis as TA

TRAIN_CUTOFF_SECONDS = 49 * TA.SECONDS_PER_DAY


def group_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per group, with the group's row count.

    Rows are first counted per (group, value), a partial aggregate, and the
    median is taken over that histogram with the counts as frequencies, so a
    hot group (one sweep job) holds one entry per distinct value, never one
    per row.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_f"))
    return hist.groupBy(*keys).agg(
        F.percentile(F.col(value), 0.5, F.col("_f")).alias(name), F.sum("_f").alias("_n")
    )


def runtime_examples(instances: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct closed runs with the features known at submission."""
    runs = instances.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))
    ).distinct()
    task_feats = tasks.groupBy("job_name", "task_name").agg(
        F.min("inst_num").alias("inst_num"), F.min("plan_cpu").alias("plan_cpu"),
        F.min("plan_mem").alias("plan_mem"), F.min("plan_gpu").alias("plan_gpu"),
        F.min("gpu_type").alias("gpu_type"),
    )
    users = jobs.groupBy("job_name").agg(F.min("user").alias("user"))
    ex = runs.join(task_feats, ["job_name", "task_name"], "left").join(users, "job_name", "left")
    hour = F.floor(F.col("start_time") / 3600)
    return ex.select(
        "inst_name", "start_time", "task_name", "inst_num", "plan_cpu", "plan_mem", "plan_gpu", "gpu_type", "user",
        TA.hour_of_day(hour).alias("start_hour"), TA.day_of_week(hour).alias("start_weekday"),
        ((F.col("end_time") - F.col("start_time")) / 3600.0).alias("actual_hours"),
    )


def _level_medians(train: DataFrame, keys: list[str], name: str, min_support: int) -> DataFrame:
    return group_median(train, keys, "actual_hours", name).where(F.col("_n") >= min_support).drop("_n")


def predict_runtime(instances: DataFrame, tasks: DataFrame, jobs: DataFrame,
                    cutoff: float = TRAIN_CUTOFF_SECONDS, min_support: int = 5) -> DataFrame:
    """Predicted run time of every run started after ``cutoff``.

    The model is a back-off of run-time medians from the finest group with
    enough training support (role, type, submitter, request, width) to the
    coarsest. A median minimises absolute error in log space too, which is
    what predictions are scored by. The baseline (median per role and type,
    else overall) is also scored on the last week of training, and whichever
    of the two does better there makes the predictions.
    """
    ex = runtime_examples(instances, tasks, jobs)
    levels = [
        ["task_name", "gpu_type", "user", "plan_gpu", "inst_num"],
        ["task_name", "gpu_type", "user"],
        ["task_name", "gpu_type", "plan_gpu"],
        ["task_name", "gpu_type"],
        ["task_name"],
    ]

    def keyed(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
        # A NULL feature value is a group of its own, so keys are text with a
        # marker for NULL and the joins are plain equi-joins.
        return df.withColumn(tag, F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]))

    def fit_predict(train: DataFrame, target: DataFrame) -> DataFrame:
        out = target
        names = []
        for i, keys in enumerate(levels):
            tag, name = f"_k{i}", f"_m{i}"
            med = _level_medians(keyed(train, keys, tag), [tag], name, min_support)
            out = keyed(out, keys, tag).join(med, tag, "left").drop(tag)
            names.append(name)
        overall = group_median(train.withColumn("_one", F.lit(1)), ["_one"], "actual_hours", "_all").select("_all")
        # The baseline matches groups by plain equality: a run with a NULL
        # role or type gets the overall median.
        base = _level_medians(train, ["task_name", "gpu_type"], "_b", 1)
        out = out.join(base, ["task_name", "gpu_type"], "left").crossJoin(F.broadcast(overall))
        return out.select(
            "*",
            F.coalesce(*[F.col(n) for n in names], F.col("_all")).alias("_model"),
            F.coalesce(F.col("_b"), F.col("_all")).alias("_baseline"),
        )

    def mad(df: DataFrame, col: str):
        return F.median(F.abs(F.log(F.col(col) / F.col("actual_hours"))))

    train = ex.where(F.col("start_time") < cutoff)
    valid_cut = cutoff - 7 * TA.SECONDS_PER_DAY
    inner = fit_predict(train.where(F.col("start_time") < valid_cut), train.where(F.col("start_time") >= valid_cut))
    choice = inner.agg((mad(inner, "_model") <= mad(inner, "_baseline")).alias("_use_model"))
    test = fit_predict(train, ex.where(F.col("start_time") >= cutoff)).crossJoin(F.broadcast(choice))
    pred = F.when(F.coalesce(F.col("_use_model"), F.lit(True)), F.col("_model")).otherwise(F.col("_baseline"))
    return test.select("inst_name", "actual_hours", pred.alias("predicted_hours"))


FEATURES = ["lag_1", "lag_24", "lag_168", "roll_mean_24", "roll_std_24", "hour_of_day", "day_of_week"]


def demand_forecast_gbt(features: DataFrame, seasonal: DataFrame, test_hours: int = 336,
                        seed: int = 7) -> DataFrame:
    """Boosted-tree forecast of hourly demand on the last ``test_hours`` hours.

    Trained on earlier hours with complete features; one model across
    series, with the series as a categorical feature. Forecasts are clipped
    at zero; the seasonal naive forecast is returned alongside.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    last = features.agg(F.max("hour").alias("_last"))
    f = features.crossJoin(F.broadcast(last)).withColumn("_test", F.col("hour") > F.col("_last") - test_hours)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES])
    train = f.where(~F.col("_test") & complete)
    test = f.where(F.col("_test"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="series_id", outputCol="_series_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["_series_ix"], outputCol="_x", handleInvalid="keep"),
        GBTRegressor(featuresCol="_x", labelCol="y", predictionCol="_f", maxIter=60, maxDepth=5,
                     stepSize=0.1, seed=seed, maxBins=64),
    ])
    model = pipe.fit(train)
    pred = model.transform(test).select("series_id", "hour", "y", F.greatest(F.col("_f"), F.lit(0.0)).alias("f"))
    s = seasonal.select("series_id", "hour", F.col("f").alias("f_seasonal"))
    return pred.join(s, ["series_id", "hour"], "left")
