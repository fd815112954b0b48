"""Exact quantiles of a whole column, or of its groups, without sorting them in one place.

A sketch narrows each quantile down to a range that holds a few hundred-thousandths of
the values. What lies below the range is counted, and only values inside it are put in
order. So the last step grows with the table by that small share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, quantiles: dict[str, float], accuracy: int = 100_000) -> DataFrame:
    """One row with a column per name in ``quantiles``.

    Of m non-NULL values in ascending order, quantile q is the one at zero-based position
    q * (m - 1), interpolated between its neighbours. All are NULL if m is 0. A larger
    ``accuracy`` gives narrower ranges and a larger sketch.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v is not null")
    # The sketch is off by 1 / accuracy of all ranks at most.
    slack, wanted = 3 / accuracy, list(quantiles.values())
    ends = [max(q - slack, 0.0) for q in wanted] + [min(q + slack, 1.0) for q in wanted]
    sketch = values.agg(F.percentile_approx("v", ends, accuracy).alias("ends"))
    ranges = F.broadcast(sketch.select(*(F.col("ends")[k].alias(f"e{k}") for k in range(len(ends)))))
    low, high = (lambda k: F.col(f"e{k}")), (lambda k: F.col(f"e{k + len(wanted)}"))
    placed = values.crossJoin(ranges)
    outside = placed.agg(F.count("*").alias("m"), *(f for k in range(len(wanted)) for f in (
        F.count_if(F.col("v") < low(k)).alias(f"below{k}"),
        # Neighbours of the range, for a position between its last value and the next one.
        F.max(F.when(F.col("v") < low(k), F.col("v"))).alias(f"before{k}"), F.min(F.when(F.col("v") > high(k), F.col("v"))).alias(f"after{k}"),
    )))

    within = F.array(*(F.when(F.col("v").between(low(k), high(k)), F.lit(k)) for k in range(len(wanted))))
    inside = placed.select("v", F.explode(F.array_compact(within)).alias("k")).groupBy("k", "v").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("k").orderBy("v"))
    inside = inside.withColumn("so_far", so_far).crossJoin(F.broadcast(outside))

    def position(k: int) -> Column:
        """Where the quantile lies, from the start of its range."""
        return wanted[k] * (F.col("m") - 1) - F.col(f"below{k}")

    def at(k: int, place: Column) -> Column:
        holds = (F.col("k") == k) & (F.col("so_far") - F.col("n") <= place) & (place < F.col("so_far"))
        return F.max(F.when(holds, F.col("v")))

    found = inside.agg(*(f for k in range(len(wanted)) for f in (
        F.max(position(k)).alias(f"position{k}"), F.max(F.when(F.col("k") == k, F.col("so_far"))).alias(f"size{k}"),
        F.max(f"before{k}").alias(f"before{k}"), F.max(f"after{k}").alias(f"after{k}"),
        at(k, F.floor(position(k))).alias(f"floor{k}"), at(k, F.ceil(position(k))).alias(f"ceil{k}"),
    )))

    def value(k: int) -> Column:
        place, size = F.col(f"position{k}"), F.col(f"size{k}")
        a = F.when(F.floor(place) == -1, F.col(f"before{k}")).otherwise(F.col(f"floor{k}"))
        b = F.when(F.ceil(place) == size, F.col(f"after{k}")).otherwise(F.col(f"ceil{k}"))
        between = F.when(a == b, a).otherwise(a + (b - a) * (place - F.floor(place)))
        missed = F.raise_error(F.lit(f"quantile {wanted[k]} of {column} lies outside the range found for it")).cast("double")
        return F.when(place.isNotNull(), F.coalesce(between, missed))

    return found.select(*(value(k).alias(name) for k, name in enumerate(quantiles)))


def group_quantile(df: DataFrame, keys: list[str], column: str, quantile: float, width: float = 1.0) -> DataFrame:
    """Exact ``quantile`` of a column per group, interpolated as in :func:`exact_quantiles`.

    Values are counted per slice of ``width``, which shows the slice or two that hold the
    quantile. Only distinct values in those are put in order, so a group with most of the
    rows does not end up in one task. Keys and column are not NULL.
    """
    values = df.groupBy(*keys, F.col(column).cast("double").alias("v")).agg(F.count("*").alias("n"))
    values = values.withColumn("slice", F.floor(F.col("v") / width))
    group = Window.partitionBy(*keys)
    slices = values.groupBy(*keys, "slice").agg(F.sum("n").alias("size")).select(
        *keys, "slice", "size", (F.sum("size").over(group.orderBy("slice")) - F.col("size")).alias("before"),
        (quantile * (F.sum("size").over(group) - 1)).alias("place"),
    )
    holding = slices.where((F.col("before") <= F.ceil("place")) & (F.col("before") + F.col("size") > F.floor("place"))).drop("size")
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("v"))
    inside = values.join(holding, [*keys, "slice"]).withColumn("so_far", so_far)
    at = lambda place: F.max(F.when((F.col("so_far") - F.col("n") <= place) & (place < F.col("so_far")), F.col("v")))
    found = inside.groupBy(*keys).agg(at(F.floor("place")).alias("low"), at(F.ceil("place")).alias("high"), F.max("place").alias("place"))
    between = F.col("low") + (F.col("high") - F.col("low")) * (F.col("place") - F.floor("place"))
    return found.select(*keys, between.alias("quantile"))
