"""Hourly demand series, baseline forecasts, backtests and scores.

Everything works on a long table ``(series_id, hour, y)``. Windows partition
by series and use range frames over the hour number, so a lag is "the value
at hour - k" even if a series has gaps, and no forecast can see its own hour
or later. The number of series is bounded by GPU types (or type x region)
and their length by the trace span, so these windows stay small whatever the
row count of the trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators.cost import PRICED_CTE
from fleetcost.operators.hourly import TYPED_PIECES_CTE

def _w(lo: int, hi: int):
    return Window.partitionBy("series_id").orderBy("hour").rangeBetween(lo, hi)


def value_at_offset(k: int) -> Column:
    """y at hour - k of the same series (NULL when absent)."""
    return F.max("y").over(_w(-k, -k))


def full_window_mean(n: int, col: str = "y") -> Column:
    """Mean over hours hour - n .. hour - 1, NULL unless all n exist."""
    w = _w(-n, -1)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def hourly_demand_series(typed_usage: DataFrame) -> DataFrame:
    """Dense, zero-filled allocated GPU-hours per task GPU type and hour.

    The grid runs from hour 0 to the last hour with any piece, the same for
    every series; series and hours are small dimensions, so the grid is a
    cross join of two bounded frames.
    """
    sums = typed_usage.groupBy(M.label_null(F.col("gpu_type")).alias("series_id"), "hour").agg(
        F.sum("allocated_gpu_hours").alias("_y")
    )
    series = sums.select("series_id").distinct()
    grid = TA.hour_grid(series, sums.agg(F.lit(0).alias("_first"), F.max("hour").alias("_last")))
    return grid.join(sums, ["series_id", "hour"], "left").select(
        "series_id", F.col("hour").cast("long").alias("hour"), F.coalesce(F.col("_y"), F.lit(0.0)).alias("y")
    )


def forecast_naive(series: DataFrame) -> DataFrame:
    return series.select("series_id", "hour", "y", value_at_offset(1).alias("f"))


def forecast_seasonal_naive(series: DataFrame, period: int = TA.HOURS_PER_WEEK) -> DataFrame:
    return series.select("series_id", "hour", "y", value_at_offset(period).alias("f"))


def forecast_moving_average(series: DataFrame, window: int = 24) -> DataFrame:
    return series.select("series_id", "hour", "y", full_window_mean(window).alias("f"))


def forecast_features(series: DataFrame) -> DataFrame:
    """Lags, trailing mean and sample deviation, and calendar features."""
    w24 = _w(-24, -1)
    full = F.count("y").over(w24) == 24
    return series.select(
        "series_id", "hour", "y",
        value_at_offset(1).alias("lag_1"), value_at_offset(24).alias("lag_24"),
        value_at_offset(168).alias("lag_168"),
        F.when(full, F.avg("y").over(w24)).alias("roll_mean_24"),
        F.when(full, F.stddev_samp("y").over(w24)).alias("roll_std_24"),
        TA.hour_of_day(F.col("hour")).alias("hour_of_day"),
        TA.day_of_week(F.col("hour")).alias("day_of_week"),
    )


def exact_quantile_of_array(arr: Column, q: float) -> Column:
    """Linear-interpolated quantile of a sorted, non-empty array column."""
    n = F.size(arr)
    pos = F.lit(q) * (n - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    v_lo = F.element_at(arr, (lo + 1).cast("int"))
    v_hi = F.element_at(arr, (hi + 1).cast("int"))
    return v_lo + (v_hi - v_lo) * (pos - lo)


def forecast_quantiles(seasonal: DataFrame, window: int = TA.HOURS_PER_WEEK) -> DataFrame:
    """Seasonal naive point plus exact residual quantiles of the prior week."""
    r = seasonal.withColumn("_r", F.col("y") - F.col("f"))
    w = _w(-window, -1)
    res = F.array_sort(F.collect_list("_r").over(w))
    full = F.count("_r").over(w) == window
    r = r.withColumn("_res", F.when(full, res))
    return r.select(
        "series_id", "hour", "y", "f",
        (F.col("f") + exact_quantile_of_array(F.col("_res"), 0.5)).alias("p50"),
        (F.col("f") + exact_quantile_of_array(F.col("_res"), 0.9)).alias("p90"),
    )


def rolling_backtest(series: DataFrame, horizon: int = 24, step: int = TA.HOURS_PER_WEEK,
                     first_origin: int = 2 * TA.HOURS_PER_WEEK) -> DataFrame:
    """Rolling-origin forecasts of the three baselines, each frozen at its origin.

    Origins are first_origin, first_origin + step, ... while origin + horizon
    does not pass the last hour. For the horizon hours: naive repeats y at
    origin - 1, moving_average is the mean of the 24 hours before the origin,
    and seasonal_naive takes y one week (or the fewest whole weeks) earlier
    that still falls before the origin.
    """
    bounds = series.groupBy("series_id").agg(F.max("hour").alias("_last"))
    origins = bounds.where(F.col("_last") - horizon >= first_origin).select(
        "series_id",
        F.explode(F.sequence(F.lit(first_origin).cast("long"), (F.col("_last") - horizon).cast("long"), F.lit(step).cast("long"))).alias("origin"),
    )
    return frozen_forecasts(series, origins, horizon)


def frozen_forecasts(series: DataFrame, origins: DataFrame, horizon: int) -> DataFrame:
    """The three baselines for the ``horizon`` hours from each (series_id, origin) on, blind to all of them."""
    per_hour = series.select(
        "series_id", "hour", "y",
        value_at_offset(1).alias("_naive"),
        full_window_mean(24).alias("_ma"),
    )
    frozen = origins.join(
        per_hour.select("series_id", F.col("hour").alias("origin"), "_naive", "_ma"), ["series_id", "origin"], "left"
    )
    folds = frozen.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_k")).withColumn(
        "hour", F.col("origin") + F.col("_k")
    )
    # Seasonal source hour: h - 168k for the smallest k >= 1 landing before the origin.
    weeks_back = F.floor((F.col("hour") - F.col("origin")) / F.lit(TA.HOURS_PER_WEEK)) + 1
    folds = folds.withColumn("_season_hour", F.col("hour") - weeks_back * TA.HOURS_PER_WEEK)
    actual = series.select("series_id", "hour", "y")
    past = series.select("series_id", F.col("hour").alias("_season_hour"), F.col("y").alias("_seasonal"))
    rows = folds.join(actual, ["series_id", "hour"], "left").join(past, ["series_id", "_season_hour"], "left")
    stacked = rows.select(
        "series_id", "origin", "hour", "y",
        F.explode(F.array(
            F.struct(F.lit("naive").alias("model"), F.col("_naive").alias("f")),
            F.struct(F.lit("seasonal_naive").alias("model"), F.col("_seasonal").alias("f")),
            F.struct(F.lit("moving_average").alias("model"), F.col("_ma").alias("f")),
        )).alias("_m"),
    )
    return stacked.select("series_id", F.col("_m.model").alias("model"), F.col("origin").cast("long").alias("origin"),
                          F.col("hour").cast("long").alias("hour"), "y", F.col("_m.f").alias("f"))


def _wape_aggs() -> list[Column]:
    scored = F.col("f").isNotNull()
    return [
        F.count_if(scored).cast("long").alias("n"),
        M.safe_div(F.sum(F.when(scored, F.abs(F.col("y") - F.col("f")))),
                   F.sum(F.when(scored, F.abs(F.col("y"))))).alias("wape"),
    ]


def score_wape(backtest: DataFrame) -> DataFrame:
    return backtest.groupBy("series_id", "model").agg(*_wape_aggs())


def score_pinball(quantiles: DataFrame) -> DataFrame:
    rows = quantiles.select(
        "series_id", "y",
        F.explode(F.array(
            F.struct(F.lit(0.5).alias("q"), F.col("p50").alias("p")),
            F.struct(F.lit(0.9).alias("q"), F.col("p90").alias("p")),
        )).alias("_q"),
    ).select("series_id", "y", F.col("_q.q").alias("q"), F.col("_q.p").alias("p"))
    e = F.col("y") - F.col("p")
    loss = F.greatest(F.col("q") * e, (F.col("q") - 1) * e)
    return rows.groupBy("series_id", "q").agg(
        F.count("p").alias("n"), F.avg(F.when(F.col("p").isNotNull(), loss)).alias("pinball")
    )


def score_coverage(quantiles: DataFrame) -> DataFrame:
    q = quantiles.where(F.col("p90").isNotNull())
    return q.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y") <= F.col("p90")).cast("double")).alias("coverage")
    )


def select_model(scores: DataFrame, margin: float = 0.05) -> DataFrame:
    """Adopt a challenger only if its WAPE beats the seasonal naive by ``margin``."""
    base = scores.groupBy("series_id").agg(
        F.max(F.when(F.col("model") == "seasonal_naive", F.col("wape"))).alias("baseline_wape")
    )
    s = scores.join(base, "series_id")
    qualifies = (
        (F.col("model") != "seasonal_naive") & F.col("wape").isNotNull() & F.col("baseline_wape").isNotNull()
        & (F.col("wape") <= F.lit(1.0 - margin) * F.col("baseline_wape"))
    )
    best = s.where(qualifies).groupBy("series_id").agg(
        F.min(F.struct(F.col("wape").alias("w"), F.col("model").alias("m"))).alias("_best")
    )
    j = base.join(best, "series_id", "left")
    return j.select(
        "series_id",
        F.coalesce(F.col("_best.m"), F.lit("seasonal_naive")).alias("adopted_model"),
        "baseline_wape",
        F.when(F.col("_best").isNotNull(), F.col("_best.w")).otherwise(F.col("baseline_wape")).alias("adopted_wape"),
    )


def backtest_summary(backtest: DataFrame, margin: float = 0.05, decimals: int | None = None) -> DataFrame:
    """Folds, WAPE and the adopted flag per (series, model).

    With ``decimals`` models are compared by rounded WAPEs, so that sums taken in another
    order never change the choice.
    """
    scores = backtest.groupBy("series_id", "model").agg(
        F.count_distinct("origin").alias("folds"), *_wape_aggs()[1:]
    )
    compared = scores if decimals is None else scores.withColumn("wape", F.round("wape", decimals))
    chosen = select_model(compared, margin).select("series_id", "adopted_model")
    return scores.join(chosen, "series_id").select(
        "series_id", "model", "folds", "wape", (F.col("model") == F.col("adopted_model")).alias("adopted")
    )


def outlook_series(gpu_demand: DataFrame, serving_load: DataFrame) -> DataFrame:
    """GPU demand and tokens served as one set of series.

    ``series_id`` is a struct of the ``target``, the series' own id and ``first``, the hour
    since 1970 at which it begins; ``hour`` counts from there. All token series run from the
    first to the last hour (``hour`` since 1970) with a request for any service.
    """
    key = lambda target, first: F.struct(F.lit(target).alias("target"), "series_id", first.cast("bigint").alias("first")).alias("series_id")
    gpu = gpu_demand.select(key("gpu_hours", F.lit(TA.TRACE_ORIGIN_EPOCH // TA.SECONDS_PER_HOUR)), "hour", "y")
    sums = serving_load.groupBy(M.label_null(F.col("name")).alias("series_id"), "hour").agg(F.sum("load").alias("_y"))
    bounds = sums.agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    grid = TA.hour_grid(sums.select("series_id").distinct(), bounds).join(sums, ["series_id", "hour"], "left")
    tokens = grid.crossJoin(F.broadcast(bounds)).select(
        key("tokens", F.col("_first")), (F.col("hour") - F.col("_first")).alias("hour"), F.coalesce("_y", F.lit(0.0)).alias("y")
    )
    return gpu.unionByName(tokens)


def demand_outlook(series: DataFrame, backtest: DataFrame, summary: DataFrame, horizon: int = TA.HOURS_PER_WEEK) -> DataFrame:
    """P50 and P90 of the ``horizon`` hours after each series ends, by its adopted model.

    Around the model's forecast lie the quantiles of its own errors in the backtest.
    Demand is never below 0. Series without a backtest have no outlook.
    """
    adopted = summary.where("adopted").select("series_id", "model")
    errors = backtest.join(adopted, ["series_id", "model"]).groupBy("series_id", "model").agg(
        F.percentile(F.col("y") - F.col("f"), [0.5, 0.9]).alias("error")
    )
    origins = series.groupBy("series_id").agg((F.max("hour") + 1).alias("origin"))
    ahead = F.explode(F.sequence(F.col("origin"), F.col("origin") + horizon - 1)).alias("hour")
    longer = series.unionByName(origins.select("series_id", ahead, F.lit(None).cast("double").alias("y")))
    forecasts = frozen_forecasts(longer, origins, horizon).join(errors, ["series_id", "model"])
    at = lambda k: F.greatest(F.col("f") + F.col("error")[k], F.lit(0.0))
    return forecasts.select(
        "series_id.target", "series_id.series_id", F.timestamp_seconds((F.col("series_id.first") + F.col("hour")) * TA.SECONDS_PER_HOUR).alias("hour"),
        "model", "f", at(0).alias("p50"), at(1).alias("p90"),
    )


def forecast_drift(seasonal: DataFrame, scores: DataFrame, window: int = TA.HOURS_PER_WEEK) -> DataFrame:
    """Rolling one-week WAPE of the seasonal naive against its backtest WAPE."""
    w = _w(-(window - 1), 0)
    scored = F.col("f").isNotNull()
    r = seasonal.select(
        "series_id", "hour",
        F.count(F.when(scored, 1)).over(w).alias("_n"),
        M.safe_div(F.sum(F.when(scored, F.abs(F.col("y") - F.col("f")))).over(w),
                   F.sum(F.when(scored, F.abs(F.col("y")))).over(w)).alias("rolling_wape"),
    ).where(F.col("_n") == window)
    b = scores.where(F.col("model") == "seasonal_naive").select("series_id", F.col("wape").alias("backtest_wape"))
    j = r.join(b, "series_id", "left")
    return j.select("series_id", "hour", "rolling_wape", "backtest_wape",
                    M.safe_div(F.col("rolling_wape"), F.col("backtest_wape")).alias("drift_ratio"))


def cost_anomalies(priced: DataFrame, grid_series: DataFrame, z_limit: float = 3.0,
                   window: int = TA.HOURS_PER_WEEK) -> DataFrame:
    """Hours whose cost departs from trend and weekly pattern by > z_limit sigma.

    Trend is a trailing one-week mean, the weekly pattern is the mean
    detrended cost per hour-of-week, and z is the standardised remainder.
    """
    cost = priced.where(F.col("price_per_gpu_hour").isNotNull()).groupBy(
        F.col("gpu_type").alias("series_id"), "hour"
    ).agg(F.sum(F.col("allocated_gpu_hours") * F.col("price_per_gpu_hour")).alias("_c"))
    types = cost.select("series_id").distinct()
    bounds = grid_series.agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    y = TA.hour_grid(types, bounds).join(cost, ["series_id", "hour"], "left").select(
        "series_id", "hour", F.coalesce(F.col("_c"), F.lit(0.0)).alias("y")
    )
    y = y.withColumn("trend", F.when(F.count("y").over(_w(-(window - 1), 0)) == window,
                                     F.avg("y").over(_w(-(window - 1), 0))))
    d = y.where(F.col("trend").isNotNull()).withColumn("_d", F.col("y") - F.col("trend"))
    d = d.withColumn("_seasonal", F.avg("_d").over(Window.partitionBy("series_id", F.pmod(F.col("hour"), F.lit(window)))))
    d = d.withColumn("residual", F.col("_d") - F.col("_seasonal"))
    ws = Window.partitionBy("series_id")
    z = M.safe_div(F.col("residual") - F.avg("residual").over(ws), F.stddev_samp("residual").over(ws))
    return d.select("series_id", "hour", "y", "trend", "residual", z.alias("z")).withColumn(
        "anomaly", F.abs(F.col("z")) > z_limit
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

HOURLY_DEMAND_SERIES_BODY = TYPED_PIECES_CTE + """,
sums AS (SELECT coalesce(gpu_type, '<NULL>') AS series_id, hour, sum(allocated_gpu_hours) AS y
         FROM typed GROUP BY 1, 2),
grid AS (SELECT s.series_id, h.hour FROM (SELECT DISTINCT series_id FROM sums) s,
         (SELECT unnest(range(0, (SELECT max(hour) FROM sums) + 1)) AS hour) h),
series AS (SELECT g.series_id, g.hour, coalesce(s.y, 0.0) AS y
           FROM grid g LEFT JOIN sums s ON s.series_id = g.series_id AND s.hour = g.hour)
"""

HOURLY_DEMAND_SERIES_SQL = HOURLY_DEMAND_SERIES_BODY + "SELECT * FROM series"

FORECAST_NAIVE_SQL = HOURLY_DEMAND_SERIES_BODY + """
SELECT a.series_id, a.hour, a.y, b.y AS f FROM series a LEFT JOIN series b
  ON b.series_id = a.series_id AND b.hour = a.hour - 1
"""

FORECAST_SEASONAL_NAIVE_SQL = HOURLY_DEMAND_SERIES_BODY + """
SELECT a.series_id, a.hour, a.y, b.y AS f FROM series a LEFT JOIN series b
  ON b.series_id = a.series_id AND b.hour = a.hour - 168
"""

FORECAST_MOVING_AVERAGE_SQL = HOURLY_DEMAND_SERIES_BODY + """
SELECT series_id, hour, y,
       CASE WHEN count(y) OVER w = 24 THEN avg(y) OVER w END AS f
FROM series
WINDOW w AS (PARTITION BY series_id ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

ROLLING_BACKTEST_SQL = HOURLY_DEMAND_SERIES_BODY + """,
last AS (SELECT series_id, max(hour) AS last_hour FROM series GROUP BY series_id),
origins AS (SELECT l.series_id, o.origin FROM last l,
            LATERAL (SELECT unnest(range(336, l.last_hour - 24 + 1, 168)) AS origin) o),
folds AS (SELECT o.series_id, o.origin, o.origin + k.k AS hour FROM origins o, (SELECT unnest(range(0, 24)) AS k) k),
frozen AS (SELECT o.series_id, o.origin,
                  (SELECT y FROM series s WHERE s.series_id = o.series_id AND s.hour = o.origin - 1) AS naive,
                  (SELECT CASE WHEN count(*) = 24 THEN avg(y) END FROM series s
                   WHERE s.series_id = o.series_id AND s.hour BETWEEN o.origin - 24 AND o.origin - 1) AS ma
           FROM origins o),
rows AS (SELECT f.series_id, f.origin, f.hour, a.y, fr.naive, fr.ma, p.y AS seasonal
         FROM folds f
         JOIN frozen fr ON fr.series_id = f.series_id AND fr.origin = f.origin
         LEFT JOIN series a ON a.series_id = f.series_id AND a.hour = f.hour
         LEFT JOIN series p ON p.series_id = f.series_id
              AND p.hour = f.hour - 168 * (CAST(floor((f.hour - f.origin) / 168) AS BIGINT) + 1))
SELECT series_id, 'naive' AS model, origin, hour, y, naive AS f FROM rows
UNION ALL SELECT series_id, 'seasonal_naive', origin, hour, y, seasonal FROM rows
UNION ALL SELECT series_id, 'moving_average', origin, hour, y, ma FROM rows
"""

SCORE_WAPE_SQL = "WITH bt AS (" + ROLLING_BACKTEST_SQL + """)
SELECT series_id, model, count(f)::BIGINT AS n,
       sum(abs(y - f)) FILTER (WHERE f IS NOT NULL) / nullif(sum(abs(y)) FILTER (WHERE f IS NOT NULL), 0) AS wape
FROM bt GROUP BY series_id, model
"""

FORECAST_FEATURES_SQL = HOURLY_DEMAND_SERIES_BODY + """
SELECT a.series_id, a.hour, a.y, l1.y AS lag_1, l24.y AS lag_24, l168.y AS lag_168,
       CASE WHEN count(a.y) OVER w = 24 THEN avg(a.y) OVER w END AS roll_mean_24,
       CASE WHEN count(a.y) OVER w = 24 THEN stddev_samp(a.y) OVER w END AS roll_std_24,
       CAST(a.hour % 24 AS INTEGER) AS hour_of_day,
       CAST((a.hour // 24) % 7 + 1 AS INTEGER) AS day_of_week
FROM series a
LEFT JOIN series l1 ON l1.series_id = a.series_id AND l1.hour = a.hour - 1
LEFT JOIN series l24 ON l24.series_id = a.series_id AND l24.hour = a.hour - 24
LEFT JOIN series l168 ON l168.series_id = a.series_id AND l168.hour = a.hour - 168
WINDOW w AS (PARTITION BY a.series_id ORDER BY a.hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

# Seasonal naive point plus residual quantiles of the prior week, as ``fq``.
QUANTILES_BODY = HOURLY_DEMAND_SERIES_BODY + """,
sn AS (SELECT a.series_id, a.hour, a.y, b.y AS f, a.y - b.y AS r FROM series a
       LEFT JOIN series b ON b.series_id = a.series_id AND b.hour = a.hour - 168),
qw AS (SELECT series_id, hour, y, f, count(r) OVER w AS nr,
              quantile_cont(r, 0.5) OVER w AS q50, quantile_cont(r, 0.9) OVER w AS q90
       FROM sn WINDOW w AS (PARTITION BY series_id ORDER BY hour RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)),
fq AS (SELECT series_id, hour, y, f, CASE WHEN nr = 168 THEN f + q50 END AS p50,
              CASE WHEN nr = 168 THEN f + q90 END AS p90 FROM qw)
"""

FORECAST_QUANTILES_SQL = QUANTILES_BODY + "SELECT * FROM fq"

SCORE_PINBALL_SQL = QUANTILES_BODY + """
SELECT series_id, 0.5::DOUBLE AS q, count(p50)::BIGINT AS n,
       avg(greatest(0.5 * (y - p50), -0.5 * (y - p50))) AS pinball FROM fq GROUP BY series_id
UNION ALL
SELECT series_id, 0.9::DOUBLE, count(p90)::BIGINT,
       avg(greatest(0.9 * (y - p90), -0.1 * (y - p90))) FROM fq GROUP BY series_id
"""

SCORE_COVERAGE_SQL = QUANTILES_BODY + """
SELECT series_id, count(*)::BIGINT AS n, avg(CASE WHEN y <= p90 THEN 1.0 ELSE 0.0 END)::DOUBLE AS coverage
FROM fq WHERE p90 IS NOT NULL GROUP BY series_id
"""


def _select_model_sql(scores: str) -> str:
    """Adoption rule over a relation (series_id, model, wape), as ``sel``."""
    return f"""
base_w AS (SELECT series_id, max(wape) FILTER (WHERE model = 'seasonal_naive') AS s FROM {scores} GROUP BY series_id),
ch AS (SELECT x.series_id, x.model, x.wape,
              row_number() OVER (PARTITION BY x.series_id ORDER BY x.wape, x.model) AS rn
       FROM {scores} x JOIN base_w b ON b.series_id = x.series_id
       WHERE x.model <> 'seasonal_naive' AND x.wape IS NOT NULL AND b.s IS NOT NULL AND x.wape <= 0.95 * b.s),
sel AS (SELECT b.series_id, coalesce(c.model, 'seasonal_naive') AS adopted_model, b.s AS baseline_wape,
               CASE WHEN c.model IS NULL THEN b.s ELSE c.wape END AS adopted_wape
        FROM base_w b LEFT JOIN ch c ON c.series_id = b.series_id AND c.rn = 1)
"""


SELECT_MODEL_SQL = "WITH sw AS (" + SCORE_WAPE_SQL + ")," + _select_model_sql("sw") + "SELECT * FROM sel"

DEMAND_FORECAST_BACKTEST_SQL = "WITH bt AS (" + ROLLING_BACKTEST_SQL + """),
sc AS (SELECT series_id, model, count(DISTINCT origin)::BIGINT AS folds,
              sum(abs(y - f)) FILTER (WHERE f IS NOT NULL)
                / nullif(sum(abs(y)) FILTER (WHERE f IS NOT NULL), 0) AS wape
       FROM bt GROUP BY series_id, model),""" + _select_model_sql("sc") + """
SELECT sc.series_id, sc.model, sc.folds, sc.wape, sc.model = sel.adopted_model AS adopted
FROM sc JOIN sel ON sel.series_id = sc.series_id
"""

# Every week after an origin, the last of which lies one hour after the series ends.
DEMAND_OUTLOOK_SQL = HOURLY_DEMAND_SERIES_BODY + """,
requests AS (SELECT DISTINCT ON (request_id) * FROM serving_requests),
load AS (SELECT coalesce(service, '<NULL>') AS id, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS h, sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS y
         FROM requests GROUP BY ALL),
hours AS (SELECT unnest(range((SELECT min(h) FROM load), (SELECT max(h) + 1 FROM load))) AS h),
v AS (SELECT 'gpu_hours' AS target, series_id AS id, hour + CAST(epoch(TIMESTAMP '2026-03-02') / 3600 AS BIGINT) AS h, y FROM series
      UNION ALL SELECT 'tokens', s.id, hours.h, coalesce(l.y, 0) FROM (SELECT DISTINCT id FROM load) s CROSS JOIN hours LEFT JOIN load l ON l.id = s.id AND l.h = hours.h),
ends AS (SELECT target, id, min(h) AS a, max(h) AS b FROM v GROUP BY ALL),
origins AS (SELECT target, id, unnest(range(a + 336, b - 167, 168)) AS o, false AS ahead FROM ends UNION ALL SELECT target, id, b + 1, true FROM ends),
flat AS (SELECT o.target, o.id, o.o, o.ahead, arg_max(v.y, v.h) AS naive, avg(v.y) AS moving_average
         FROM origins o JOIN v ON v.target = o.target AND v.id = o.id AND v.h BETWEEN o.o - 24 AND o.o - 1 GROUP BY ALL),
week AS (SELECT f.*, p.h + 168 AS h, p.y AS seasonal_naive FROM flat f JOIN v p ON p.target = f.target AND p.id = f.id AND p.h BETWEEN f.o - 168 AND f.o - 1),
models AS (UNPIVOT week ON naive, moving_average, seasonal_naive INTO NAME model VALUE f),
errors AS (SELECT m.target, m.id, m.model, round(sum(abs(v.y - m.f)) / nullif(sum(abs(v.y)), 0), 9) AS wape,
                  quantile_cont(v.y - m.f, 0.5) AS e50, quantile_cont(v.y - m.f, 0.9) AS e90
           FROM models m JOIN v ON v.target = m.target AND v.id = m.id AND v.h = m.h WHERE NOT m.ahead GROUP BY ALL),
ranked AS (SELECT e.*, row_number() OVER (PARTITION BY e.target, e.id ORDER BY e.model = 'seasonal_naive', e.wape, e.model) AS place
           FROM errors e JOIN errors s ON s.target = e.target AND s.id = e.id AND s.model = 'seasonal_naive'
           WHERE e.model = 'seasonal_naive' OR e.wape <= 0.95 * s.wape)
SELECT m.target, m.id AS series_id, TIMESTAMP '1970-01-01' + to_hours(m.h) AS hour, m.model, m.f, greatest(m.f + r.e50, 0) AS p50, greatest(m.f + r.e90, 0) AS p90
FROM models m JOIN ranked r ON r.target = m.target AND r.id = m.id AND r.model = m.model AND r.place = 1 WHERE m.ahead
"""

FORECAST_DRIFT_SQL = "WITH sw AS (" + SCORE_WAPE_SQL + "), fs AS (" + FORECAST_SEASONAL_NAIVE_SQL + """),
r AS (SELECT series_id, hour, count(f) OVER w AS nf, sum(abs(y - f)) OVER w AS num,
             sum(CASE WHEN f IS NOT NULL THEN abs(y) END) OVER w AS den
      FROM fs WINDOW w AS (PARTITION BY series_id ORDER BY hour RANGE BETWEEN 167 PRECEDING AND CURRENT ROW))
SELECT r.series_id, r.hour, r.num / nullif(r.den, 0) AS rolling_wape, b.wape AS backtest_wape,
       (r.num / nullif(r.den, 0)) / nullif(b.wape, 0) AS drift_ratio
FROM r LEFT JOIN (SELECT series_id, wape FROM sw WHERE model = 'seasonal_naive') b ON b.series_id = r.series_id
WHERE r.nf = 168
"""

COST_ANOMALIES_SQL = PRICED_CTE + """,
c AS (SELECT gpu_type AS series_id, hour, sum(allocated_gpu_hours * price_per_gpu_hour) AS cst
      FROM priced WHERE price_per_gpu_hour IS NOT NULL GROUP BY 1, 2),
g AS (SELECT s.series_id, h.hour FROM (SELECT DISTINCT series_id FROM c) s,
      (SELECT unnest(range(0, (SELECT max(hour) FROM priced) + 1)) AS hour) h),
yy AS (SELECT g.series_id, g.hour, coalesce(c.cst, 0.0) AS y FROM g
       LEFT JOIN c ON c.series_id = g.series_id AND c.hour = g.hour),
t AS (SELECT *, CASE WHEN count(y) OVER w = 168 THEN avg(y) OVER w END AS trend
      FROM yy WINDOW w AS (PARTITION BY series_id ORDER BY hour RANGE BETWEEN 167 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, y - trend AS d FROM t WHERE trend IS NOT NULL),
rs AS (SELECT *, d - avg(d) OVER (PARTITION BY series_id, hour % 168) AS residual FROM d),
zz AS (SELECT *, (residual - avg(residual) OVER (PARTITION BY series_id))
                  / nullif(stddev_samp(residual) OVER (PARTITION BY series_id), 0) AS z FROM rs)
SELECT series_id, hour, y, trend, residual, z, abs(z) > 3 AS anomaly FROM zz
"""
