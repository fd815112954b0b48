"""Forecasting jobs: demand series, baselines, backtests, scores, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import cost as C
from fleetcost.operators import forecast as FC
from fleetcost.operators import learn as L
from fleetcost.plans.cost import TraceContext
from fleetcost.sources.tables import Tables


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return FC.hourly_demand_series(TraceContext(spark, folder).stored_usage("gpu_type"))


def hourly_demand_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, zero-filled hourly allocated GPU-hours per GPU type: the common forecasting input."""
    return _series(spark, folder)


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Naive baseline: each hour predicted by the hour before."""
    return FC.forecast_naive(_series(spark, folder))


def forecast_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal naive baseline: each hour predicted by the same hour one week earlier."""
    return FC.forecast_seasonal_naive(_series(spark, folder))


def forecast_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Moving-average baseline: each hour predicted by the mean of the 24 hours before it."""
    return FC.forecast_moving_average(_series(spark, folder))


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lag, trailing-window and calendar features per series and hour, from earlier hours only."""
    return FC.forecast_features(_series(spark, folder))


def forecast_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """P50 and P90 demand: the seasonal naive point plus residual quantiles of the week before."""
    return FC.forecast_quantiles(FC.forecast_seasonal_naive(_series(spark, folder)))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin forecasts of the three baselines, each fold frozen at its origin."""
    return FC.rolling_backtest(_series(spark, folder))


def score_wape(spark: SparkSession, folder: str) -> DataFrame:
    """WAPE of each baseline per series over the backtest hours."""
    return FC.score_wape(FC.rolling_backtest(_series(spark, folder)))


def score_pinball(spark: SparkSession, folder: str) -> DataFrame:
    """Pinball loss of the P50 and P90 forecasts per series."""
    return FC.score_pinball(FC.forecast_quantiles(FC.forecast_seasonal_naive(_series(spark, folder))))


def score_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of hours whose demand is at or under the P90 forecast, per series."""
    return FC.score_coverage(FC.forecast_quantiles(FC.forecast_seasonal_naive(_series(spark, folder))))


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    """The forecasting model adopted per series: a challenger only if it beats seasonal naive WAPE by 5%."""
    return FC.select_model(FC.score_wape(FC.rolling_backtest(_series(spark, folder))))


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling one-week WAPE of the seasonal naive forecast against its backtest WAPE."""
    s = _series(spark, folder)
    return FC.forecast_drift(FC.forecast_seasonal_naive(s), FC.score_wape(FC.rolling_backtest(s)))


def cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose GPU cost departs from trend and weekly pattern by more than three standard deviations."""
    ctx = TraceContext(spark, folder)
    usage = ctx.stored_usage("gpu_type")
    return FC.cost_anomalies(C.price_usage(usage, ctx.points()), FC.hourly_demand_series(usage))


def predict_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted run time of each run started after day 49, from features known at submission."""
    t = Tables(spark, folder)
    return L.predict_runtime(t.gpu_instances, t.gpu_tasks, t.gpu_jobs)


def demand_forecast_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree forecast of the last two weeks of hourly demand, beside the seasonal naive forecast."""
    s = _series(spark, folder)
    return L.demand_forecast_gbt(FC.forecast_features(s), FC.forecast_seasonal_naive(s))


def spot_price_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest of the three baselines on the hourly spot-price
    series per (type, region), scored by WAPE with the adopted model marked."""
    prices = C.spot_price_hourly(TraceContext(spark, folder).points())
    return FC.backtest_summary(FC.rolling_backtest(prices))
