"""Calendar results never depend on the session time zone."""

from pyspark.sql import functions as F

from fleetcost.plans import cost, forecast
from fleetcost.streaming import ticks as S
from fleetcost.sources.tables import Tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_days_and_calendar_are_utc(spark, sf001):
    rollup_utc = _rows(cost.waste_rollup(spark, sf001).where(F.col("grain") == "day"), ["day", "allocated_gpu_hours"])
    feats_utc = _rows(forecast.forecast_features(spark, sf001), ["series_id", "hour", "hour_of_day", "day_of_week"])
    t = Tables(spark, sf001)
    ticks = S.dedup_ticks(t.usage_ticks)
    days_utc = _rows(ticks.select("tick_id", S.TA.utc_date(F.col("ts")).alias("d"),
                                  F.unix_seconds(S.TA.utc_minute(F.col("ts"))).alias("m")), ["tick_id", "d", "m"])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert _rows(cost.waste_rollup(spark, sf001).where(F.col("grain") == "day"), ["day", "allocated_gpu_hours"]) == rollup_utc
        assert _rows(forecast.forecast_features(spark, sf001), ["series_id", "hour", "hour_of_day", "day_of_week"]) == feats_utc
        got = _rows(ticks.select("tick_id", S.TA.utc_date(F.col("ts")).alias("d"),
                                 F.unix_seconds(S.TA.utc_minute(F.col("ts"))).alias("m")), ["tick_id", "d", "m"])
        assert got == days_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
