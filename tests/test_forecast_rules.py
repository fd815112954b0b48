"""Forecast baselines: no leakage, exact quantiles, model selection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcost.operators import forecast as FC


def series_frame(spark, values, sid="T4"):
    return spark.createDataFrame([(sid, h, float(v)) for h, v in enumerate(values)], "series_id string, hour long, y double")


def _by_hour(df, col="f"):
    return {r["hour"]: r[col] for r in df.collect()}


def test_future_values_never_change_earlier_forecasts(spark):
    rng = np.random.default_rng(3)
    y = rng.gamma(2.0, 3.0, 600)
    y2 = y.copy()
    y2[400:] = 999.0
    a, b = series_frame(spark, y), series_frame(spark, y2)
    for op in (FC.forecast_naive, FC.forecast_seasonal_naive, FC.forecast_moving_average):
        fa, fb = _by_hour(op(a)), _by_hour(op(b))
        assert all(fa[h] == fb[h] for h in range(401))
    qa = FC.forecast_quantiles(FC.forecast_seasonal_naive(a)).collect()
    qb = {r["hour"]: r for r in FC.forecast_quantiles(FC.forecast_seasonal_naive(b)).collect()}
    assert all(r["p90"] == qb[r["hour"]]["p90"] for r in qa if r["hour"] <= 400)
    ba = FC.rolling_backtest(a).where(F.col("origin") <= 400).orderBy("model", "origin", "hour").collect()
    bb = FC.rolling_backtest(b).where(F.col("origin") <= 400).orderBy("model", "origin", "hour").collect()
    assert [r["f"] for r in ba] == [r["f"] for r in bb]


def test_weekly_series_seasonal_is_exact(spark):
    week = np.arange(168) % 24 + 1.0
    s = series_frame(spark, np.tile(week, 4))
    rows = FC.forecast_seasonal_naive(s).where(F.col("f").isNotNull()).collect()
    assert rows and all(r["f"] == r["y"] for r in rows)


def test_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(10, 3, 520)
    q = {r["hour"]: r for r in FC.forecast_quantiles(FC.forecast_seasonal_naive(series_frame(spark, y))).collect()}
    resid = {h: y[h] - y[h - 168] for h in range(168, 520)}
    for h in (336, 400, 519):
        window = [resid[k] for k in range(h - 168, h)]
        f = y[h - 168]
        assert q[h]["p50"] == pytest.approx(f + np.quantile(window, 0.5))
        assert q[h]["p90"] == pytest.approx(f + np.quantile(window, 0.9))
    assert q[335]["p90"] is None


def test_features_and_calendar(spark):
    y = np.arange(200, dtype=float)
    rows = {r["hour"]: r for r in FC.forecast_features(series_frame(spark, y)).collect()}
    r = rows[170]
    assert r["lag_1"] == 169 and r["lag_24"] == 146 and r["lag_168"] == 2
    assert r["roll_mean_24"] == pytest.approx(np.mean(y[146:170]))
    assert r["roll_std_24"] == pytest.approx(np.std(y[146:170], ddof=1))
    assert rows[23]["roll_mean_24"] is None and rows[24]["roll_mean_24"] == pytest.approx(11.5)
    assert rows[0]["day_of_week"] == 1 and rows[24 * 6]["day_of_week"] == 7 and rows[25]["hour_of_day"] == 1


def test_select_model_rule(spark):
    scores = spark.createDataFrame([
        ("a", "seasonal_naive", 10, 1.0), ("a", "naive", 10, 0.96), ("a", "moving_average", 10, 0.9),
        ("b", "seasonal_naive", 10, 1.0), ("b", "naive", 10, 0.951), ("b", "moving_average", 10, None),
        ("c", "seasonal_naive", 10, None), ("c", "naive", 10, 0.1), ("c", "moving_average", 10, 0.2),
        ("d", "seasonal_naive", 10, 1.0), ("d", "naive", 10, 0.5), ("d", "moving_average", 10, 0.5),
    ], "series_id string, model string, n long, wape double")
    got = {r["series_id"]: (r["adopted_model"], r["adopted_wape"]) for r in FC.select_model(scores).collect()}
    assert got["a"] == ("moving_average", 0.9)
    assert got["b"] == ("seasonal_naive", 1.0)
    assert got["c"] == ("seasonal_naive", None)
    assert got["d"] == ("moving_average", 0.5)


def test_pinball_and_coverage(spark):
    q = spark.createDataFrame([
        ("s", 1, 10.0, 8.0, 9.0, 12.0), ("s", 2, 10.0, 8.0, 11.0, 10.0), ("s", 3, 10.0, 8.0, None, None),
    ], "series_id string, hour long, y double, f double, p50 double, p90 double")
    pin = {r["q"]: r for r in FC.score_pinball(q).collect()}
    assert pin[0.5]["n"] == 2 and pin[0.5]["pinball"] == pytest.approx((0.5 * 1 + 0.5 * 1) / 2)
    assert pin[0.9]["pinball"] == pytest.approx((0.1 * 2 + 0.0) / 2)
    cov = FC.score_coverage(q).collect()[0]
    assert cov["n"] == 2 and cov["coverage"] == 1.0


def test_spot_price_backtest_adopts_one_model_per_series(spark, sf001):
    from fleetcost.plans import forecast as jobs
    rows = jobs.spot_price_backtest(spark, sf001).collect()
    assert rows
    per_series = {}
    for r in rows:
        per_series.setdefault(r["series_id"], []).append(r)
    for series, models in per_series.items():
        assert sorted(m["model"] for m in models) == ["moving_average", "naive", "seasonal_naive"]
        assert sum(m["adopted"] for m in models) == 1


def test_backtest_stops_where_the_horizon_passes_the_last_hour(spark):
    def origins(last_hour):
        rows = FC.rolling_backtest(series_frame(spark, range(last_hour + 1))).select("origin").distinct().collect()
        return [r["origin"] for r in rows]
    assert origins(359) == [] and origins(360) == [336]


def test_outlook_goes_on_from_the_end_of_each_series(spark):
    # One service repeats a weekly step, the other has no requests until the last hour.
    hours = range(1000, 1000 + 5 * 168)
    rows = [("steady", h, 10.0 if h % 168 < 50 else 0.0) for h in hours] + [(None, hours[-1], 7.0)]
    load = spark.createDataFrame(rows, "name string, hour bigint, load double")
    short = spark.createDataFrame([("T4", h, 1.0) for h in range(400)], "series_id string, hour bigint, y double")
    series = FC.outlook_series(short, load)
    backtest = FC.rolling_backtest(series, horizon=168)
    rows = FC.demand_outlook(series, backtest, FC.backtest_summary(backtest, decimals=9)).collect()
    found = {}
    for r in rows:
        found.setdefault((r.target, r.series_id, r.model), {})[int(r.hour.timestamp()) // 3600] = (r.f, r.p50, r.p90)
    # The GPU series is too short to be judged, so it has no outlook.
    assert set(found) == {("tokens", "steady", "seasonal_naive"), ("tokens", "<NULL>", "seasonal_naive")}
    expected = {h: (10.0,) * 3 if h % 168 < 50 else (0.0,) * 3 for h in range(hours[-1] + 1, hours[-1] + 169)}
    assert found["tokens", "steady", "seasonal_naive"] == expected
