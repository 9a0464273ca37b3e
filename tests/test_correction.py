"""Rows for correcting forecasts: which forecast slot counts, and how often landed responses are read."""

from __future__ import annotations

import datetime as dt

from isotherm.plans.correction import correction_rows, correction_training_set
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_earlier_slot_and_warmer_value_win_ties(spark):
    observations = spark.createDataFrame(
        [(1, at(h), float(h), 50, 1000, 1.0, 10) for h in (0, 3, 6)] + [(1, at(9), None, 50, 1000, 1.0, 10)],
        "city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT, pressure_hpa INT, "
        "wind_speed_ms DOUBLE, clouds_pct INT")
    slots = spark.createDataFrame(
        [(1, at(-1), at(2), 20.0), (1, at(-1), at(2), 21.0), (1, at(-1), at(4), 30.0), (1, at(-1), at(5), -1.0),
         (1, at(-2), at(3), 99.0), (1, at(2), at(50), 7.0), (1, at(2), None, 8.0), (1, at(2), at(6), None)],
        "city_id BIGINT, fetched_at TIMESTAMP_NTZ, ts_forecast_utc TIMESTAMP_NTZ, temp_c DOUBLE")
    rows = correction_rows(observations, slots).select("ts_utc", "horizon_h", "issued_at", "forecast_temp_c",
                                                       "actual_temp_c").collect()
    assert sorted(map(tuple, rows)) == [(at(0), 3, at(-1), 21.0, 3.0), (at(0), 6, at(-1), -1.0, 6.0),
                                        (at(3), 3, at(2), 7.0, 6.0)]


def test_landed_responses_are_not_parsed_again_for_the_rows(spark):
    rows = correction_training_set(spark, data_dir("sf0.001"))
    assert "FileScan" not in rows._jdf.queryExecution().executedPlan().toString()
