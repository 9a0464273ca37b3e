"""Flattening and quarantine of landed responses.

Bodies here are made up for the tests, shaped like provider responses.
"""

from __future__ import annotations

import datetime as dt
import json

from isotherm.plans.ingest import (
    current_rejected, forecast_rejected, forecast_slots, observations,
)

FETCHED = dt.datetime(2024, 1, 1, 0, 5)
SAMPLE = {"dt": 1704067200, "main": {"temp": -1.5, "feels_like": -5.0, "humidity": 86,
                                     "pressure": 1012}, "wind": {"speed": 3.5, "deg": 240},
          "clouds": {"all": 75},
          "weather": [{"main": "Snow", "description": "śnieg"}, {"main": "Mist", "description": "mgła"}]}


def payloads(spark, bodies):
    return spark.createDataFrame([(1, FETCHED, b) for b in bodies],
                                 "city_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")


def test_current_cases(spark):
    bodies = [
        json.dumps(SAMPLE, ensure_ascii=False),
        json.dumps({"dt": 1704067200, "main": {"temp": 2.0}}),
        json.dumps({"dt": 1704067200, "main": {"temp": None}, "weather": []}),
        json.dumps({"dt": 1704067200, "main": {"temp": 1.0, "humidity": 80.5, "pressure": 1013.5},
                    "weather": None, "wind": None}),
        json.dumps({"main": {"temp": 1.0}}),
        json.dumps({"dt": 1704067200, "main": {"feels_like": 1.0}}),
        json.dumps({"dt": "1704067200", "main": {"temp": 1.0}}),
        '{"dt": 1704067200, "main": {"temp"',
        "",
        "[1, 2]",
    ]
    df = payloads(spark, bodies)
    rows = observations(df).collect()
    assert len(rows) == 4
    first = rows[0] if rows[0]["temp_c"] == -1.5 else [r for r in rows if r["temp_c"] == -1.5][0]
    assert (first["ts_utc"], first["temp_c"], first["feels_like_c"], first["humidity_pct"],
            first["pressure_hpa"], first["wind_speed_ms"], first["wind_deg"], first["clouds_pct"],
            first["weather_main"], first["weather_desc"]) == (
        dt.datetime(2024, 1, 1), -1.5, -5.0, 86, 1012, 3.5, 240, 75, "Snow", "śnieg")
    sparse = [r for r in rows if r["temp_c"] == 2.0][0]
    assert all(sparse[c] is None for c in ["feels_like_c", "humidity_pct", "pressure_hpa",
                                           "wind_speed_ms", "wind_deg", "clouds_pct",
                                           "weather_main", "weather_desc"])
    assert len([r for r in rows if r["temp_c"] is None]) == 1
    halves = [r for r in rows if r["temp_c"] == 1.0][0]
    assert (halves["humidity_pct"], halves["pressure_hpa"]) == (80, 1014)
    reasons = sorted(r["reason"] for r in current_rejected(df).collect())
    assert reasons == ["malformed", "malformed", "malformed", "missing_dt", "missing_dt",
                       "missing_temp"]


def test_forecast_cases(spark):
    slot = {"dt": 1704067200, "main": {"temp": 1.0, "temp_min": 0.5, "temp_max": 2.0}}
    bodies = [
        json.dumps({"list": [slot, dict(slot, dt=1704078000)]}),
        json.dumps({"list": []}),
        json.dumps({"cnt": 0}),
        json.dumps({"list": None}),
        json.dumps({"list": [{"main": {"temp": 1.0}}, {"dt": 1704067200, "main": {}}, None, slot]}),
        "{truncated",
    ]
    df = payloads(spark, bodies)
    assert forecast_slots(df).count() == 3
    rejects = sorted((r["slot_index"] if r["slot_index"] is not None else -1, r["reason"],
                      json.loads(r["slot"]) if r["slot"] is not None else None)
                     for r in forecast_rejected(df).collect())
    assert rejects == [(-1, "malformed", None), (0, "missing_dt", {"main": {"temp": 1.0}}),
                       (1, "missing_temp", {"dt": 1704067200, "main": {}}),
                       (2, "missing_dt", None)]


def test_last_value_of_a_repeated_key_counts(spark):
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys", None)
    current = payloads(spark, ['{"dt": 5, "main": {"temp": 1.0, "temp": 7.5}, "dt": 1704067200}'])
    assert [(r.ts_utc, r.temp_c) for r in observations(current).where("temp_c > 0").collect()] == [
        (dt.datetime(2024, 1, 1), 7.5)]
    forecast = payloads(spark, ['{"list": [], "list": [{"dt": 1704067200, "main": {"temp": 1.0}, "main": {"temp": 3.0}}]}'])
    assert [r.temp_c for r in forecast_slots(forecast).distinct().collect()] == [3.0]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) == before
