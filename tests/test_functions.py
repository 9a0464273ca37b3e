"""Rounding, time and export-format expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from isotherm.functions.timecols import epoch_to_utc


def test_epoch_to_utc_is_zone_free(spark):
    row = spark.createDataFrame([(1704067200,), (1711280642,)], "s BIGINT").select(
        epoch_to_utc("s").alias("t")).collect()
    assert row[0]["t"] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert row[1]["t"] == dt.datetime(2024, 3, 24, 11, 44, 2)


def test_differences_ignore_daylight_saving_gaps(spark):
    # The session zone jumps from 02:00 to 03:00 on this date; wall-clock
    # differences must not.
    from isotherm.functions.timecols import exact_seconds_between, seconds_between
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 50), dt.datetime(2024, 3, 31, 3, 0, 0, 500000))],
                               "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    row = df.select(exact_seconds_between("a", "b").alias("x"), seconds_between("b", "a").alias("y")).first()
    assert row["x"] == 600.5
    assert row["y"] == -600
