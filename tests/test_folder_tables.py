"""Streams read a table alike as one file and as a folder of part files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from isotherm.plans.ingest import forecast_batch, forecast_rejected, forecast_slots
from isotherm.sources.payloads import payload_stream
from isotherm.streaming.ingest import stream_ingest_current, stream_ingest_forecast
from isotherm.streaming.summaries import (
    stream_alerts_by_day, stream_heat_daily, stream_latest_conditions, stream_payload_rate,
)
from tests.conftest import TABLES, data_dir, spark_rows


@pytest.fixture(scope="module")
def folder_tables(spark):
    """The smallest tables, each stored as a folder of three part files."""
    root = tempfile.mkdtemp(prefix="folder-tables-")
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", [stream_ingest_current, stream_ingest_forecast, stream_latest_conditions,
                                   stream_heat_daily, stream_payload_rate, stream_alerts_by_day])
def test_folder_table_gives_the_same_rows(spark, folder_tables, query):
    drop = [c for c in ("id",) if query in (stream_ingest_current, stream_ingest_forecast)]
    folder = spark_rows(query(spark, folder_tables).drop(*drop))[1]
    single = spark_rows(query(spark, data_dir("sf0.001")).drop(*drop))[1]
    assert single and sorted(folder, key=repr) == sorted(single, key=repr)


def test_missing_source_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        payload_stream(spark, tempfile.mkdtemp(prefix="none-"), "current_payloads.parquet")


def test_slot_with_null_time_is_kept_but_not_merged(spark):
    # A made-up response: one slot without the key, one with null, one complete.
    body = '{"list": [{"main": {"temp": 1}}, {"dt": null, "main": {"temp": 2}}, {"dt": 3600, "main": {"temp": 3}}]}'
    landed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)],
                                   "city_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")
    assert sorted(r["temp_c"] for r in forecast_slots(landed).collect()) == [2.0, 3.0]
    assert [r["reason"] for r in forecast_rejected(landed).collect()] == ["missing_dt"]
    assert [r["temp_c"] for r in forecast_batch(landed, None).collect()] == [3.0]
