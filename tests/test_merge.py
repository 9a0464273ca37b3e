"""Keyed upsert into a date-partitioned table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from isotherm.operators import merge
from isotherm.operators.merge import create_table_if_absent, read_partitioned, upsert

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("city_id", T.LongType()),
    T.StructField("ts_utc", T.TimestampNTZType()), T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
])


def at(h: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, h)


def table(spark, path):
    return {(r["city_id"], r["ts_utc"]): (r["id"], r["temp_c"], r["humidity_pct"])
            for r in read_partitioned(spark, path, SCHEMA).collect()}


def test_worked_case_and_repeat(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t.parquet"
    stored = spark.createDataFrame([(10, 1, at(0), 5.0, 80), (11, 1, at(1), 6.0, 70),
                                    (12, None, at(1), 9.0, 1), (13, 1, at(5, day=9), 1.0, 1)], SCHEMA)
    create_table_if_absent(spark, path, SCHEMA, "ts_utc", stored)
    batch = spark.createDataFrame([(1, at(1), 6.5, None), (1, at(2), 7.0, 60)],
                                  "city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT")
    counts = upsert(spark, path, SCHEMA, batch, ["city_id", "ts_utc"], "ts_utc",
                    ["temp_c", "humidity_pct"])
    assert (counts.inserted, counts.updated, counts.batch_keys) == (1, 1, 2)
    after = table(spark, path)
    assert after[(1, at(0))] == (10, 5.0, 80)
    assert after[(1, at(1))] == (11, 6.5, None)
    new_id, temp, hum = after[(1, at(2))]
    assert (temp, hum) == (7.0, 60) and new_id not in (10, 11, 12, 13)
    assert after[(None, at(1))] == (12, 9.0, 1)
    assert after[(1, at(5, day=9))] == (13, 1.0, 1)
    again = upsert(spark, path, SCHEMA, batch, ["city_id", "ts_utc"], "ts_utc",
                   ["temp_c", "humidity_pct"])
    assert (again.inserted, again.updated) == (0, 2)
    assert table(spark, path) == after


def test_empty_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t.parquet"
    stored = spark.createDataFrame([(1, 1, at(0), 5.0, 80)], SCHEMA)
    create_table_if_absent(spark, path, SCHEMA, "ts_utc", stored)
    batch = spark.createDataFrame([], "city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT")
    counts = upsert(spark, path, SCHEMA, batch, ["city_id", "ts_utc"], "ts_utc",
                    ["temp_c", "humidity_pct"])
    assert counts.batch_keys == 0
    assert table(spark, path) == {(1, at(0)): (1, 5.0, 80)}


def test_new_ids_continue_from_the_recorded_highest_id(spark):
    from isotherm.operators.merge import highest_id
    path = tempfile.mkdtemp(prefix="merge-") + "/t.parquet"
    stored = spark.createDataFrame([(100, 1, at(0), 5.0, 80), (7, 1, at(0, day=3), 5.0, 80)], SCHEMA)
    create_table_if_absent(spark, path, SCHEMA, "ts_utc", stored)
    cols = "city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT"
    seen = {100, 7}
    for day in (1, 2, 4):
        batch = spark.createDataFrame([(c, at(h, day=day), 1.0, 1) for c in (2, 3) for h in (1, 2)], cols)
        upsert(spark, path, SCHEMA, batch, ["city_id", "ts_utc"], "ts_utc", ["temp_c", "humidity_pct"])
        ids = [r["id"] for r in read_partitioned(spark, path, SCHEMA).collect()]
        assert len(ids) == len(set(ids))
        assert highest_id(spark, path, None, "id") == max(ids)
        new = set(ids) - seen
        assert len(new) == 4 and min(new) > max(seen)
        seen |= new


def test_interrupted_merge_is_completed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="merge-") + "/t.parquet"
    stored = spark.createDataFrame([(1, 1, at(0), 5.0, 80), (2, 1, at(1, day=2), 6.0, 70)], SCHEMA)
    create_table_if_absent(spark, path, SCHEMA, "ts_utc", stored)
    batch = spark.createDataFrame([(1, at(3), 7.0, 1), (1, at(3, day=2), 8.0, 2)],
                                  "city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT")
    whole = merge._replace_partitions

    def stop_half_way(session, table_path, schema, staging):
        # The first date is gone and nothing has taken its place yet.
        merge.remove_own_dir(session, f"{table_path}/part_date=2024-01-01")
        raise RuntimeError("lost")

    args = (["city_id", "ts_utc"], "ts_utc", ["temp_c", "humidity_pct"])
    monkeypatch.setattr(merge, "_replace_partitions", stop_half_way)
    with pytest.raises(RuntimeError):
        upsert(spark, path, SCHEMA, batch, *args)
    monkeypatch.setattr(merge, "_replace_partitions", whole)
    upsert(spark, path, SCHEMA, batch, *args)
    assert {k: v[1] for k, v in table(spark, path).items()} == {
        (1, at(0)): 5.0, (1, at(3)): 7.0, (1, at(1, day=2)): 6.0, (1, at(3, day=2)): 8.0}
    assert merge.finish_interrupted(spark, path, SCHEMA) == 0
