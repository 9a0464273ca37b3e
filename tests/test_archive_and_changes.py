"""Archived landings load like whole ones; alert changes survive restarts and late rows."""

from __future__ import annotations

import datetime as dt

from isotherm import schemas
from isotherm.plans import archive
from isotherm.session import fresh_dir
from isotherm.streaming import changes
from isotherm.sources.payloads import prediction_stream

DAY = dt.datetime(2024, 5, 1)


def test_late_records_join_an_archived_day_and_undated_ones_stay(spark):
    path = fresh_dir(spark, "archive") + "/records.parquet"
    first = [(1, DAY, "a"), (1, DAY, "a"), (None, DAY, None), (1, None, "undated"), (1, DAY + dt.timedelta(1), "b")]
    stays = archive.archive_days(spark, spark.createDataFrame(first, schemas.PAYLOAD), path)
    assert sorted(r.body for r in stays.collect()) == ["b", "undated"]
    late = stays.unionByName(spark.createDataFrame([(2, DAY, "late")], schemas.PAYLOAD))
    archive.archive_days(spark, late, path)
    stored = archive.read_partitioned(spark, path, archive.ARCHIVED).collect()
    assert {(r.city_id, r.body, r.n_landed) for r in stored} == {(1, "a", 2), (None, None, 1), (2, "late", 1)}
    empty = spark.createDataFrame([], schemas.PAYLOAD)
    assert archive.archive_days(spark, empty, path).count() == 0


def test_alert_changes_with_a_late_prediction_after_a_restart(spark):
    folder, table, checkpoint = (fresh_dir(spark, name) for name in ("predictions", "extremes", "checkpoint"))

    def arrive(*rows):
        (spark.createDataFrame([(k, 1, DAY + dt.timedelta(hours=hour), 3, temp, "m", DAY)
                                for k, (hour, temp) in enumerate(rows)], schemas.WEATHER_PREDICTIONS)
         .write.mode("append").parquet(folder))
        query = changes.start_alert_changes(spark, prediction_stream(spark, folder), table, checkpoint, available_now=True)
        query.awaitTermination()
        found = changes.alert_changes(changes.read_partitioned(spark, table, changes.EXTREMES)).collect()
        return sorted((r.ts_utc.hour, r.alert, r.change, r.pred_temp_c) for r in found)

    assert arrive((0, 29.0), (0, 20.0), (2, 30.0), (3, None), (4, 5.0)) == [
        (0, "heat", "raised", 29.0), (4, "heat", "cleared", 5.0)]
    assert arrive((1, 0.0), (2, 30.0), (0, 31.0)) == [
        (0, "heat", "raised", 31.0), (1, "frost", "raised", 0.0), (1, "heat", "cleared", 0.0),
        (2, "frost", "cleared", 30.0), (2, "heat", "raised", 30.0), (4, "heat", "cleared", 5.0)]
