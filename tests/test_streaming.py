"""Streams equal their batch counterparts across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from isotherm.session import fresh_dir
from isotherm.sources.payloads import payload_stream
from isotherm.sources.tables import WeatherTables
from isotherm.streaming.summaries import ObservationSummaries, STREAM_HEAT_DAILY_SQL
from tests.conftest import assert_same_rows, data_dir, duck


def _land(spark, payloads, folder, parts):
    """Split the landed table into files by fetch time, oldest first."""
    ordered = payloads.withColumn("_k", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("fetched_at", "body")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("_k") == i).drop("_k").coalesce(1)
         .write.mode("errorifexists").parquet(os.path.join(folder, f"wave-{i:02d}")))


def test_live_heat_summary_over_two_restarts(spark):
    root = data_dir("odd")
    t = WeatherTables(spark, root)
    staging = tempfile.mkdtemp(prefix="landing-src-")
    _land(spark, t.current_payloads, staging, 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    summaries = ObservationSummaries(spark, fresh_dir(spark, "live"), t.cities)
    checkpoint = fresh_dir(spark, "live-ckpt")
    for w in sorted(os.listdir(staging)):
        os.rename(os.path.join(staging, w), os.path.join(landing, w))
        q = summaries.start(payload_stream(spark, landing + "/*"), checkpoint, available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    assert_same_rows(summaries.heat_daily(), duck(root), STREAM_HEAT_DAILY_SQL)


def test_landing_rate_replay_does_not_double_count(spark):
    from isotherm.streaming.summaries import LandingRate, STREAM_PAYLOAD_RATE_SQL
    root = data_dir("odd")
    payloads = WeatherTables(spark, root).current_payloads
    monitor = LandingRate(spark, fresh_dir(spark, "rate"))
    monitor.prepare()
    first = payloads.where(F.hour("fetched_at") < 12)
    second = payloads.where((F.hour("fetched_at") >= 12) | F.col("fetched_at").isNull())
    monitor.merge_batch(first, 0)
    monitor.merge_batch(second, 1)
    monitor.merge_batch(second, 1)
    assert_same_rows(monitor.rates(), duck(root), STREAM_PAYLOAD_RATE_SQL)


def test_alert_stream_over_restarts_equals_batch(spark):
    from isotherm.sources.payloads import prediction_stream
    from isotherm.streaming.summaries import STREAM_ALERTS_BY_DAY_SQL, alert_days, start_alerts
    root = data_dir("odd")
    preds = WeatherTables(spark, root).weather_predictions
    staging = tempfile.mkdtemp(prefix="preds-src-")
    _land(spark, preds.withColumnRenamed("created_at", "fetched_at").withColumn("body", F.lit("")),
          staging, 3)
    landing = tempfile.mkdtemp(prefix="preds-")
    for w in sorted(os.listdir(staging)):
        (spark.read.parquet(os.path.join(staging, w)).drop("body")
         .withColumnRenamed("fetched_at", "created_at")
         .write.parquet(os.path.join(landing, w)))
    table = fresh_dir(spark, "alerts") + "/alerts.parquet"
    checkpoint = fresh_dir(spark, "alerts-ckpt")
    waves = sorted(os.listdir(landing))
    visible = tempfile.mkdtemp(prefix="preds-visible-")
    for w in waves:
        os.rename(os.path.join(landing, w), os.path.join(visible, w))
        q = start_alerts(spark, prediction_stream(spark, visible + "/*"), table, checkpoint,
                         available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    assert_same_rows(alert_days(spark, table), duck(root), STREAM_ALERTS_BY_DAY_SQL)


def test_replayed_counts_are_added_once_and_late_rows_still_count(spark):
    from isotherm.operators.merge import add_once, create_table_if_absent, read_partitioned
    from isotherm.streaming.summaries import ALERT_TOTALS, alert_days, alert_totals
    path = fresh_dir(spark, "alert-totals")
    create_table_if_absent(spark, path, ALERT_TOTALS, "date")

    def land(batch_id, *rows):
        batch = spark.createDataFrame(rows, "city_id long, ts_utc string, horizon_h int, pred_temp_c double") \
            .withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
        add_once(spark, path, ALERT_TOTALS, alert_totals(batch), ["city_id", "date", "horizon_h"], "date", batch_id)

    land(0, (1, "2024-01-01 10:00:00", 3, 30.0), (None, "2024-01-01 11:00:00", 3, -1.0))
    later = [(1, "2024-03-01 10:00:00", 3, 5.0), (1, "2024-01-01 12:00:00", 3, 20.0), (1, "2024-01-01 12:00:00", 3, None)]
    land(1, *later)
    land(1, *later)
    rows = {(r[0], str(r[1])): tuple(r[3:]) for r in alert_days(spark, path).collect()}
    assert rows == {(1, "2024-01-01"): (1, 0, 25.0), (None, "2024-01-01"): (0, 1, -1.0), (1, "2024-03-01"): (0, 0, 5.0)}
    assert len(read_partitioned(spark, path, ALERT_TOTALS).inputFiles()) <= 3


def test_files_of_the_landing_log_follow_days_not_micro_batches(spark):
    from isotherm.streaming.summaries import RATE_LOG, LandingRate
    from isotherm.operators.merge import read_partitioned
    payloads = WeatherTables(spark, data_dir("odd")).current_payloads.where("fetched_at is not null")
    monitor = LandingRate(spark, fresh_dir(spark, "rate-files"))
    monitor.prepare()
    for batch_id in range(4):
        monitor.merge_batch(payloads.where(F.minute("fetched_at") % 4 == batch_id), batch_id)
    days = payloads.select(F.to_date("fetched_at")).distinct().count()
    assert len(read_partitioned(spark, monitor.log_path, RATE_LOG).inputFiles()) <= days + 1
