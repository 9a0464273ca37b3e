"""When heat and frost alerts begin and end in each city, from the prediction stream.

A table keeps each base time's highest and lowest prediction.  Merging into it gives
the same rows whatever the order of arrival and however often a row or a micro-batch
comes, so a restart loses and repeats nothing, and a late prediction of any age still
counts.  The changes are read off that table, which holds two rows per city and base time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.merge import create_table_if_absent, read_partitioned, upsert
from isotherm.plans.accuracy import COLD_ALERT_AT_OR_BELOW, HEAT_ALERT_AT_OR_ABOVE
from isotherm.session import fresh_dir
from isotherm.sources.payloads import prediction_stream
from isotherm.streaming.summaries import _await, _trigger

EXTREMES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("alert", T.StringType()),
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("pred_temp_c", T.DoubleType()),
])


def extremes(predictions: DataFrame) -> DataFrame:
    """Per city and base time, the highest prediction for 'heat' and the lowest for 'frost'."""
    return (predictions.where("city_id is not null and pred_temp_c is not null").groupBy("city_id", "ts_utc")
            .agg(F.max("pred_temp_c").alias("heat"), F.min("pred_temp_c").alias("frost"))
            .unpivot(["city_id", "ts_utc"], ["heat", "frost"], "alert", "pred_temp_c"))


def alert_changes(table: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                  frost: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Base times at which an alert turns on ('raised') or off ('cleared'); both start off."""
    is_on = F.when(F.col("alert") == "heat", F.col("pred_temp_c") >= heat).otherwise(F.col("pred_temp_c") <= frost)
    before = F.lag("is_on", 1, False).over(Window.partitionBy("city_id", "alert").orderBy("ts_utc"))
    return (table.withColumn("is_on", is_on).withColumn("was_on", before).where("is_on <> was_on")
            .select("city_id", "alert", "ts_utc",
                    F.when(F.col("is_on"), "raised").otherwise("cleared").alias("change"), "pred_temp_c"))


def start_alert_changes(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint_dir: str,
                        available_now: bool = False, interval: str = "10 minutes") -> StreamingQuery:
    """Keep the table of extremes current; ``alert_changes`` reads the changes from it."""
    create_table_if_absent(spark, table_path, EXTREMES, "ts_utc")
    further = F.when(F.col("s.alert") == "heat", F.col("b.pred_temp_c") > F.col("s.pred_temp_c")).otherwise(
        F.col("b.pred_temp_c") < F.col("s.pred_temp_c"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table_path, EXTREMES, extremes(batch), ["city_id", "alert", "ts_utc"], "ts_utc",
               ["pred_temp_c"], id_col=None, batch_wins=further)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge_batch)
    return _trigger(writer, available_now, interval).start()


def stream_alert_changes(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                         checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes of heat and frost alerts per city once all stored predictions have streamed through."""
    path = table_path or fresh_dir(spark, "alert-changes") + "/extremes.parquet"
    stream = prediction_stream(spark, tables_dir, "weather_predictions.parquet", max_files_per_trigger)
    _await(start_alert_changes(spark, stream, path, checkpoint_dir or fresh_dir(spark, "checkpoint-alert-changes"),
                               available_now=True))
    return alert_changes(read_partitioned(spark, path, EXTREMES))


STREAM_ALERT_CHANGES_SQL = """
WITH runs AS (
  SELECT city_id, ts_utc, max(pred_temp_c) AS highest, min(pred_temp_c) AS lowest FROM weather_predictions
  WHERE city_id IS NOT NULL AND pred_temp_c IS NOT NULL GROUP BY 1, 2),
states AS (
  SELECT city_id, 'heat' AS alert, ts_utc, highest AS pred_temp_c, highest >= 28 AS is_on FROM runs
  UNION ALL SELECT city_id, 'frost', ts_utc, lowest, lowest <= 0 FROM runs),
steps AS (SELECT *, lag(is_on, 1, false) OVER (PARTITION BY city_id, alert ORDER BY ts_utc) AS was_on FROM states)
SELECT city_id, alert, ts_utc, CASE WHEN is_on THEN 'raised' ELSE 'cleared' END AS change, pred_temp_c
FROM steps WHERE is_on <> was_on
"""
