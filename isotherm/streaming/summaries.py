"""Live summaries maintained from the landing and prediction streams.

Observation summaries keep a deduplicated observation table (one row per
city and observation time, the newest response winning) and, after each
micro-batch, recompute the per-(city, day) summary of only the days the
batch touched, straight from that table.  Revised records therefore replace
their earlier values, late records of any age count, and a replayed
micro-batch recomputes the same figures.

The landing-rate monitor and the prediction alerts add each micro-batch's counts
to totals in a table, per (city, hour, key) and per (city, day, horizon).  Each
total knows the last micro-batch it counts, so a replay adds nothing.  Spark
keeps no state between micro-batches, rows of any age count, and the number of
files follows the days, not the micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isotherm import schemas
from isotherm.functions.rounding import EXACT_MEAN_SQL, round_half_even
from isotherm.functions.timecols import hour_start
from isotherm.operators.merge import (
    LAST_BATCH, PART_COL, add_once, by_partition, create_table_if_absent, read_partitioned, upsert,
)
from isotherm.plans import ingest
from isotherm.plans.accuracy import COLD_ALERT_AT_OR_BELOW, HEAT_ALERT_AT_OR_ABOVE
from isotherm.plans.catalog import LINEAGE
from isotherm.plans.load import CURRENT_VALUES, _newer
from isotherm.plans.observations import HOT_ABOVE
from isotherm.session import fresh_dir, path_exists
from isotherm.sources.payloads import payload_stream, prediction_stream
from isotherm.sources.tables import WeatherTables

OBSERVED = T.StructType([f for f in schemas.WEATHER_CURRENT.fields if f.name != "id"] + LINEAGE)
LATEST_FIELDS = ["ts_utc", *schemas.CURRENT_MEASURES]
CITY_DAY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("hot_hours", T.LongType()),
    T.StructField("avg_temp_raw", T.DecimalType(34, 14)),
    T.StructField("latest", T.StructType([f for f in OBSERVED.fields if f.name in LATEST_FIELDS])),
])


def _await(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


# ------------------------------------------------------- observations

class ObservationSummaries:
    """Deduplicated observations and their per-(city, day) summary."""

    def __init__(self, spark: SparkSession, root: str, cities: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cities = cities
        self.observed_path = f"{self.root}/observed.parquet"
        self.summary_path = f"{self.root}/city_day.parquet"

    def prepare(self) -> None:
        create_table_if_absent(self.spark, self.observed_path, OBSERVED, "ts_utc")
        if not path_exists(self.spark, self.summary_path):
            (self.spark.createDataFrame([], CITY_DAY).write.mode("errorifexists")
             .partitionBy("day").parquet(self.summary_path))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = (ingest.parse_current(batch).where(F.col("reason").isNull())
                  .join(ingest.active_city_ids(self.cities), "city_id", "left_semi"))
        newest = (ingest.newest_observations(parsed)
                  .withColumnRenamed("fetched_at", "src_fetched_at")
                  .withColumnRenamed("body", "src_body")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        days = [r[0] for r in newest.select(F.to_date("ts_utc")).distinct().collect()]
        if days:
            upsert(self.spark, self.observed_path, OBSERVED, newest, ["city_id", "ts_utc"],
                   "ts_utc", CURRENT_VALUES, id_col=None,
                   batch_wins=_newer(["src_fetched_at", "src_body"]))
            self._refresh_days(days)
        newest.unpersist()

    def _refresh_days(self, days: list) -> None:
        """Recompute the summary of whole days from the observation table."""
        observed = read_partitioned(self.spark, self.observed_path, OBSERVED) \
            .where(F.col(PART_COL).isin(days))
        latest = F.max(F.struct(*[F.col(c) for c in LATEST_FIELDS]))
        summary = (observed.groupBy("city_id", F.col(PART_COL).alias("day"))
                   .agg(F.count("*").alias("n_obs"),
                        F.count_if(F.col("temp_c") > HOT_ABOVE).alias("hot_hours"),
                        F.avg(F.col("temp_c").cast("decimal(30,10)")).alias("avg_temp_raw"),
                        latest.alias("latest")))
        (by_partition(summary.select(*CITY_DAY.fieldNames()), "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.summary_path))

    def city_days(self) -> DataFrame:
        return self.spark.read.schema(CITY_DAY).parquet(self.summary_path)

    def heat_daily(self) -> DataFrame:
        return self.city_days().select(
            "day", "city_id", "hot_hours",
            F.round("avg_temp_raw", 2).cast("double").alias("avg_temp"))

    def latest_conditions(self) -> DataFrame:
        per_city = self.city_days().groupBy("city_id").agg(
            F.max("latest").alias("_l"), F.sum("n_obs").alias("n_observations"))
        return per_city.select("city_id", *[F.col(f"_l.{c}").alias(c) for c in LATEST_FIELDS],
                               "n_observations")

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = False,
              interval: str = "10 minutes") -> StreamingQuery:
        self.prepare()
        writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
                  .foreachBatch(self.merge_batch))
        return _trigger(writer, available_now, interval).start()


def _observation_summaries(spark: SparkSession, tables_dir: str, root: str | None,
                           checkpoint_dir: str | None,
                           max_files_per_trigger: int | None) -> ObservationSummaries:
    summaries = ObservationSummaries(spark, root or fresh_dir(spark, "live"),
                                     WeatherTables(spark, tables_dir).cities)
    stream = payload_stream(spark, tables_dir, "current_payloads.parquet", max_files_per_trigger)
    _await(summaries.start(stream, checkpoint_dir or fresh_dir(spark, "checkpoint-live"),
                           available_now=True))
    return summaries


def stream_heat_daily(spark: SparkSession, tables_dir: str, root: str | None = None,
                      checkpoint_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily heat summary kept current from the landing stream."""
    return _observation_summaries(spark, tables_dir, root, checkpoint_dir,
                                  max_files_per_trigger).heat_daily()


def stream_latest_conditions(spark: SparkSession, tables_dir: str, root: str | None = None,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each active city's most recent observed conditions, from the stream."""
    return _observation_summaries(spark, tables_dir, root, checkpoint_dir,
                                  max_files_per_trigger).latest_conditions()


# ------------------------------------------------------- landing rate

RATE_LOG = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("rejected", T.BooleanType()),
    T.StructField("n", T.LongType()),
    T.StructField(LAST_BATCH, T.LongType()),
])
RATE = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("n_distinct_keys", T.LongType()),
    T.StructField("fetch_date", T.DateType()),
])


class LandingRate:
    """Hourly received, rejected and distinct-key counts per city."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/landing_log.parquet"
        self.rate_path = f"{self.root}/landing_rate.parquet"

    def prepare(self) -> None:
        create_table_if_absent(self.spark, self.log_path, RATE_LOG, "window_start")
        if not path_exists(self.spark, self.rate_path):
            (self.spark.createDataFrame([], RATE).write.mode("errorifexists")
             .partitionBy("fetch_date").parquet(self.rate_path))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = (ingest.parse_current(batch, ["ts_utc"])
                  .groupBy("city_id", hour_start("fetched_at").alias("window_start"),
                           "ts_utc", F.col("reason").isNotNull().alias("rejected"))
                  .agg(F.count("*").alias("n"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        dates = [r[0] for r in counts.select(F.to_date("window_start")).distinct().collect()]
        if dates:
            add_once(self.spark, self.log_path, RATE_LOG, counts,
                     ["city_id", "window_start", "ts_utc", "rejected"], "window_start", batch_id)
            log = (read_partitioned(self.spark, self.log_path, RATE_LOG).where(F.col(PART_COL).isin(dates))
                   .withColumnRenamed(PART_COL, "fetch_date"))
            accepted_key = F.when(~F.col("rejected"), F.col("ts_utc"))
            rate = (log.groupBy("city_id", "window_start", "fetch_date")
                    .agg(F.sum("n").alias("n_records"),
                         F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).cast("long")
                         .alias("n_rejected"),
                         F.count_distinct(accepted_key).alias("n_distinct_keys")))
            (by_partition(rate.select(*RATE.fieldNames()), "fetch_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("fetch_date")
             .parquet(self.rate_path))
        counts.unpersist()

    def rates(self) -> DataFrame:
        return self.spark.read.schema(RATE).parquet(self.rate_path).drop("fetch_date")

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = False,
              interval: str = "10 minutes") -> StreamingQuery:
        self.prepare()
        writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
                  .foreachBatch(self.merge_batch))
        return _trigger(writer, available_now, interval).start()


def stream_payload_rate(spark: SparkSession, tables_dir: str, root: str | None = None,
                        checkpoint_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly landing counts per city, from the landing stream."""
    monitor = LandingRate(spark, root or fresh_dir(spark, "landing-rate"))
    stream = payload_stream(spark, tables_dir, "current_payloads.parquet", max_files_per_trigger)
    _await(monitor.start(stream, checkpoint_dir or fresh_dir(spark, "checkpoint-rate"),
                         available_now=True))
    return monitor.rates()


# ------------------------------------------------------- alerts

ALERT_TOTALS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("horizon_h", T.ShortType()),
    T.StructField("heat_hours", T.LongType()),
    T.StructField("cold_hours", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("temp_sum", T.DoubleType()),
    T.StructField(LAST_BATCH, T.LongType()),
])


def alert_totals(predictions: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                 cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Alert counts and the sum of predictions per (city, base date, horizon)."""
    p = F.col("pred_temp_c")
    return (predictions.where(p.isNotNull())
            .groupBy("city_id", F.to_date("ts_utc").alias("date"), F.col("horizon_h").cast("smallint").alias("horizon_h"))
            .agg(F.count_if(p >= F.lit(heat)).alias("heat_hours"),
                 F.count_if(p <= F.lit(cold)).alias("cold_hours"),
                 F.count("*").alias("n"), F.sum(p).alias("temp_sum")))


def start_alerts(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint_dir: str,
                 available_now: bool = False, interval: str = "10 minutes") -> StreamingQuery:
    """Keep the alert totals current; each micro-batch adds its counts to the days it touches."""
    create_table_if_absent(spark, table_path, ALERT_TOTALS, "date")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        add_once(spark, table_path, ALERT_TOTALS, alert_totals(batch), ["city_id", "date", "horizon_h"],
                 "date", batch_id)

    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge_batch))
    return _trigger(writer, available_now, interval).start()


def alert_days(spark: SparkSession, table_path: str) -> DataFrame:
    """The alert report from its totals."""
    return read_partitioned(spark, table_path, ALERT_TOTALS).select(
        "city_id", "date", "horizon_h", "heat_hours", "cold_hours",
        round_half_even(F.col("temp_sum") / F.col("n"), 2).alias("avg_pred_temp"))


def stream_alerts_by_day(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                         checkpoint_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily heat and frost alert counts kept current as predictions arrive."""
    path = table_path or fresh_dir(spark, "alerts") + "/alerts_by_day.parquet"
    stream = prediction_stream(spark, tables_dir, "weather_predictions.parquet",
                               max_files_per_trigger)
    _await(start_alerts(spark, stream, path, checkpoint_dir or fresh_dir(spark, "checkpoint-alerts"),
                        available_now=True))
    return alert_days(spark, path)


# DuckDB reference queries: what each live summary equals once the whole
# landing table has streamed through.

_OBSERVED_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, ts_utc ORDER BY fetched_at DESC, body DESC) AS rn
  FROM (""" + ingest._CURRENT_PARSED_SQL + """)
  WHERE reason IS NULL AND city_id IN (SELECT city_id FROM cities WHERE is_active)) WHERE rn = 1
"""

STREAM_HEAT_DAILY_SQL = """
SELECT CAST(ts_utc AS DATE) AS day, city_id, count(*) FILTER (WHERE temp_c > 30) AS hot_hours,
       """ + EXACT_MEAN_SQL.format(c="temp_c") + """ AS avg_temp
FROM (""" + _OBSERVED_SQL + """) GROUP BY 1, 2
"""

STREAM_LATEST_CONDITIONS_SQL = """
WITH o AS (""" + _OBSERVED_SQL + """),
     r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY ts_utc DESC) AS k,
                  count(*) OVER (PARTITION BY city_id) AS n_observations FROM o)
SELECT city_id, ts_utc, temp_c, feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms, wind_deg, clouds_pct,
       weather_main, weather_desc, n_observations
FROM r WHERE k = 1
"""

STREAM_PAYLOAD_RATE_SQL = """
WITH p AS (""" + ingest._CURRENT_PARSED_SQL + """)
SELECT city_id, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(DISTINCT ts_utc) FILTER (WHERE reason IS NULL) AS n_distinct_keys
FROM p GROUP BY 1, 2
"""

STREAM_ALERTS_BY_DAY_SQL = """
SELECT city_id, CAST(ts_utc AS DATE) AS date, horizon_h,
       count(*) FILTER (WHERE pred_temp_c >= 28) AS heat_hours,
       count(*) FILTER (WHERE pred_temp_c <= 0) AS cold_hours,
       round_even(avg(pred_temp_c) * 100, 0) / 100 + 0.0 AS avg_pred_temp
FROM weather_predictions WHERE pred_temp_c IS NOT NULL GROUP BY 1, 2, 3
"""
