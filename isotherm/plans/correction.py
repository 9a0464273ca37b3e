"""Training rows for correcting the provider's forecast with what was then observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.timecols import add_hours, epoch_micros
from isotherm.operators.asof import nearest_in_time
from isotherm.plans.ingest import (
    DEDUPE_CURRENT_BATCH_SQL, NORMALIZE_FORECAST_SQL, current_batch, forecast_slots,
)
from isotherm.plans.training import HORIZONS, MEASURES
from isotherm.session import shared_dir
from isotherm.sources.tables import WeatherTables


def correction_rows(observations: DataFrame, slots: DataFrame, tolerance_seconds: float = 600.0) -> DataFrame:
    """Each observation with the forecast known at that moment and what came true.

    ``observations`` has one row per city and time, ``slots`` the slots of every landed
    forecast.  The forecast is the one fetched last before the observation, so later ones
    never change a row.  Its slots travel as one short array per response, from which each
    observation picks the nearest, instead of a row per observation and slot.  Rows
    without a complete set of values are left out.

    Both inputs are needed several times.  What is needed of them is checkpointed in the
    shared folder, so that landed responses are parsed once.
    """
    shared_dir(observations.sparkSession)
    observed = observations.select("city_id", "ts_utc", *MEASURES).checkpoint()
    responses = (slots.where(F.col("temp_c").isNotNull() & F.col("ts_forecast_utc").isNotNull())
                 .groupBy("city_id", F.col("fetched_at").alias("issued_at"))
                 .agg(F.sort_array(F.collect_set(F.struct(epoch_micros("ts_forecast_utc").alias("at"),
                                                          (-F.col("temp_c")).alias("below")))).alias("slots"))
                 .checkpoint())
    known = (nearest_in_time(observed.na.drop("any"), responses.select("city_id", "issued_at"), ["city_id"], "ts_utc",
                             "issued_at", [], prefer="before", match_col="response")
             .withColumn("issued_at", F.col("response.issued_at")).drop("response")
             .join(responses, ["city_id", "issued_at"])
             .withColumn("horizon_h", F.explode(F.array(*[F.lit(h) for h in HORIZONS])))
             .withColumn("target_ts", add_hours("ts_utc", F.col("horizon_h")))
             .withColumn("target", epoch_micros("target_ts")))
    # The earlier of two slots at the same distance, and the warmest of one time, which is sorted first.
    earlier, later = (F.array_position(F.col("slots.at"), at)
                      for at in (F.col("target") - F.col("distance"), F.col("target") + F.col("distance")))
    rows = (known.withColumn("distance", F.array_min(F.transform("slots.at", lambda at: F.abs(at - F.col("target")))))
            .withColumn("place", F.when(earlier > 0, earlier).otherwise(later))
            .withColumn("forecast_temp_c", -F.element_at("slots", F.col("place").cast("int"))["below"])
            .drop("slots", "target", "distance", "place"))
    return (nearest_in_time(rows, observed.select("city_id", "ts_utc", "temp_c"), ["city_id"], "target_ts", "ts_utc",
                            ["temp_c"], tolerance_seconds=tolerance_seconds, match_col="later")
            .select("city_id", "ts_utc", "horizon_h", "temp_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
                    "clouds_pct", "issued_at", "forecast_temp_c", F.col("later.temp_c").alias("actual_temp_c"))
            .na.drop("any"))


def correction_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed observations with the forecast known then and the temperature three and six hours on."""
    t = WeatherTables(spark, tables_dir)
    return correction_rows(current_batch(t.current_payloads, t.cities, MEASURES), forecast_slots(t.forecast_payloads))


CORRECTION_TRAINING_SET_SQL = """
WITH o AS MATERIALIZED (""" + DEDUPE_CURRENT_BATCH_SQL + """),
     s AS MATERIALIZED (SELECT DISTINCT city_id, fetched_at, ts_forecast_utc, temp_c
                        FROM (""" + NORMALIZE_FORECAST_SQL + """)
                        WHERE temp_c IS NOT NULL AND ts_forecast_utc IS NOT NULL),
     i AS (SELECT o.city_id, o.ts_utc, max(s.fetched_at) AS issued_at
           FROM o JOIN (SELECT DISTINCT city_id, fetched_at FROM s) s
             ON s.city_id = o.city_id AND s.fetched_at <= o.ts_utc GROUP BY 1, 2),
     t AS (SELECT i.*, CAST(h AS INTEGER) AS horizon_h, ts_utc + h * INTERVAL 1 HOUR AS target
           FROM i, (VALUES (3), (6)) hz(h)),
     f AS (SELECT t.*, s.temp_c AS forecast_temp_c,
                  row_number() OVER (PARTITION BY t.city_id, t.ts_utc, horizon_h
                                     ORDER BY abs(epoch_us(s.ts_forecast_utc - target)), s.ts_forecast_utc,
                                              s.temp_c DESC) AS r
           FROM t JOIN s ON s.city_id = t.city_id AND s.fetched_at = t.issued_at),
     a AS (SELECT f.*, l.temp_c AS actual_temp_c,
                  row_number() OVER (PARTITION BY f.city_id, f.ts_utc, horizon_h
                                     ORDER BY abs(epoch_us(l.ts_utc - target)), l.ts_utc) AS ra
           FROM f JOIN o l ON l.city_id = f.city_id AND abs(epoch_us(l.ts_utc - target)) <= 600000000 WHERE r = 1)
SELECT city_id, ts_utc, horizon_h, o.temp_c, humidity_pct, pressure_hpa, wind_speed_ms, clouds_pct, issued_at,
       forecast_temp_c, actual_temp_c
FROM a JOIN o USING (city_id, ts_utc)
WHERE ra = 1 AND actual_temp_c IS NOT NULL AND o.temp_c IS NOT NULL AND humidity_pct IS NOT NULL
  AND pressure_hpa IS NOT NULL AND wind_speed_ms IS NOT NULL AND clouds_pct IS NOT NULL
"""
