"""Heating and cooling demand to expect, from forecasts cleared of their city's bias."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.forecasts import PROVIDER_FORECAST_ACCURACY_SQL, forecast_vs_observed
from isotherm.plans.observations import DEGREE_DAYS_SQL, degree_day_summary
from isotherm.sources.tables import WeatherTables

OUTLOOK_SCHEMA = ("city_id BIGINT, day DATE, n_slots BIGINT, mean_temp DOUBLE, hdd DOUBLE, cdd DOUBLE, "
                  "recent_hdd DOUBLE, recent_cdd DOUBLE")


def energy_outlook(spark: SparkSession, tables_dir: str, base: float = 18.0, recent_days: int = 7) -> DataFrame:
    """Degree days of each active city on each coming day, beside the mean of the last seven days.

    Today is the day of the newest observation.  Forecasts of a city that used to be too warm
    are lowered by that much, and the other way round.
    """
    t = WeatherTables(spark, tables_dir)
    newest = t.weather_current.agg(F.max("ts_utc")).first()[0]
    if newest is None:
        return spark.createDataFrame([], OUTLOOK_SCHEMA)
    today = newest.date()
    day = F.to_date("ts_forecast_utc")
    coming = (t.weather_forecast.where(F.col("temp_c").isNotNull() & (day > F.lit(today)))
              .join(t.cities.where("is_active").select("city_id"), "city_id", "left_semi")
              .groupBy("city_id", day.alias("day")).agg(F.count("*").alias("n_slots"), F.avg("temp_c").alias("_mean")))
    bias = forecast_vs_observed(t.weather_forecast, t.weather_current).select("city_id", "bias")
    first = F.lit(today - dt.timedelta(days=recent_days - 1))
    recent = (degree_day_summary(t.weather_current.where(F.to_date("ts_utc") >= first), base).groupBy("city_id")
              .agg(F.avg("hdd").alias("recent_hdd"), F.avg("cdd").alias("recent_cdd")))
    mean = F.col("_mean") - F.coalesce("bias", F.lit(0.0))
    return (coming.join(bias, "city_id", "left").join(recent, "city_id", "left").withColumn("mean_temp", mean)
            .select("city_id", "day", "n_slots", "mean_temp", F.greatest(F.lit(0.0), base - F.col("mean_temp")).alias("hdd"),
                    F.greatest(F.lit(0.0), F.col("mean_temp") - base).alias("cdd"), "recent_hdd", "recent_cdd"))


ENERGY_OUTLOOK_SQL = """
WITH t AS (SELECT CAST(max(ts_utc) AS DATE) AS today FROM weather_current),
     b AS (""" + PROVIDER_FORECAST_ACCURACY_SQL + """),
     r AS (SELECT city_id, avg(hdd) AS recent_hdd, avg(cdd) AS recent_cdd FROM (""" + DEGREE_DAYS_SQL + """), t
           WHERE day > today - 7 AND day <= today GROUP BY 1),
     f AS (SELECT city_id, CAST(ts_forecast_utc AS DATE) AS day, count(*) AS n_slots, avg(temp_c) AS m
           FROM weather_forecast, t WHERE temp_c IS NOT NULL AND CAST(ts_forecast_utc AS DATE) > today
             AND city_id IN (SELECT city_id FROM cities WHERE is_active) GROUP BY 1, 2),
     c AS (SELECT f.*, m - coalesce(bias, 0) AS mean_temp FROM f LEFT JOIN b USING (city_id))
SELECT c.city_id, day, n_slots, mean_temp, greatest(0.0, 18.0 - mean_temp) AS hdd, greatest(0.0, mean_temp - 18.0) AS cdd,
       recent_hdd, recent_cdd
FROM c LEFT JOIN r USING (city_id)
"""
