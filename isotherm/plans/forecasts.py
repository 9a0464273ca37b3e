"""Forecast reports, the combined timeline and the quick export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.rounding import EXACT_MEAN_SQL, mean_half_away, round_half_away
from isotherm.operators.asof import nearest_in_time
from isotherm.plans.exports import export_csv, write_reports
from isotherm.session import fresh_dir
from isotherm.sources.tables import WeatherTables


def _city_names(cities: DataFrame) -> DataFrame:
    return cities.select("city_id", F.col("name").alias("city"), "country")


def forecast_day_summary(forecast: DataFrame, cities: DataFrame) -> DataFrame:
    """Per (city name, day): mean, lowest, highest temperature, mean humidity.

    Groups by the name as stored, so same-named cities of different
    countries are merged.  Values are rounded to 2 decimals, halves away from
    zero.
    """
    joined = forecast.join(_city_names(cities), "city_id")
    return (joined.groupBy("city", F.to_date("ts_forecast_utc").alias("day"))
            .agg(mean_half_away("temp_c", 2).alias("avg_temp"),
                 round_half_away(F.min("temp_c"), 2).alias("min_temp"),
                 round_half_away(F.max("temp_c"), 2).alias("max_temp"),
                 mean_half_away("humidity_pct", 2).alias("avg_humidity")))


def forecast_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily forecast summary per city name, in day order."""
    t = WeatherTables(spark, tables_dir)
    return forecast_day_summary(t.weather_forecast, t.cities).orderBy("day", "city")


FORECAST_DAILY_SQL = """
SELECT c.name AS city, CAST(f.ts_forecast_utc AS DATE) AS day,
       """ + EXACT_MEAN_SQL.format(c="f.temp_c") + """ AS avg_temp,
       CAST(round(CAST(min(f.temp_c) AS DECIMAL(28,10)), 2) AS DOUBLE) AS min_temp,
       CAST(round(CAST(max(f.temp_c) AS DECIMAL(28,10)), 2) AS DOUBLE) AS max_temp,
       """ + EXACT_MEAN_SQL.format(c="f.humidity_pct") + """ AS avg_humidity
FROM weather_forecast f JOIN cities c ON c.city_id = f.city_id GROUP BY 1, 2
"""


def windiest_slots(forecast: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windiest forecast slots over all cities, NULL speeds first.

    ``orderBy(...).limit(k)`` keeps only the top ``k`` of each partition before
    merging, so no full sort of the forecast table happens.
    """
    order = [F.desc_nulls_first("wind_speed_ms"), F.asc("city_id"), F.asc("ts_forecast_utc")]
    top = (forecast.join(_city_names(cities), "city_id")
           .select("city_id", "city", F.col("ts_forecast_utc"), "wind_speed_ms", "wind_deg")
           .orderBy(*order).limit(k))
    # ``top`` holds at most k rows, so a window without partitioning is cheap.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "city", F.col("ts_forecast_utc").alias("ts"),
                      "wind_speed_ms", "wind_deg")


def top_wind(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten windiest forecast slots, exported as CSV."""
    t = WeatherTables(spark, tables_dir)
    report = windiest_slots(t.weather_forecast, t.cities).orderBy("rank")
    return export_csv(report, out_dir or fresh_dir(spark, "export_weather_wind"))


TOP_WIND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY f.wind_speed_ms DESC NULLS FIRST, f.city_id, f.ts_forecast_utc) AS INTEGER) AS rank,
       c.name AS city, f.ts_forecast_utc AS ts, f.wind_speed_ms, f.wind_deg
FROM weather_forecast f JOIN cities c ON c.city_id = f.city_id
ORDER BY f.wind_speed_ms DESC NULLS FIRST, f.city_id, f.ts_forecast_utc LIMIT 10
"""


def prediction_audit(predictions: DataFrame, cities: DataFrame) -> DataFrame:
    """Stored predictions with city names, newest writes first."""
    return (predictions.join(_city_names(cities), "city_id")
            .select("city", F.col("ts_utc").alias("ts_base"), "horizon_h", "pred_temp_c",
                    "model_name", "created_at")
            .orderBy(F.desc_nulls_first("created_at"), F.asc_nulls_last("city")))


def prediction_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored prediction with its city name, exported as CSV."""
    t = WeatherTables(spark, tables_dir)
    report = prediction_audit(t.weather_predictions, t.cities)
    return export_csv(report, out_dir or fresh_dir(spark, "export_weather_predictions"))


PREDICTION_LOG_SQL = """
SELECT c.name AS city, p.ts_utc AS ts_base, p.horizon_h, p.pred_temp_c, p.model_name, p.created_at
FROM weather_predictions p JOIN cities c ON c.city_id = p.city_id
"""

TIMELINE_COLUMNS = ["source", "city", "country", "ts", "temp_c", "feels_like_c", "temp_min_c",
                    "temp_max_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "wind_deg",
                    "clouds_pct", "weather_main", "weather_desc"]


def timeline(current: DataFrame, forecast: DataFrame, cities: DataFrame) -> DataFrame:
    """Observations and forecasts in one table, aligned by column name."""
    names = _city_names(cities)
    obs = (current.drop("id").withColumnRenamed("ts_utc", "ts")
           .withColumn("source", F.lit("current")))
    fc = (forecast.drop("id").withColumnRenamed("ts_forecast_utc", "ts")
          .withColumn("source", F.lit("forecast")))
    both = obs.unionByName(fc, allowMissingColumns=True)
    return both.join(names, "city_id").select(*TIMELINE_COLUMNS)


def weather_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combined timeline of observations and forecasts, exported as CSV."""
    t = WeatherTables(spark, tables_dir)
    report = timeline(t.weather_current, t.weather_forecast, t.cities).orderBy("ts")
    return export_csv(report, out_dir or fresh_dir(spark, "export_weather_detailed"))


WEATHER_TIMELINE_SQL = """
SELECT 'current' AS source, c.name AS city, c.country, w.ts_utc AS ts, w.temp_c, w.feels_like_c,
       CAST(NULL AS DOUBLE) AS temp_min_c, CAST(NULL AS DOUBLE) AS temp_max_c, w.humidity_pct, w.pressure_hpa,
       w.wind_speed_ms, w.wind_deg, w.clouds_pct, w.weather_main, w.weather_desc
FROM weather_current w JOIN cities c ON c.city_id = w.city_id
UNION ALL
SELECT 'forecast', c.name, c.country, f.ts_forecast_utc, f.temp_c, CAST(NULL AS DOUBLE), f.temp_min_c, f.temp_max_c,
       f.humidity_pct, f.pressure_hpa, f.wind_speed_ms, f.wind_deg, f.clouds_pct, f.weather_main, f.weather_desc
FROM weather_forecast f JOIN cities c ON c.city_id = f.city_id
"""


def quick_report(spark: SparkSession, t: WeatherTables, out_dir: str) -> DataFrame:
    """Write the four export CSVs under ``out_dir``; one row per file."""
    reports = {
        "export_weather_detailed": timeline(t.weather_current, t.weather_forecast,
                                            t.cities).orderBy("ts"),
        "export_weather_daily": forecast_day_summary(t.weather_forecast, t.cities)
        .orderBy("day", "city"),
        "export_weather_wind": windiest_slots(t.weather_forecast, t.cities).orderBy("rank"),
        "export_weather_predictions": prediction_audit(t.weather_predictions, t.cities),
    }
    return spark.createDataFrame(write_reports(reports, out_dir), "report STRING, n_rows BIGINT")


def quick_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The export job: timeline, daily forecast, wind and prediction reports."""
    return quick_report(spark, WeatherTables(spark, tables_dir),
                        out_dir or fresh_dir(spark, "quick_exports"))


def forecast_errors(forecast: DataFrame, current: DataFrame,
                    tolerance_seconds: float = 600.0) -> DataFrame:
    """Stored forecasts with a temperature, each with its error against observation.

    Each forecast is matched to its city's observation nearest its valid
    time, within the tolerance; at equal distance the earlier observation
    wins even if its temperature is NULL.  ``_d`` is forecast minus observed,
    NULL when unmatched.
    """
    fc = (forecast.where(F.col("city_id").isNotNull() & F.col("temp_c").isNotNull())
          .select("city_id", "ts_forecast_utc", F.col("temp_c").alias("fc_temp")))
    obs = current.select("city_id", "ts_utc", "temp_c")
    matched = nearest_in_time(fc, obs, ["city_id"], "ts_forecast_utc", "ts_utc", ["temp_c"],
                              tolerance_seconds=tolerance_seconds, match_col="obs")
    diff = F.when(F.col("obs.temp_c").isNotNull(), F.col("fc_temp") - F.col("obs.temp_c"))
    return matched.withColumn("_d", diff)


def forecast_vs_observed(forecast: DataFrame, current: DataFrame,
                         tolerance_seconds: float = 600.0) -> DataFrame:
    """Per city: how closely stored forecasts matched the nearest observation."""
    return (forecast_errors(forecast, current, tolerance_seconds).groupBy("city_id")
            .agg(F.count("*").alias("n_forecasts"), F.count("_d").alias("n_matched"),
                 F.avg(F.abs("_d")).alias("mae"), F.avg("_d").alias("bias")))


def forecast_bias_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider forecast error per city and UTC hour of the valid time.

    A diurnal pattern in the bias shows when the provider runs warm or cold.
    Only forecasts matched to an observation within ten minutes count.
    """
    t = WeatherTables(spark, tables_dir)
    return (forecast_errors(t.weather_forecast, t.weather_current).where(F.col("_d").isNotNull())
            .groupBy("city_id", F.hour("ts_forecast_utc").alias("hour"))
            .agg(F.count("*").alias("n_matched"), F.avg(F.abs("_d")).alias("mae"),
                 F.avg("_d").alias("bias")))


def provider_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well stored provider forecasts matched observations, per city."""
    t = WeatherTables(spark, tables_dir)
    return forecast_vs_observed(t.weather_forecast, t.weather_current)


PROVIDER_FORECAST_ACCURACY_SQL = """
WITH f AS (SELECT city_id, ts_forecast_utc, temp_c FROM weather_forecast
           WHERE city_id IS NOT NULL AND temp_c IS NOT NULL),
     cand AS (SELECT f.city_id, f.ts_forecast_utc, f.temp_c AS fc, w.temp_c AS ob,
                     row_number() OVER (PARTITION BY f.city_id, f.ts_forecast_utc
                                        ORDER BY abs(epoch_us(w.ts_utc - f.ts_forecast_utc)), w.ts_utc) AS r
              FROM f JOIN weather_current w ON w.city_id = f.city_id
               AND abs(epoch_us(w.ts_utc - f.ts_forecast_utc)) <= 600000000),
     best AS (SELECT * FROM cand WHERE r = 1)
SELECT f.city_id, count(*) AS n_forecasts, count(b.ob) AS n_matched,
       avg(abs(b.fc - b.ob)) AS mae, avg(b.fc - b.ob) AS bias
FROM f LEFT JOIN best b ON b.city_id = f.city_id AND b.ts_forecast_utc = f.ts_forecast_utc
GROUP BY 1
"""


QUICK_EXPORT_SQL = """
SELECT 'export_weather_detailed' AS report, count(*) AS n_rows FROM (""" + WEATHER_TIMELINE_SQL + """)
UNION ALL SELECT 'export_weather_daily', count(*) FROM (""" + FORECAST_DAILY_SQL + """)
UNION ALL SELECT 'export_weather_wind', count(*) FROM (""" + TOP_WIND_SQL + """)
UNION ALL SELECT 'export_weather_predictions', count(*) FROM (""" + PREDICTION_LOG_SQL + """)
"""


FORECAST_BIAS_BY_HOUR_SQL = """
WITH f AS (SELECT city_id, ts_forecast_utc, temp_c FROM weather_forecast
           WHERE city_id IS NOT NULL AND temp_c IS NOT NULL),
     cand AS (SELECT f.city_id, f.ts_forecast_utc, f.temp_c AS fc, w.temp_c AS ob,
                     row_number() OVER (PARTITION BY f.city_id, f.ts_forecast_utc
                                        ORDER BY abs(epoch_us(w.ts_utc - f.ts_forecast_utc)), w.ts_utc) AS r
              FROM f JOIN weather_current w ON w.city_id = f.city_id
               AND abs(epoch_us(w.ts_utc - f.ts_forecast_utc)) <= 600000000)
SELECT city_id, CAST(hour(ts_forecast_utc) AS INTEGER) AS hour, count(*) AS n_matched,
       avg(abs(fc - ob)) AS mae, avg(fc - ob) AS bias
FROM cand WHERE r = 1 AND ob IS NOT NULL GROUP BY 1, 2
"""
