"""Loads into the stored tables: ETL run, reruns, ids, reject counts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.plans import ingest
from isotherm.plans.repair import repair_observations
from isotherm.plans.restatement import kpi_restatement
from isotherm.session import fresh_dir
from tests.conftest import data_dir

EXPECTED_CURRENT = """
WITH b AS (""" + ingest.DEDUPE_CURRENT_BATCH_SQL + """)
SELECT w.city_id, w.ts_utc, w.temp_c, w.feels_like_c, w.humidity_pct, w.pressure_hpa, w.wind_speed_ms,
       w.wind_deg, w.clouds_pct, w.weather_main, w.weather_desc
FROM weather_current w WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.city_id = w.city_id AND b.ts_utc = w.ts_utc)
UNION ALL
SELECT city_id, ts_utc, temp_c, feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms, wind_deg, clouds_pct,
       weather_main, weather_desc FROM b
"""

EXPECTED_FORECAST = """
WITH v AS (SELECT * FROM (""" + ingest._FORECAST_PARSED_SQL + """) WHERE reason IS NULL
           AND city_id IN (SELECT city_id FROM cities WHERE is_active)),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, ts_forecast_utc
                                 ORDER BY fetched_at DESC, body DESC, slot_index DESC) AS rn FROM v) WHERE rn = 1)
SELECT f.city_id, f.ts_forecast_utc, f.temp_c, f.temp_min_c, f.temp_max_c, f.humidity_pct, f.pressure_hpa,
       f.wind_speed_ms, f.wind_deg, f.clouds_pct, f.weather_main, f.weather_desc
FROM weather_forecast f WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.city_id = f.city_id AND b.ts_forecast_utc = f.ts_forecast_utc)
UNION ALL
SELECT city_id, ts_forecast_utc, temp_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa, wind_speed_ms,
       wind_deg, clouds_pct, weather_main, weather_desc FROM b
"""


def landed(spark, *rows):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1, hour), body) for hour, body in rows],
                                 "city_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")


def test_a_load_moves_accuracy_figures_once(spark):
    warehouse = fresh_dir(spark, "restated")
    assert kpi_restatement(spark, data_dir("sf0.001"), warehouse).count() > 0
    assert kpi_restatement(spark, data_dir("sf0.001"), warehouse).count() == 0


def test_repaired_table_differs_in_faulty_readings_only(spark):
    folder = fresh_dir(spark, "repaired")
    start = dt.datetime(2024, 1, 1, 23, 20)
    temps = [1.0, 1.5, 30.0, 2.0, None, 2.5, 3.0, 9.0]
    rows = [(k, 1, start + dt.timedelta(minutes=10 * k), temp) for k, temp in enumerate(temps)]
    current = spark.createDataFrame([*rows, (90, None, start, 99.0), (91, 2, start, 50.0)],
                                    "id BIGINT, city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE")
    whole = current.select(*[current[f.name] if f.name in current.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schemas.WEATHER_CURRENT.fields])
    whole.write.parquet(f"{folder}/in/weather_current.parquet")
    found = repair_observations(spark, f"{folder}/in", f"{folder}/out")
    assert [tuple(r)[3:] for r in found.orderBy("id").collect()] == [(30.0, 4, 1.75)]
    repaired = spark.read.parquet(f"{folder}/out/weather_current.parquet")
    assert repaired.exceptAll(whole).select("id", "temp_c").collect() == [(2, 1.75)]
    assert repaired.count() == whole.count()
