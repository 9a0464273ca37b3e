"""Schemas of the stored tables, landed payloads and derived outputs.

Times are UTC wall-clock values held as ``TIMESTAMP_NTZ`` so that no result
depends on the session time zone.
"""

from pyspark.sql import types as T

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
])

CITY_SEED = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Measures and texts of one observation, in stored column order.
CURRENT_MEASURES = [
    "temp_c", "feels_like_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
    "wind_deg", "clouds_pct", "weather_main", "weather_desc",
]

# Measures and texts of one forecast slot, in stored column order.
FORECAST_MEASURES = [
    "temp_c", "temp_min_c", "temp_max_c", "humidity_pct", "pressure_hpa",
    "wind_speed_ms", "wind_deg", "clouds_pct", "weather_main", "weather_desc",
]

WEATHER_CURRENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("feels_like_c", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("pressure_hpa", T.IntegerType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("clouds_pct", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_desc", T.StringType()),
])

WEATHER_FORECAST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("ts_forecast_utc", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("temp_min_c", T.DoubleType()),
    T.StructField("temp_max_c", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("pressure_hpa", T.IntegerType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("clouds_pct", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_desc", T.StringType()),
])

WEATHER_PREDICTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("horizon_h", T.ShortType()),
    T.StructField("pred_temp_c", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Envelope of one landed provider response: the city the poller asked about,
# when the response arrived, and the raw JSON text.
PAYLOAD = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "cities": CITIES,
    "city_seed": CITY_SEED,
    "weather_current": WEATHER_CURRENT,
    "weather_forecast": WEATHER_FORECAST,
    "weather_predictions": WEATHER_PREDICTIONS,
    "current_payloads": PAYLOAD,
    "forecast_payloads": PAYLOAD,
}

# Natural keys of the stored fact tables.
KEYS = {
    "cities": ["city_id"],
    "weather_current": ["city_id", "ts_utc"],
    "weather_forecast": ["city_id", "ts_forecast_utc"],
    "weather_predictions": ["city_id", "ts_utc", "horizon_h", "model_name"],
}

# Time column whose date partitions each stored fact table on disk.
PARTITION_TIME = {
    "weather_current": "ts_utc",
    "weather_forecast": "ts_forecast_utc",
    "weather_predictions": "ts_utc",
}

METRICS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("horizon_h", T.ShortType()),
    T.StructField("n_samples_total", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("cv_mae_mean", T.DoubleType()),
    T.StructField("cv_mae_std", T.DoubleType()),
    T.StructField("test_mae", T.DoubleType()),
])
