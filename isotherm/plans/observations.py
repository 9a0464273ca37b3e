"""Reports over stored observations (``weather_current``).

Readings are counted as rows: at a 10-minute poll one hour holds several
readings, so "hot hours" are hot readings.  Observed heat is a reading above
30 °C; frost is a reading of 0 °C or less.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.rounding import EXACT_MEAN_SQL, mean_half_away
from isotherm.functions.timecols import (
    exact_seconds_between, hour_start, ntz_literal, weekday_monday0,
)
from isotherm.operators.runs import consecutive_day_runs, gaps_between_events
from isotherm.plans.exports import export_csv
from isotherm.session import fresh_dir
from isotherm.sources.tables import WeatherTables

HOT_ABOVE = 30.0       # a reading above this is hot
FROST_AT_OR_BELOW = 0.0  # a reading at or below this is frost
HOT_DAY_MIN_READINGS = 3  # hot (or frost) readings that make a hot (frost) day
DEFAULT_AS_OF = dt.datetime(2024, 3, 25, 0, 0, 0)

# Eight compass sectors of 45 degrees, starting with north centred on 0.
COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _day(ts: str = "ts_utc"):
    return F.to_date(F.col(ts))


# ---------------------------------------------------------------- heat

def daily_heat(current: DataFrame, hot_above: float = HOT_ABOVE) -> DataFrame:
    """Per (day, city): hot readings and the mean temperature (2 decimals).

    Days with no hot reading appear with 0; NULL city ids form one group.
    """
    return (current.groupBy(_day().alias("day"), "city_id")
            .agg(F.count_if(F.col("temp_c") > hot_above).alias("hot_hours"),
                 mean_half_away("temp_c", 2).alias("avg_temp")))


def heat_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily heat summary, exported as CSV in dashboard order."""
    report = daily_heat(WeatherTables(spark, tables_dir).weather_current) \
        .orderBy(F.desc("day"), F.asc_nulls_last("city_id"))
    return export_csv(report, out_dir or fresh_dir(spark, "heatwave_daily_city"))


HEAT_DAILY_SQL = """
SELECT CAST(ts_utc AS DATE) AS day, city_id,
       count(*) FILTER (WHERE temp_c > 30) AS hot_hours,
       """ + EXACT_MEAN_SQL.format(c="temp_c") + """ AS avg_temp
FROM weather_current GROUP BY 1, 2
"""


def days_with_readings(current: DataFrame, reading, min_readings: int,
                       out_col: str) -> DataFrame:
    """Per city: days with at least ``min_readings`` readings matching ``reading``."""
    daily = current.groupBy(_day().alias("day"), "city_id").agg(
        F.count_if(reading).alias("n"))
    return daily.groupBy("city_id").agg(
        F.count_if(F.col("n") >= min_readings).alias(out_col))


def hot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the number of days with at least three hot readings."""
    current = WeatherTables(spark, tables_dir).weather_current
    return days_with_readings(current, F.col("temp_c") > HOT_ABOVE,
                              HOT_DAY_MIN_READINGS, "hot_days") \
        .orderBy(F.desc("hot_days"), F.asc_nulls_last("city_id"))


HOT_DAYS_SQL = """
WITH d AS (SELECT city_id, CAST(ts_utc AS DATE) AS day,
                  count(*) FILTER (WHERE temp_c > 30) AS n
           FROM weather_current GROUP BY 1, 2)
SELECT city_id, count(*) FILTER (WHERE n >= 3) AS hot_days FROM d GROUP BY 1
"""


def cold_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the number of days with at least three frost readings."""
    current = WeatherTables(spark, tables_dir).weather_current
    return days_with_readings(current, F.col("temp_c") <= FROST_AT_OR_BELOW,
                              HOT_DAY_MIN_READINGS, "cold_days")


COLD_DAYS_SQL = """
WITH d AS (SELECT city_id, CAST(ts_utc AS DATE) AS day,
                  count(*) FILTER (WHERE temp_c <= 0) AS n
           FROM weather_current GROUP BY 1, 2)
SELECT city_id, count(*) FILTER (WHERE n >= 3) AS cold_days FROM d GROUP BY 1
"""


def heatwaves(current: DataFrame, hot_above: float = HOT_ABOVE,
              min_readings: int = HOT_DAY_MIN_READINGS, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per city."""
    hot = (current.where(F.col("city_id").isNotNull())
           .groupBy("city_id", _day().alias("day"))
           .agg(F.count_if(F.col("temp_c") > hot_above).alias("n_hot"))
           .where(F.col("n_hot") >= min_readings))
    runs = consecutive_day_runs(hot, ["city_id"], "day")
    return (runs.groupBy("city_id", F.col("run_start").alias("start_day"))
            .agg(F.max("day").alias("end_day"),
                 F.count("*").cast("int").alias("n_days"),
                 F.sum("n_hot").cast("long").alias("hot_readings"))
            .where(F.col("n_days") >= min_days))


def heatwave_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatwaves: runs of three or more consecutive hot days per city."""
    return heatwaves(WeatherTables(spark, tables_dir).weather_current)


HEATWAVE_RUNS_SQL = """
WITH d AS (SELECT city_id, CAST(ts_utc AS DATE) AS day,
                  count(*) FILTER (WHERE temp_c > 30) AS n_hot
           FROM weather_current WHERE city_id IS NOT NULL GROUP BY 1, 2
           HAVING count(*) FILTER (WHERE temp_c > 30) >= 3),
     g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT city_id, min(day) AS start_day, max(day) AS end_day,
       CAST(count(*) AS INTEGER) AS n_days, CAST(sum(n_hot) AS BIGINT) AS hot_readings
FROM g GROUP BY city_id, grp HAVING count(*) >= 3
"""


# ---------------------------------------------------------- temperature

def mean_since(current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
               days: int = 7) -> DataFrame:
    """Per city: mean temperature of readings at or after ``as_of - days``."""
    cutoff = ntz_literal(as_of - dt.timedelta(days=days))
    return (current.where(F.col("ts_utc") >= cutoff)
            .groupBy("city_id")
            .agg(mean_half_away("temp_c", 2).alias("avg_temp_7d")))


def avg_temp_7d(spark: SparkSession, tables_dir: str,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean temperature per city over the seven days before ``as_of``."""
    return mean_since(WeatherTables(spark, tables_dir).weather_current, as_of) \
        .orderBy(F.desc_nulls_first("avg_temp_7d"), F.asc_nulls_last("city_id"))


AVG_TEMP_7D_SQL = """
SELECT city_id, """ + EXACT_MEAN_SQL.format(c="temp_c") + """ AS avg_temp_7d
FROM weather_current WHERE ts_utc >= TIMESTAMP '2024-03-18 00:00:00' GROUP BY 1
"""


def degree_day_summary(current: DataFrame, base: float = 18.0) -> DataFrame:
    """Daily heating and cooling degree days per city."""
    return (current.where(F.col("city_id").isNotNull() & F.col("temp_c").isNotNull())
            .groupBy("city_id", _day().alias("day"))
            .agg(F.count("*").alias("n_obs"), F.avg("temp_c").alias("mean_temp"))
            .withColumn("hdd", F.greatest(F.lit(0.0), F.lit(base) - F.col("mean_temp")))
            .withColumn("cdd", F.greatest(F.lit(0.0), F.col("mean_temp") - F.lit(base))))


def degree_days(spark: SparkSession, tables_dir: str, base: float = 18.0) -> DataFrame:
    """Daily heating and cooling degree days per city (base 18 °C)."""
    return degree_day_summary(WeatherTables(spark, tables_dir).weather_current, base)


DEGREE_DAYS_SQL = """
SELECT city_id, CAST(ts_utc AS DATE) AS day, count(*) AS n_obs, avg(temp_c) AS mean_temp,
       greatest(0.0, 18.0 - avg(temp_c)) AS hdd, greatest(0.0, avg(temp_c) - 18.0) AS cdd
FROM weather_current WHERE city_id IS NOT NULL AND temp_c IS NOT NULL GROUP BY 1, 2
"""


def condition_key(col: str = "weather_main"):
    """Condition name with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def daily_condition_summary(current: DataFrame) -> DataFrame:
    """Daily range, humidity, strongest wind and most frequent condition.

    Aggregates first per (city, day, condition) and then per (city, day), so
    the condition vote needs no join back to the daily figures.
    """
    per_cond = (current.where(F.col("city_id").isNotNull())
                .groupBy("city_id", _day().alias("day"), condition_key().alias("cond"))
                .agg(F.count("*").alias("n"),
                     F.count("temp_c").alias("n_t"), F.sum("temp_c").alias("s_t"),
                     F.min("temp_c").alias("min_t"), F.max("temp_c").alias("max_t"),
                     F.count("humidity_pct").alias("n_h"), F.sum("humidity_pct").alias("s_h"),
                     F.max("wind_speed_ms").alias("max_w")))
    # min over (-count, name): the most frequent condition, then alphabetical.
    vote = F.min(F.when(F.col("cond").isNotNull(), F.struct((-F.col("n")).alias("neg"),
                                                            F.col("cond").alias("cond"))))
    return (per_cond.groupBy("city_id", "day")
            .agg(F.sum("n").alias("n_obs"),
                 F.min("min_t").alias("min_temp_c"), F.max("max_t").alias("max_temp_c"),
                 (F.sum("s_t") / F.sum("n_t")).alias("avg_temp_c"),
                 (F.sum("s_h") / F.sum("n_h")).cast("double").alias("avg_humidity"),
                 F.max("max_w").alias("max_wind_ms"),
                 vote.alias("_vote"))
            .select("city_id", "day", "n_obs", "min_temp_c", "max_temp_c", "avg_temp_c",
                    "avg_humidity", "max_wind_ms", F.col("_vote.cond").alias("main_condition")))


def daily_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather summary per city with the most frequent condition."""
    return daily_condition_summary(WeatherTables(spark, tables_dir).weather_current)


DAILY_CONDITIONS_SQL = """
WITH base AS (SELECT city_id, CAST(ts_utc AS DATE) AS day, temp_c, humidity_pct, wind_speed_ms,
                     lower(trim(weather_main)) AS cond
              FROM weather_current WHERE city_id IS NOT NULL),
     agg AS (SELECT city_id, day, count(*) AS n_obs, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
                    avg(temp_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity,
                    max(wind_speed_ms) AS max_wind_ms
             FROM base GROUP BY 1, 2),
     c AS (SELECT city_id, day, cond, count(*) AS n FROM base WHERE cond IS NOT NULL GROUP BY 1, 2, 3),
     best AS (SELECT city_id, day, cond FROM (
                SELECT *, row_number() OVER (PARTITION BY city_id, day ORDER BY n DESC, cond) AS r FROM c)
              WHERE r = 1)
SELECT agg.*, best.cond AS main_condition FROM agg LEFT JOIN best USING (city_id, day)
"""


def condition_shares(current: DataFrame) -> DataFrame:
    """Per (city, normalised condition): rows and share of the city's rows."""
    counts = (current.where(F.col("city_id").isNotNull())
              .groupBy("city_id", condition_key().alias("condition"))
              .agg(F.count("*").alias("n_obs")))
    # The window runs over the aggregated table: one row per condition of a city.
    w = Window.partitionBy("city_id")
    return counts.withColumn("share", F.col("n_obs") / F.sum("n_obs").over(w))


def condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each condition was observed per city, variants merged."""
    return condition_shares(WeatherTables(spark, tables_dir).weather_current)


CONDITION_COUNTS_SQL = """
WITH c AS (SELECT city_id, lower(trim(weather_main)) AS condition, count(*) AS n_obs
           FROM weather_current WHERE city_id IS NOT NULL GROUP BY 1, 2)
SELECT city_id, condition, n_obs, n_obs / sum(n_obs) OVER (PARTITION BY city_id) AS share FROM c
"""


def hourly_summary(current: DataFrame) -> DataFrame:
    """Observations regularised to one row per city and hour."""
    return (current.where(F.col("city_id").isNotNull())
            .groupBy("city_id", hour_start("ts_utc").alias("hour_start"))
            .agg(F.count("*").alias("n_obs"), F.avg("temp_c").alias("avg_temp_c"),
                 F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"),
                 F.avg("humidity_pct").alias("avg_humidity")))


def hourly_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-city summaries of irregular observations."""
    return hourly_summary(WeatherTables(spark, tables_dir).weather_current)


HOURLY_OBSERVATIONS_SQL = """
SELECT city_id, date_trunc('hour', ts_utc) AS hour_start, count(*) AS n_obs, avg(temp_c) AS avg_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(humidity_pct) AS avg_humidity
FROM weather_current WHERE city_id IS NOT NULL GROUP BY 1, 2
"""


def diurnal_cycle(current: DataFrame) -> DataFrame:
    """Mean temperature per city and UTC hour of day."""
    return (current.where(F.col("city_id").isNotNull() & F.col("temp_c").isNotNull())
            .groupBy("city_id", F.hour("ts_utc").alias("hour"))
            .agg(F.count("*").alias("n_obs"), F.avg("temp_c").alias("avg_temp_c")))


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily temperature cycle per city."""
    return diurnal_cycle(WeatherTables(spark, tables_dir).weather_current)


DIURNAL_PROFILE_SQL = """
SELECT city_id, CAST(hour(ts_utc) AS INTEGER) AS hour, count(*) AS n_obs, avg(temp_c) AS avg_temp_c
FROM weather_current WHERE city_id IS NOT NULL AND temp_c IS NOT NULL GROUP BY 1, 2
"""


def compass_sector(deg_col: str = "wind_deg"):
    """Eight-point compass sector of a direction in degrees."""
    deg = F.pmod(F.col(deg_col).cast("double"), F.lit(360.0))
    idx = F.floor(F.pmod(deg + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    return F.element_at(F.array(*[F.lit(s) for s in COMPASS_SECTORS]), idx + 1)


def wind_rose(current: DataFrame) -> DataFrame:
    """Per (city, compass sector): readings and mean wind speed."""
    return (current.where(F.col("city_id").isNotNull() & F.col("wind_deg").isNotNull())
            .groupBy("city_id", compass_sector().alias("sector"))
            .agg(F.count("*").alias("n_obs"), F.avg("wind_speed_ms").alias("avg_speed_ms")))


def wind_direction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind rose per city over eight compass sectors."""
    return wind_rose(WeatherTables(spark, tables_dir).weather_current)


WIND_DIRECTION_COUNTS_SQL = """
SELECT city_id,
       (['N','NE','E','SE','S','SW','W','NW'])[CAST(floor((((wind_deg % 360 + 360) % 360) + 22.5) % 360 / 45) AS INTEGER) + 1] AS sector,
       count(*) AS n_obs, avg(wind_speed_ms) AS avg_speed_ms
FROM weather_current WHERE city_id IS NOT NULL AND wind_deg IS NOT NULL GROUP BY 1, 2
"""


def series_gaps(current: DataFrame, max_gap_min: float = 30.0) -> DataFrame:
    """Consecutive observations of a city more than ``max_gap_min`` apart."""
    events = (current.where(F.col("city_id").isNotNull())
              .select("city_id", "ts_utc", _day().alias("_day")))
    pairs = gaps_between_events(events, ["city_id"], "ts_utc", "_day")
    gap_min = exact_seconds_between(F.col("prev_time"), F.col("ts_utc")) / F.lit(60.0)
    return (pairs.select("city_id", F.col("prev_time").alias("gap_start"),
                         F.col("ts_utc").alias("gap_end"), gap_min.alias("gap_min"))
            .where(F.col("gap_min") > F.lit(float(max_gap_min))))


def observation_gaps(spark: SparkSession, tables_dir: str, max_gap_min: float = 30.0) -> DataFrame:
    """Gaps longer than ``max_gap_min`` minutes in each city's observations."""
    return series_gaps(WeatherTables(spark, tables_dir).weather_current, max_gap_min)


OBSERVATION_GAPS_SQL = """
WITH s AS (SELECT city_id, lag(ts_utc) OVER (PARTITION BY city_id ORDER BY ts_utc) AS gap_start,
                  ts_utc AS gap_end
           FROM weather_current WHERE city_id IS NOT NULL)
SELECT city_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60e6 AS gap_min
FROM s WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) / 60e6 > 30
"""


def freshness(cities: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
              max_age_h: float = 1.0) -> DataFrame:
    """Per city: observation count, last report and whether it is overdue."""
    last = (current.where(F.col("city_id").isNotNull()).groupBy("city_id")
            .agg(F.count("*").alias("n_obs"), F.max("ts_utc").alias("last_ts_utc")))
    as_of_col = ntz_literal(as_of)
    hours = exact_seconds_between(F.col("last_ts_utc"), as_of_col) / F.lit(3600.0)
    return (cities.select("city_id", "is_active").join(last, "city_id", "left")
            .select("city_id", "is_active",
                    F.coalesce(F.col("n_obs"), F.lit(0)).alias("n_obs"),
                    "last_ts_utc", hours.alias("hours_since_last"))
            .withColumn("is_stale", F.col("is_active") & (
                F.col("last_ts_utc").isNull() | (F.col("hours_since_last") > F.lit(float(max_age_h))))))


def ingest_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     max_age_h: float = 1.0) -> DataFrame:
    """When each city last reported and whether it is overdue."""
    t = WeatherTables(spark, tables_dir)
    return freshness(t.cities, t.weather_current, as_of, max_age_h)


INGEST_FRESHNESS_SQL = """
WITH l AS (SELECT city_id, count(*) AS n_obs, max(ts_utc) AS last_ts_utc
           FROM weather_current WHERE city_id IS NOT NULL GROUP BY 1)
SELECT c.city_id, c.is_active, coalesce(l.n_obs, 0) AS n_obs, l.last_ts_utc,
       epoch_us(TIMESTAMP '2024-03-25 00:00:00' - l.last_ts_utc) / 3600e6 AS hours_since_last,
       c.is_active AND (l.last_ts_utc IS NULL
                        OR epoch_us(TIMESTAMP '2024-03-25 00:00:00' - l.last_ts_utc) / 3600e6 > 1) AS is_stale
FROM cities c LEFT JOIN l USING (city_id)
"""


def with_city(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Observations joined to their city's name and country (inner)."""
    return (current.select("id", "city_id", "ts_utc", "temp_c")
            .join(cities.select("city_id", F.col("name").alias("city"), "country"), "city_id")
            .select("id", "city_id", "ts_utc", "temp_c", "city", "country"))


def current_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored observation with its city name and country."""
    t = WeatherTables(spark, tables_dir)
    return with_city(t.weather_current, t.cities)


CURRENT_WITH_CITY_SQL = """
SELECT w.id, w.city_id, w.ts_utc, w.temp_c, c.name AS city, c.country
FROM weather_current w JOIN cities c ON c.city_id = w.city_id
"""


def cyclical_time_features(df: DataFrame, ts: str = "ts_utc") -> DataFrame:
    """Adds hour, dow (Monday 0) and their sine and cosine encodings."""
    two_pi = 2.0 * math.pi
    return (df.withColumn("hour", F.hour(ts))
            .withColumn("dow", weekday_monday0(ts))
            .withColumn("hour_sin", F.sin(F.lit(two_pi) * F.col("hour") / F.lit(24.0)))
            .withColumn("hour_cos", F.cos(F.lit(two_pi) * F.col("hour") / F.lit(24.0)))
            .withColumn("dow_sin", F.sin(F.lit(two_pi) * F.col("dow") / F.lit(7.0)))
            .withColumn("dow_cos", F.cos(F.lit(two_pi) * F.col("dow") / F.lit(7.0))))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cyclical hour-of-day and day-of-week features of every observation."""
    current = WeatherTables(spark, tables_dir).weather_current.select("id", "city_id", "ts_utc")
    return cyclical_time_features(current)


TIME_FEATURES_SQL = """
SELECT id, city_id, ts_utc, CAST(hour(ts_utc) AS INTEGER) AS hour, CAST(isodow(ts_utc) - 1 AS INTEGER) AS dow,
       sin(2 * pi() * hour(ts_utc) / 24) AS hour_sin, cos(2 * pi() * hour(ts_utc) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts_utc) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts_utc) - 1) / 7) AS dow_cos
FROM weather_current
"""


def latest_rows(current: DataFrame, n: int = 12) -> DataFrame:
    """Each city's ``n`` newest observations, ``rn`` 1 for the newest.

    Spark applies the rank limit inside each input partition before the
    shuffle, so a city with many rows sends only ``n`` rows per partition.
    """
    w = Window.partitionBy("city_id").orderBy(F.desc("ts_utc"))
    return (current.where(F.col("city_id").isNotNull())
            .withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n)
            .select("city_id", "ts_utc", "rn", "temp_c", "humidity_pct", "pressure_hpa",
                    "wind_speed_ms", "clouds_pct"))


def latest_per_city(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """The twelve most recent observations of each city."""
    return latest_rows(WeatherTables(spark, tables_dir).weather_current, n)


LATEST_PER_CITY_SQL = """
SELECT * FROM (
  SELECT city_id, ts_utc, CAST(row_number() OVER (PARTITION BY city_id ORDER BY ts_utc DESC) AS INTEGER) AS rn,
         temp_c, humidity_pct, pressure_hpa, wind_speed_ms, clouds_pct
  FROM weather_current WHERE city_id IS NOT NULL) WHERE rn <= 12
"""


def temperature_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per city.

    ``percentile_approx`` keeps a mergeable sketch per city, so partial
    aggregation happens before the shuffle; rank error is at most
    n / ``accuracy`` and every returned value is an observed temperature.
    """
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (current.where(F.col("city_id").isNotNull() & F.col("temp_c").isNotNull())
            .groupBy("city_id").agg(F.count("*").alias("n_obs"), q.alias("_q"))
            .select("city_id", "n_obs", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature percentiles per city."""
    return temperature_quantiles(WeatherTables(spark, tables_dir).weather_current)
