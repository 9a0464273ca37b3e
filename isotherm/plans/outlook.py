"""What the newest predictions warn of, and whether the models are worth running.

A scoring run covers a city's twelve newest observations, so a city's newest run is
all its predictions made for its twelve latest base times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.timecols import add_hours, hour_start
from isotherm.operators.asof import nearest_in_time
from isotherm.plans.accuracy import (
    COLD_ALERT_AT_OR_BELOW, HEAT_ALERT_AT_OR_ABOVE, PRED_VS_ACTUAL_SQL, with_actuals,
)
from isotherm.sources.tables import WeatherTables

RUN_OBSERVATIONS = 12


def usable(predictions: DataFrame) -> DataFrame:
    """Predictions that name a city and a temperature."""
    return predictions.where(F.col("city_id").isNotNull() & F.col("pred_temp_c").isNotNull())


def newest_base_times(predictions: DataFrame, n: int = RUN_OBSERVATIONS) -> DataFrame:
    """The ``n`` latest distinct base times of every city."""
    latest = Window.partitionBy("city_id").orderBy(F.desc("ts_utc"))
    return (usable(predictions).select("city_id", "ts_utc").distinct()
            .withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") <= n).drop("_rank"))


def _target() -> F.Column:
    return add_hours("ts_utc", F.col("horizon_h").cast("int"))


def frost_windows(predictions: DataFrame, cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Unbroken runs of hours with predicted frost in every city's newest run.

    An hour counts when any horizon or model predicts frost for it.  The window runs
    over the frost hours of one scoring run, a few dozen per city.
    """
    hours = (usable(predictions).where(F.col("pred_temp_c") <= F.lit(cold))
             .join(newest_base_times(predictions), ["city_id", "ts_utc"], "left_semi")
             .groupBy("city_id", hour_start(_target()).alias("hour"))
             .agg(F.count("*").alias("n"), F.min("pred_temp_c").alias("lowest")))
    place = F.row_number().over(Window.partitionBy("city_id").orderBy("hour"))
    return (hours.withColumn("_place", place).withColumn("_run", add_hours("hour", -F.col("_place")))
            .groupBy("city_id", "_run")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count("*").cast("int").alias("n_hours"), F.sum("n").alias("n_frost"),
                 F.min("lowest").alias("min_pred_temp_c"))
            .drop("_run"))


def frost_risk_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the newest run of every city expects frost, for road and crop warnings."""
    return frost_windows(WeatherTables(spark, tables_dir).weather_predictions)


_NEWEST_RUN_SQL = """
WITH p AS (SELECT * FROM weather_predictions WHERE city_id IS NOT NULL AND pred_temp_c IS NOT NULL),
     t AS (SELECT city_id, ts_utc, row_number() OVER (PARTITION BY city_id ORDER BY ts_utc DESC) AS r
           FROM (SELECT DISTINCT city_id, ts_utc FROM p)),
     run AS (SELECT p.*, ts_utc + horizon_h * INTERVAL 1 HOUR AS target_ts_utc, row_number() OVER () AS place
             FROM p JOIN t USING (city_id, ts_utc) WHERE r <= 12)
"""

FROST_RISK_WINDOW_SQL = _NEWEST_RUN_SQL + """,
     h AS (SELECT city_id, date_trunc('hour', target_ts_utc) AS hour, count(*) AS n, min(pred_temp_c) AS lowest
           FROM run WHERE pred_temp_c <= 0 GROUP BY 1, 2),
     i AS (SELECT *, hour - row_number() OVER (PARTITION BY city_id ORDER BY hour) * INTERVAL 1 HOUR AS island FROM h)
SELECT city_id, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS n_hours,
       CAST(sum(n) AS BIGINT) AS n_frost, min(lowest) AS min_pred_temp_c
FROM i GROUP BY city_id, island
"""


def alert_chances(predictions: DataFrame, current: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                  cold: float = COLD_ALERT_AT_OR_BELOW, pieces: int = 32) -> DataFrame:
    """The newest predictions with their chance of heat and of frost.

    The chance is the share of past errors of the same city and horizon that would carry
    the prediction over the threshold; an error is past when its target time is not
    after the prediction's base time.  Errors are first counted per value and per base
    time from which on they are known, so the join meets counts, not every past prediction.
    The errors of a city lie in ``pieces``; each is met by a copy of the city's few newest
    predictions and the counts are added up, so one busy city keeps many tasks at work.
    """
    newest = newest_base_times(predictions)
    run = (usable(predictions).join(newest, ["city_id", "ts_utc"], "left_semi")
           .select("id", "city_id", "ts_utc", "horizon_h", "model_name", _target().alias("target_ts_utc"),
                   "pred_temp_c"))
    base_times = newest.groupBy("city_id").agg(F.collect_list("ts_utc").alias("times"))
    errors = (with_actuals(usable(predictions), current).where(F.col("actual_temp_c").isNotNull())
              .select("city_id", "horizon_h", _target().alias("seen_at"),
                      (F.col("actual_temp_c") - F.col("pred_temp_c")).alias("error"))
              .join(base_times, "city_id")
              .withColumn("known_at", F.array_min(F.filter("times", lambda t: t >= F.col("seen_at"))))
              .where(F.col("known_at").isNotNull())
              .groupBy("city_id", "horizon_h", "known_at", "error").agg(F.count("*").alias("n")))
    key = ["city_id", "ts_utc", "horizon_h", "pred_temp_c"]
    reached = F.round(F.col("pred_temp_c") + F.col("error"), 6)
    asked = run.select(key).distinct().withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    errors = errors.withColumn("piece", F.pmod(F.hash("known_at", "error"), F.lit(pieces)))
    chances = (asked.join(errors, ["city_id", "horizon_h", "piece"])
               .where(F.col("known_at") <= F.col("ts_utc")).groupBy(key)
               .agg(F.sum("n").alias("n_errors"),
                    (F.sum(F.when(reached >= heat, F.col("n")).otherwise(0)) / F.sum("n")).alias("p_heat"),
                    (F.sum(F.when(reached <= cold, F.col("n")).otherwise(0)) / F.sum("n")).alias("p_frost")))
    return run.join(chances, key, "left").select(
        run.columns + [F.coalesce("n_errors", F.lit(0).cast("long")).alias("n_errors"), "p_heat", "p_frost"])


def alert_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each newest prediction is to turn into heat or frost."""
    t = WeatherTables(spark, tables_dir)
    return alert_chances(t.weather_predictions, t.weather_current)


ALERT_PROBABILITIES_SQL = _NEWEST_RUN_SQL + """,
     e AS (SELECT city_id, horizon_h, ts_utc + horizon_h * INTERVAL 1 HOUR AS seen_at,
                  actual_temp_c - pred_temp_c AS error
           FROM (""" + PRED_VS_ACTUAL_SQL + """) WHERE actual_temp_c IS NOT NULL AND pred_temp_c IS NOT NULL)
SELECT id, run.city_id, run.ts_utc, run.horizon_h, model_name, target_ts_utc, pred_temp_c, count(error) AS n_errors,
       CASE WHEN count(error) > 0
            THEN count(*) FILTER (WHERE round(pred_temp_c + error, 6) >= 28) / count(error) END AS p_heat,
       CASE WHEN count(error) > 0
            THEN count(*) FILTER (WHERE round(pred_temp_c + error, 6) <= 0) / count(error) END AS p_frost
FROM run LEFT JOIN e ON e.city_id = run.city_id AND e.horizon_h = run.horizon_h AND e.seen_at <= run.ts_utc
GROUP BY place, id, run.city_id, run.ts_utc, run.horizon_h, model_name, target_ts_utc, pred_temp_c
"""


def skill_by_model(predictions: DataFrame, current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Model error beside the provider's and that of assuming no change.

    All three are measured on the same predictions: those with an observation at the
    base time and at the target time, and a temperature in the stored forecast nearest to
    the target time.
    """
    now = (current.where(F.col("city_id").isNotNull() & F.col("temp_c").isNotNull())
           .select("city_id", "ts_utc", F.col("temp_c").alias("temp_now")))
    rows = (with_actuals(usable(predictions), current).where(F.col("actual_temp_c").isNotNull())
            .join(now, ["city_id", "ts_utc"]).withColumn("target_ts", _target()))
    matched = nearest_in_time(rows, forecast.select("city_id", "ts_forecast_utc", "temp_c"), ["city_id"],
                              "target_ts", "ts_forecast_utc", ["temp_c"], match_col="forecast")

    def error(guess: str) -> F.Column:
        return F.avg(F.abs(F.col(guess) - F.col("actual_temp_c")))

    def skill(baseline: str) -> F.Column:
        return F.when(F.col(baseline) != 0, 1 - F.col("mae_model") / F.col(baseline))

    return (matched.where(F.col("forecast.temp_c").isNotNull())
            .groupBy("city_id", "horizon_h", "model_name")
            .agg(F.count("*").alias("n"), error("pred_temp_c").alias("mae_model"),
                 error("forecast.temp_c").alias("mae_provider"), error("temp_now").alias("mae_persistence"))
            .withColumn("skill_vs_provider", skill("mae_provider"))
            .withColumn("skill_vs_persistence", skill("mae_persistence")))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model beats the provider's forecast and no change, per city and horizon."""
    t = WeatherTables(spark, tables_dir)
    return skill_by_model(t.weather_predictions, t.weather_current, t.weather_forecast)


FORECAST_SKILL_SQL = """
WITH j AS (""" + PRED_VS_ACTUAL_SQL + """),
     b AS (SELECT j.*, o.temp_c AS temp_now, j.ts_utc + j.horizon_h * INTERVAL 1 HOUR AS target,
                  row_number() OVER () AS place
           FROM j JOIN weather_current o ON o.city_id = j.city_id AND o.ts_utc = j.ts_utc
           WHERE pred_temp_c IS NOT NULL AND actual_temp_c IS NOT NULL AND o.temp_c IS NOT NULL),
     f AS (SELECT b.*, f.temp_c AS provider,
                  row_number() OVER (PARTITION BY place ORDER BY abs(epoch_us(f.ts_forecast_utc - target)),
                                     f.ts_forecast_utc) AS r
           FROM b JOIN weather_forecast f ON f.city_id = b.city_id),
     m AS (SELECT city_id, horizon_h, model_name, count(*) AS n, avg(abs(pred_temp_c - actual_temp_c)) AS mae_model,
                  avg(abs(provider - actual_temp_c)) AS mae_provider,
                  avg(abs(temp_now - actual_temp_c)) AS mae_persistence
           FROM f WHERE r = 1 AND provider IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN mae_provider <> 0 THEN 1 - mae_model / mae_provider END AS skill_vs_provider,
       CASE WHEN mae_persistence <> 0 THEN 1 - mae_model / mae_persistence END AS skill_vs_persistence
FROM m
"""
