"""Accuracy of stored predictions and alert reports.

A prediction made at base time ``ts_utc`` for horizon ``h`` is compared with
the observation of the same city at exactly ``ts_utc + h`` hours; one second
off is no match.  Counts and means skip NULLs.  KPI figures that feed the
business report are rounded the way the report always has: scale the double,
round halves to even, scale back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.rounding import round_half_even
from isotherm.functions.timecols import add_hours
from isotherm.operators.positions import with_position
from isotherm.plans.exports import export_csv, write_reports
from isotherm.session import fresh_dir
from isotherm.sources.tables import WeatherTables

HEAT_ALERT_AT_OR_ABOVE = 28.0   # predicted heat
COLD_ALERT_AT_OR_BELOW = 0.0    # predicted frost

PREDICTION_COLS = ["city_id", "ts_utc", "horizon_h", "pred_temp_c", "model_name"]


def with_actuals(predictions: DataFrame, current: DataFrame) -> DataFrame:
    """Every prediction with the observed temperature at its exact target time.

    A left join on (city, target time): the key spreads a busy city over many
    tasks, so no single task holds a whole city.
    """
    preds = predictions.select(*PREDICTION_COLS).withColumn(
        "_target", add_hours("ts_utc", F.col("horizon_h").cast("int")))
    actuals = (current.where(F.col("city_id").isNotNull())
               .select(F.col("city_id").alias("_a_city"), F.col("ts_utc").alias("_a_ts"),
                       F.col("temp_c").alias("actual_temp_c")))
    cond = (preds["city_id"] == actuals["_a_city"]) & (preds["_target"] == actuals["_a_ts"])
    return preds.join(actuals, cond, "left").select(*PREDICTION_COLS, "actual_temp_c")


def with_errors(pairs: DataFrame) -> DataFrame:
    """Adds ``abs_err`` and ``ape`` (NULL when the actual is 0 or missing)."""
    abs_err = F.abs(F.col("actual_temp_c") - F.col("pred_temp_c"))
    ape = F.when(F.col("actual_temp_c") != 0,
                 F.try_divide(F.col("abs_err"), F.abs(F.col("actual_temp_c"))))
    return pairs.withColumn("abs_err", abs_err).withColumn("ape", ape)


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return with_errors(with_actuals(t.weather_predictions, t.weather_current))


def pred_vs_actual(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored prediction with its exact-time actual, exported as CSV."""
    t = WeatherTables(spark, tables_dir)
    report = with_actuals(t.weather_predictions, t.weather_current).orderBy(
        F.asc_nulls_last("city_id"), F.asc_nulls_last("ts_utc"), F.asc_nulls_last("horizon_h"))
    return export_csv(report, out_dir or fresh_dir(spark, "pred_vs_actual_detailed"))


PRED_VS_ACTUAL_SQL = """
SELECT p.city_id, p.ts_utc, p.horizon_h, p.pred_temp_c, p.model_name, a.temp_c AS actual_temp_c
FROM weather_predictions p
LEFT JOIN weather_current a
  ON a.city_id = p.city_id AND a.ts_utc = p.ts_utc + p.horizon_h * INTERVAL 1 HOUR
"""


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level absolute and relative error of every stored prediction."""
    return _errors(spark, tables_dir)


PREDICTION_ERRORS_SQL = """
WITH j AS (""" + PRED_VS_ACTUAL_SQL + """)
SELECT *, abs(actual_temp_c - pred_temp_c) AS abs_err,
       CASE WHEN actual_temp_c <> 0 THEN abs(actual_temp_c - pred_temp_c) / abs(actual_temp_c) END AS ape
FROM j
"""


def kpi_table(errors: DataFrame) -> DataFrame:
    """Per (city, horizon): counts, MAE (2 places) and MAPE in % (1 place)."""
    return (errors.groupBy("city_id", "horizon_h")
            .agg(F.count("pred_temp_c").alias("n_pred"),
                 F.count("actual_temp_c").alias("n_with_actual"),
                 F.avg("abs_err").alias("_mae"), F.avg("ape").alias("_mape"))
            .select("city_id", "horizon_h", "n_pred", "n_with_actual",
                    round_half_even(F.col("_mae"), 2).alias("mae"),
                    round_half_even(F.col("_mape") * F.lit(100.0), 1).alias("mape")))


def accuracy_kpi(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast accuracy per city and horizon, exported as CSV."""
    report = kpi_table(_errors(spark, tables_dir)).orderBy(
        F.asc_nulls_last("city_id"), F.asc_nulls_last("horizon_h"))
    return export_csv(report, out_dir or fresh_dir(spark, "kpi_forecast_accuracy"))


ACCURACY_KPI_SQL = """
WITH e AS (""" + PREDICTION_ERRORS_SQL + """)
SELECT city_id, horizon_h, count(pred_temp_c) AS n_pred, count(actual_temp_c) AS n_with_actual,
       round_even(avg(abs_err) * 100, 0) / 100 + 0.0 AS mae,
       round_even(avg(ape) * 100 * 10, 0) / 10 + 0.0 AS mape
FROM e GROUP BY 1, 2
"""


def alert_flags(predictions: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Non-missing predictions with 0/1 heat and frost flags."""
    return (predictions.where(F.col("pred_temp_c").isNotNull())
            .withColumn("heat_alert", (F.col("pred_temp_c") >= F.lit(heat)).cast("int"))
            .withColumn("cold_alert", (F.col("pred_temp_c") <= F.lit(cold)).cast("int")))


def prediction_alert_flags(spark: SparkSession, tables_dir: str,
                           heat: float = HEAT_ALERT_AT_OR_ABOVE,
                           cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Flag every non-missing prediction as heat or frost alert."""
    preds = WeatherTables(spark, tables_dir).weather_predictions
    return alert_flags(preds, heat, cold).select(
        "id", "city_id", "ts_utc", "horizon_h", "model_name", "pred_temp_c",
        "heat_alert", "cold_alert")


PREDICTION_ALERT_FLAGS_SQL = """
SELECT id, city_id, ts_utc, horizon_h, model_name, pred_temp_c,
       CAST(pred_temp_c >= 28 AS INTEGER) AS heat_alert, CAST(pred_temp_c <= 0 AS INTEGER) AS cold_alert
FROM weather_predictions WHERE pred_temp_c IS NOT NULL
"""


def daily_alerts(predictions: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                 cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Per (city, base date, horizon): heat and frost prediction counts.

    Dated by the prediction's base time; counts are rows, not hours.  Reads
    predictions only: attaching actuals could not change these figures.
    """
    flagged = alert_flags(predictions, heat, cold)
    return (flagged.groupBy("city_id", F.to_date("ts_utc").alias("date"), "horizon_h")
            .agg(F.sum("heat_alert").cast("long").alias("heat_hours"),
                 F.sum("cold_alert").cast("long").alias("cold_hours"),
                 round_half_even(F.avg("pred_temp_c"), 2).alias("avg_pred_temp")))


def alerts_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily heat and frost alert counts, exported as CSV."""
    preds = WeatherTables(spark, tables_dir).weather_predictions
    report = daily_alerts(preds).orderBy(F.asc_nulls_last("city_id"), "date",
                                         F.asc_nulls_last("horizon_h"))
    return export_csv(report, out_dir or fresh_dir(spark, "alerts_by_day"))


ALERTS_BY_DAY_SQL = """
SELECT city_id, CAST(ts_utc AS DATE) AS date, horizon_h,
       count(*) FILTER (WHERE pred_temp_c >= 28) AS heat_hours,
       count(*) FILTER (WHERE pred_temp_c <= 0) AS cold_hours,
       round_even(avg(pred_temp_c) * 100, 0) / 100 + 0.0 AS avg_pred_temp
FROM weather_predictions WHERE pred_temp_c IS NOT NULL GROUP BY 1, 2, 3
"""


def model_accuracy(errors: DataFrame) -> DataFrame:
    """Per (city, horizon, model): counts, MAE and MAPE in %, unrounded."""
    return (errors.groupBy("city_id", "horizon_h", "model_name")
            .agg(F.count("pred_temp_c").alias("n_pred"),
                 F.count("actual_temp_c").alias("n_with_actual"),
                 F.avg("abs_err").alias("mae"),
                 (F.avg("ape") * F.lit(100.0)).alias("mape")))


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per city, horizon and model version."""
    return model_accuracy(_errors(spark, tables_dir))


ACCURACY_BY_MODEL_SQL = """
WITH e AS (""" + PREDICTION_ERRORS_SQL + """)
SELECT city_id, horizon_h, model_name, count(pred_temp_c) AS n_pred, count(actual_temp_c) AS n_with_actual,
       avg(abs_err) AS mae, avg(ape) * 100 AS mape
FROM e GROUP BY 1, 2, 3
"""


def daily_error_trend(errors: DataFrame) -> DataFrame:
    """Per (target day, horizon): pair count, MAE and bias over all cities."""
    target_day = F.to_date(add_hours("ts_utc", F.col("horizon_h").cast("int")))
    return (errors.where(F.col("abs_err").isNotNull())
            .groupBy(target_day.alias("target_day"), "horizon_h")
            .agg(F.count("*").alias("n"), F.avg("abs_err").alias("mae"),
                 F.avg(F.col("pred_temp_c") - F.col("actual_temp_c")).alias("bias")))


def accuracy_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily MAE and bias of stored predictions, by the day predicted for."""
    return daily_error_trend(_errors(spark, tables_dir))


ACCURACY_DAILY_TREND_SQL = """
WITH e AS (""" + PREDICTION_ERRORS_SQL + """)
SELECT CAST(ts_utc + horizon_h * INTERVAL 1 HOUR AS DATE) AS target_day, horizon_h, count(*) AS n,
       avg(abs_err) AS mae, avg(pred_temp_c - actual_temp_c) AS bias
FROM e WHERE abs_err IS NOT NULL GROUP BY 1, 2
"""


def error_quantiles(errors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per city and horizon."""
    q = F.percentile_approx("abs_err", [0.5, 0.9], accuracy)
    return (errors.where(F.col("abs_err").isNotNull())
            .groupBy("city_id", "horizon_h")
            .agg(F.count("*").alias("n_pairs"), q.alias("_q"))
            .select("city_id", "horizon_h", "n_pairs", F.col("_q")[0].alias("p50_abs_err"),
                    F.col("_q")[1].alias("p90_abs_err")))


def abs_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust error percentiles per city and horizon."""
    return error_quantiles(_errors(spark, tables_dir))


def business_report(spark: SparkSession, predictions: DataFrame, current: DataFrame,
                    out_dir: str) -> DataFrame:
    """Write the three business CSVs under ``out_dir``; one row per file.

    Nothing is written, and no rows are returned, when there are no
    predictions.  The prediction/actual join feeds both the KPI table and the
    detailed export, so it is persisted once.
    """
    schema = "report STRING, n_rows BIGINT"
    if predictions.isEmpty():
        return spark.createDataFrame([], schema)
    pairs = with_actuals(predictions, current).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "kpi_forecast_accuracy": kpi_table(with_errors(pairs)).orderBy(
                F.asc_nulls_last("city_id"), F.asc_nulls_last("horizon_h")),
            "alerts_by_day": daily_alerts(predictions).orderBy(
                F.asc_nulls_last("city_id"), "date", F.asc_nulls_last("horizon_h")),
            "pred_vs_actual_detailed": pairs.orderBy(
                F.asc_nulls_last("city_id"), F.asc_nulls_last("ts_utc"),
                F.asc_nulls_last("horizon_h")),
        }
        out = write_reports(reports, out_dir)
    finally:
        pairs.unpersist()
    return spark.createDataFrame(out, schema)


def business_case_export(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The business report job: KPIs, daily alerts and the detailed table."""
    t = WeatherTables(spark, tables_dir)
    return business_report(spark, t.weather_predictions, t.weather_current,
                           out_dir or fresh_dir(spark, "business_exports"))


BUSINESS_CASE_EXPORT_SQL = """
SELECT 'kpi_forecast_accuracy' AS report, count(*) AS n_rows FROM (""" + ACCURACY_KPI_SQL + """)
UNION ALL SELECT 'alerts_by_day', count(*) FROM (""" + ALERTS_BY_DAY_SQL + """)
UNION ALL SELECT 'pred_vs_actual_detailed', count(*) FROM (""" + PRED_VS_ACTUAL_SQL + """)
"""


def alert_skill(pairs: DataFrame, heat: float = HEAT_ALERT_AT_OR_ABOVE,
                cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Per (city, horizon): how often heat and frost alerts were right.

    Over predictions with both a value and an exact-time observation, an alert
    is a hit when the observation also crosses the threshold, a false alarm
    when it does not, and a miss when only the observation crosses it.
    Precision and recall are NULL when their denominator is zero.
    """
    p, a = F.col("pred_temp_c"), F.col("actual_temp_c")
    rules = {"heat": (p >= F.lit(heat), a >= F.lit(heat)),
             "frost": (p <= F.lit(cold), a <= F.lit(cold))}
    aggs = [F.count("*").alias("n_pairs")]
    for name, (said, seen) in rules.items():
        aggs += [F.count_if(said & seen).alias(f"{name}_hits"),
                 F.count_if(~said & seen).alias(f"{name}_misses"),
                 F.count_if(said & ~seen).alias(f"{name}_false_alarms")]
    out = (pairs.where(p.isNotNull() & a.isNotNull())
           .groupBy("city_id", "horizon_h").agg(*aggs))
    for name in rules:
        hits = F.col(f"{name}_hits")
        said = hits + F.col(f"{name}_false_alarms")
        seen = hits + F.col(f"{name}_misses")
        out = (out.withColumn(f"{name}_precision", F.when(said > 0, hits / said))
               .withColumn(f"{name}_recall", F.when(seen > 0, hits / seen)))
    return out


def alert_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and false alarms of predicted heat and frost alerts."""
    t = WeatherTables(spark, tables_dir)
    return alert_skill(with_actuals(t.weather_predictions, t.weather_current))


ALERT_VERIFICATION_SQL = """
WITH j AS (""" + PRED_VS_ACTUAL_SQL + """),
     c AS (SELECT city_id, horizon_h, count(*) AS n_pairs,
                  count(*) FILTER (WHERE pred_temp_c >= 28 AND actual_temp_c >= 28) AS heat_hits,
                  count(*) FILTER (WHERE pred_temp_c < 28 AND actual_temp_c >= 28) AS heat_misses,
                  count(*) FILTER (WHERE pred_temp_c >= 28 AND actual_temp_c < 28) AS heat_false_alarms,
                  count(*) FILTER (WHERE pred_temp_c <= 0 AND actual_temp_c <= 0) AS frost_hits,
                  count(*) FILTER (WHERE pred_temp_c > 0 AND actual_temp_c <= 0) AS frost_misses,
                  count(*) FILTER (WHERE pred_temp_c <= 0 AND actual_temp_c > 0) AS frost_false_alarms
           FROM j WHERE pred_temp_c IS NOT NULL AND actual_temp_c IS NOT NULL GROUP BY 1, 2)
SELECT *,
       CASE WHEN heat_hits + heat_false_alarms > 0 THEN heat_hits / (heat_hits + heat_false_alarms) END AS heat_precision,
       CASE WHEN heat_hits + heat_misses > 0 THEN heat_hits / (heat_hits + heat_misses) END AS heat_recall,
       CASE WHEN frost_hits + frost_false_alarms > 0 THEN frost_hits / (frost_hits + frost_false_alarms) END AS frost_precision,
       CASE WHEN frost_hits + frost_misses > 0 THEN frost_hits / (frost_hits + frost_misses) END AS frost_recall
FROM c
"""


def model_drift(errors: DataFrame) -> DataFrame:
    """Per (model, horizon, target day): pairs and MAE of the stored predictions."""
    target_day = F.to_date(add_hours("ts_utc", F.col("horizon_h").cast("int")))
    return (errors.where(F.col("abs_err").isNotNull())
            .groupBy("model_name", "horizon_h", target_day.alias("target_day"))
            .agg(F.count("*").alias("n_pairs"), F.avg("abs_err").alias("mae")))


def model_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error of each stored model version, to flag a degrading model."""
    return model_drift(_errors(spark, tables_dir))


MODEL_DRIFT_DAILY_SQL = """
WITH e AS (""" + PREDICTION_ERRORS_SQL + """)
SELECT model_name, horizon_h, CAST(ts_utc + horizon_h * INTERVAL 1 HOUR AS DATE) AS target_day,
       count(*) AS n_pairs, avg(abs_err) AS mae
FROM e WHERE abs_err IS NOT NULL GROUP BY 1, 2, 3
"""


def latest_run(predictions: DataFrame) -> DataFrame:
    """Each city's non-missing predictions from its latest write time.

    The latest write time is an aggregate joined back on (city, write time);
    adaptive execution splits that join key if one run is very large.
    """
    preds = predictions.where(F.col("city_id").isNotNull() & F.col("pred_temp_c").isNotNull())
    latest = preds.groupBy("city_id").agg(F.max("created_at").alias("created_at"))
    return preds.join(latest, ["city_id", "created_at"])


def heat_risk_ranking(predictions: DataFrame, cities: DataFrame,
                      heat: float = HEAT_ALERT_AT_OR_ABOVE,
                      cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Cities ranked by heat alerts in their latest scoring run.

    A city's latest run is its predictions with the greatest write time.
    Cities rank by heat alerts, then by the highest predicted temperature,
    then by id.  The latest write time comes from an aggregate joined back
    (adaptive execution splits a skewed join key), and the rank from range
    partitioning, so no step holds a whole city or all cities in one task.
    """
    run = latest_run(predictions)
    p = F.col("pred_temp_c")
    per_city = (run.groupBy("city_id")
                .agg(F.max("created_at").alias("run_at"), F.count("*").alias("n_predictions"),
                     F.count_if(p >= F.lit(heat)).alias("heat_alerts"),
                     F.count_if(p <= F.lit(cold)).alias("frost_alerts"),
                     F.max(p).alias("max_pred_temp_c"))
                .join(cities.select("city_id", F.col("name").alias("city"), "country"),
                      "city_id", "left")
                .withColumn("_neg_heat", -F.col("heat_alerts"))
                .withColumn("_neg_max", -F.col("max_pred_temp_c")))
    ranked = with_position(per_city, ["_neg_heat", "_neg_max", "city_id"], "rank")
    return ranked.select((F.col("rank") + 1).alias("rank"), "city_id", "city", "country", "run_at",
                         "n_predictions", "heat_alerts", "frost_alerts", "max_pred_temp_c")


def city_heat_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily warning list: cities ranked by heat alerts in their latest run."""
    t = WeatherTables(spark, tables_dir)
    return heat_risk_ranking(t.weather_predictions, t.cities)


CITY_HEAT_RISK_RANKING_SQL = """
WITH p AS (SELECT * FROM weather_predictions WHERE city_id IS NOT NULL AND pred_temp_c IS NOT NULL),
     l AS (SELECT city_id, max(created_at) AS created_at FROM p GROUP BY 1),
     r AS (SELECT p.* FROM p JOIN l USING (city_id, created_at)),
     c AS (SELECT city_id, max(created_at) AS run_at, count(*) AS n_predictions,
                  count(*) FILTER (WHERE pred_temp_c >= 28) AS heat_alerts,
                  count(*) FILTER (WHERE pred_temp_c <= 0) AS frost_alerts,
                  max(pred_temp_c) AS max_pred_temp_c
           FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY heat_alerts DESC, max_pred_temp_c DESC, c.city_id) AS BIGINT) AS rank,
       c.city_id, ci.name AS city, ci.country, run_at, n_predictions, heat_alerts, frost_alerts, max_pred_temp_c
FROM c LEFT JOIN cities ci ON ci.city_id = c.city_id
"""


def frost_outlook_table(predictions: DataFrame, cold: float = COLD_ALERT_AT_OR_BELOW) -> DataFrame:
    """Per city with frost in its latest run: how much, when and how cold.

    Target time is base time plus horizon.  Cities whose latest run predicts
    no frost are absent.
    """
    target = add_hours("ts_utc", F.col("horizon_h").cast("int"))
    frost = latest_run(predictions).where(F.col("pred_temp_c") <= F.lit(cold))
    return (frost.withColumn("target_ts", target).groupBy("city_id")
            .agg(F.max("created_at").alias("run_at"), F.count("*").alias("n_frost"),
                 F.min("target_ts").alias("first_frost_target"),
                 F.max("target_ts").alias("last_frost_target"),
                 F.min("pred_temp_c").alias("min_pred_temp_c")))


def frost_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road and crop frost warning: frost predicted by each city's latest run."""
    return frost_outlook_table(WeatherTables(spark, tables_dir).weather_predictions)


FROST_OUTLOOK_SQL = """
WITH p AS (SELECT * FROM weather_predictions WHERE city_id IS NOT NULL AND pred_temp_c IS NOT NULL),
     l AS (SELECT city_id, max(created_at) AS created_at FROM p GROUP BY 1),
     r AS (SELECT p.* FROM p JOIN l USING (city_id, created_at) WHERE p.pred_temp_c <= 0)
SELECT city_id, max(created_at) AS run_at, count(*) AS n_frost,
       min(ts_utc + horizon_h * INTERVAL 1 HOUR) AS first_frost_target,
       max(ts_utc + horizon_h * INTERVAL 1 HOUR) AS last_frost_target,
       min(pred_temp_c) AS min_pred_temp_c
FROM r GROUP BY 1
"""
