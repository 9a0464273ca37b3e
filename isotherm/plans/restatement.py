"""Why published accuracy figures moved after a load of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.timecols import add_hours
from isotherm.plans.ingest import DEDUPE_CURRENT_BATCH_SQL
from isotherm.plans.load import load_current, prepared
from isotherm.session import shared_dir


def restated_errors(predictions: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per city and horizon, predictions whose actual came, changed or went, and the errors before and after.

    ``before`` and ``after`` are the observations at both times.  Groups without such a
    prediction are left out.  Of repeated observations of one moment, the warmest counts.
    """
    def readings(observations: DataFrame, name: str, other: str) -> DataFrame:
        return observations.where("city_id is not null").select(
            F.col("city_id").alias("_city"), F.col("ts_utc").alias("_ts"), F.col("temp_c").alias(name),
            F.lit(None).cast("double").alias(other))

    moments = (readings(before, "was", "now").unionByName(readings(after, "now", "was"))
               .groupBy("_city", "_ts").agg(F.max("was").alias("was"), F.max("now").alias("now")))
    target = add_hours("ts_utc", F.col("horizon_h").cast("int"))
    found = predictions.select("city_id", "horizon_h", "pred_temp_c", target.alias("_target")).join(
        moments, (F.col("city_id") == F.col("_city")) & (F.col("_target") == F.col("_ts")), "left")
    was, now = F.col("was"), F.col("now")

    def errors(actual: F.Column) -> tuple[F.Column, F.Column]:
        error = F.abs(actual - F.col("pred_temp_c"))
        return F.avg(error), 100 * F.avg(F.when(actual != 0, F.try_divide(error, F.abs(actual))))

    (mae_before, mape_before), (mae_after, mape_after) = errors(was), errors(now)
    return (found.groupBy("city_id", "horizon_h").agg(
        F.count_if(was.isNull() & now.isNotNull()).alias("n_new"), F.count_if(was != now).alias("n_revised"),
        F.count_if(was.isNotNull() & now.isNull()).alias("n_lost"), mae_before.alias("mae_before"),
        mae_after.alias("mae_after"), mape_before.alias("mape_before"), mape_after.alias("mape_after"))
        .where("n_new + n_revised + n_lost > 0"))


def kpi_restatement(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Loads the landed observations and tells how that moved the accuracy figures."""
    wh, t = prepared(spark, tables_dir, warehouse, ("weather_current",))
    shared_dir(spark)
    before = wh.table("weather_current").select("city_id", "ts_utc", "temp_c").checkpoint()  # the load replaces it
    load_current(wh, t.current_payloads)
    return restated_errors(t.weather_predictions, before, wh.table("weather_current"))


KPI_RESTATEMENT_SQL = """
WITH b AS (""" + DEDUPE_CURRENT_BATCH_SQL + """),
     w AS (SELECT city_id, ts_utc, max(temp_c) AS temp_c FROM weather_current WHERE city_id IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT coalesce(w.city_id, b.city_id) AS city_id, coalesce(w.ts_utc, b.ts_utc) AS ts_utc, w.temp_c AS was,
                  CASE WHEN b.city_id IS NULL THEN w.temp_c ELSE b.temp_c END AS now
           FROM w FULL JOIN b ON w.city_id = b.city_id AND w.ts_utc = b.ts_utc)
SELECT p.city_id, p.horizon_h, count(*) FILTER (WHERE was IS NULL AND now IS NOT NULL) AS n_new,
       count(*) FILTER (WHERE was <> now) AS n_revised,
       count(*) FILTER (WHERE was IS NOT NULL AND now IS NULL) AS n_lost,
       avg(abs(was - pred_temp_c)) AS mae_before, avg(abs(now - pred_temp_c)) AS mae_after,
       100 * avg(CASE WHEN was <> 0 THEN abs(was - pred_temp_c) / abs(was) END) AS mape_before,
       100 * avg(CASE WHEN now <> 0 THEN abs(now - pred_temp_c) / abs(now) END) AS mape_after
FROM weather_predictions p
LEFT JOIN m ON m.city_id = p.city_id AND m.ts_utc = p.ts_utc + p.horizon_h * INTERVAL 1 HOUR
GROUP BY 1, 2 HAVING n_new + n_revised + n_lost > 0
"""
