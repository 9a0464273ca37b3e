"""Repair of single faulty temperature readings in the stored observations.

A sensor or a transmission now and then gives one reading far off those before and after
it.  Such a reading is judged by the median of the city's other readings within half an
hour, kept in a quarantine table, and replaced by that median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.timecols import add_seconds, epoch_micros
from isotherm.session import fresh_dir, shared_dir
from isotherm.sources.tables import WeatherTables, table_path

REACH_SECONDS = 1800
MIN_AROUND = 3
TOLERANCE_C = 5.0


def judged_readings(current: DataFrame) -> DataFrame:
    """Every row with ``n_around`` and, where its reading is faulty, ``repaired_temp_c``.

    All rows are judged by the values as stored, so no repair affects another.  Windows run
    over a city's day; readings near midnight are copied to the day next to theirs.
    """
    known = F.col("city_id").isNotNull() & F.col("temp_c").isNotNull()
    days = F.array_distinct(F.array(*[F.to_date(add_seconds("ts_utc", s)) for s in (0, -REACH_SECONDS, REACH_SECONDS)]))
    copied = (current.where(known).withColumn("_at", epoch_micros("ts_utc"))
              .select("*", F.posexplode(days).alias("_copy", "_day")))
    near = (Window.partitionBy("city_id", "_day").orderBy("_at")
            .rangeBetween(-REACH_SECONDS * 1_000_000, REACH_SECONDS * 1_000_000))
    own = (copied.withColumn("_all", F.collect_list("temp_c").over(near)).where("_copy = 0")
           .withColumn("_all", F.sort_array("_all"))
           .withColumn("_own", F.array_position("_all", F.col("temp_c")).cast("int")))
    others = F.concat(F.slice("_all", F.lit(1), F.col("_own") - 1), F.slice("_all", F.col("_own") + 1, F.size("_all")))
    n = F.col("n_around")
    median = (F.get("_others", F.floor((n - 1) / 2).cast("int")) + F.get("_others", F.floor(n / 2).cast("int"))) / 2
    faulty = (n >= MIN_AROUND) & (F.round(F.abs(F.col("temp_c") - F.col("_median")), 6) > TOLERANCE_C)
    judged = (own.withColumn("_others", others).withColumn("n_around", F.size("_others").cast("long"))
              .withColumn("_median", median).withColumn("repaired_temp_c", F.when(faulty, F.col("_median"))))
    rest = current.where(~known).withColumns({"n_around": F.lit(None).cast("long"),
                                              "repaired_temp_c": F.lit(None).cast("double")})
    return judged.select(rest.columns).unionByName(rest)


def repair_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the repaired observation table and a table of the faulty readings; the latter."""
    folder = out_dir or fresh_dir(spark, "repaired")
    current = WeatherTables(spark, tables_dir).weather_current
    shared_dir(spark)
    judged = judged_readings(current).checkpoint()  # both tables are written from it
    (judged.withColumn("temp_c", F.coalesce("repaired_temp_c", "temp_c")).select(current.columns)
     .write.mode("overwrite").parquet(table_path(folder, "weather_current")))
    (judged.where("repaired_temp_c is not null")
     .select("id", "city_id", "ts_utc", "temp_c", "n_around", "repaired_temp_c")
     .write.mode("overwrite").parquet(table_path(folder, "faulty_observations")))
    return spark.read.parquet(table_path(folder, "faulty_observations"))


REPAIR_OBSERVATIONS_SQL = """
WITH r AS (SELECT id, city_id, ts_utc, temp_c, row_number() OVER () AS n FROM weather_current
           WHERE city_id IS NOT NULL AND temp_c IS NOT NULL),
     m AS (SELECT a.n, a.id, a.city_id, a.ts_utc, a.temp_c, count(*) AS n_around, median(b.temp_c) AS repaired_temp_c
           FROM r a JOIN r b ON a.city_id = b.city_id AND a.n <> b.n AND abs(epoch_us(b.ts_utc - a.ts_utc)) <= 1800000000
           GROUP BY ALL)
SELECT id, city_id, ts_utc, temp_c, n_around, repaired_temp_c FROM m
WHERE n_around >= 3 AND round(abs(temp_c - repaired_temp_c), 6) > 5
"""
