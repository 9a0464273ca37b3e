"""The stored tables: creation, seeding, row counts and integrity checks.

A warehouse is a folder holding one Parquet table per name:
``cities.parquet`` (unpartitioned) and the three fact tables partitioned by
the date of their key timestamp.  Observation rows carry the response they came
from (``src_fetched_at``, ``src_body``) so that a later load can tell whether a landed
record is newer than the stored one, whatever order batches arrive in.  A forecast
response has many slots, so its body is stored once, in ``forecast_bodies.parquet``, and
slots carry its hash (``src_hash``) and their place in it (``src_slot``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm import schemas
from isotherm.operators.merge import PART_COL, create_table_if_absent, finish_interrupted, read_partitioned
from isotherm.session import fresh_dir, path_exists
from isotherm.sources.tables import WeatherTables, table_path

LINEAGE = [
    T.StructField("src_fetched_at", T.TimestampNTZType()),
    T.StructField("src_body", T.StringType()),
]
FORECAST_LINEAGE = [
    T.StructField("src_fetched_at", T.TimestampNTZType()),
    T.StructField("src_hash", T.StringType()),
    T.StructField("src_slot", T.IntegerType()),
]
#: The bodies that stored forecast slots come from, once each.
FORECAST_BODIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body_hash", T.StringType()),
    T.StructField("body", T.StringType()),
])

STORED = {
    "weather_current": T.StructType(schemas.WEATHER_CURRENT.fields + LINEAGE),
    "weather_forecast": T.StructType(schemas.WEATHER_FORECAST.fields + FORECAST_LINEAGE),
    "weather_predictions": schemas.WEATHER_PREDICTIONS,
}


class Warehouse:
    """The stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def create_tables(self, snapshot: WeatherTables | None = None,
                      facts: tuple[str, ...] = tuple(STORED)) -> list[str]:
        """Create the city table and ``facts`` unless they exist; returns those created.

        A merge into an existing table that stopped half way is completed first, so no
        job reads a table with some partitions replaced.

        ``snapshot`` optionally loads existing table contents (for example an
        export of an earlier store) into tables that are being created.  The
        tables are independent, so they are written concurrently.
        """
        def create_cities() -> bool:
            if path_exists(self.spark, self.path("cities")):
                return False
            rows = snapshot.cities if snapshot is not None else \
                self.spark.createDataFrame([], schemas.CITIES)
            rows.write.mode("errorifexists").parquet(self.path("cities"))
            return True

        def create_fact(name: str) -> bool:
            schema = STORED[name]
            if path_exists(self.spark, self.path(name)):
                finish_interrupted(self.spark, self.path(name), schema)
                return False
            initial = None
            if snapshot is not None:
                initial = snapshot.read(name)
                for f in schema.fields:
                    if f.name not in initial.columns:
                        initial = initial.withColumn(f.name, F.lit(None).cast(f.dataType))
            return create_table_if_absent(self.spark, self.path(name), schema,
                                          schemas.PARTITION_TIME[name], initial)

        with ThreadPoolExecutor(max_workers=1 + len(STORED)) as pool:
            jobs = {"cities": pool.submit(create_cities)}
            jobs.update({name: pool.submit(create_fact, name) for name in facts})
            return [name for name, job in jobs.items() if job.result()]

    def cities(self) -> DataFrame:
        return self.spark.read.schema(schemas.CITIES).parquet(self.path("cities"))

    def table(self, name: str) -> DataFrame:
        """A fact table with its stored columns (lineage included)."""
        return read_partitioned(self.spark, self.path(name), STORED[name]).drop(PART_COL)

    def public_view(self, name: str) -> DataFrame:
        """A fact table with only its public columns."""
        return self.table(name).select(*schemas.TABLES[name].fieldNames())


# ------------------------------------------------------------- seeding

def seed_lines(seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed lines with an outcome: accepted lines get city ids 1, 2, 3, ...

    A line is rejected when a field is missing, the name is empty, or an
    earlier accepted line has the same (name, country).  The seed list is a
    small file, so numbering it with one ordered window is cheap.
    """
    complete = (F.col("name").isNotNull() & F.col("country").isNotNull()
                & F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("name") != ""))
    first = Window.partitionBy("name", "country", "_ok").orderBy("line_no")
    marked = (seed.withColumn("_ok", complete)
              .withColumn("_dup_rank", F.when(F.col("_ok"), F.row_number().over(first))))
    reason = (F.when(~F.col("_ok"), F.lit("incomplete"))
              .when(F.col("_dup_rank") > 1, F.lit("duplicate_name_country")))
    numbering = Window.partitionBy(F.lit(0)).orderBy("line_no")
    accepted = marked.where(reason.isNull()).withColumn(
        "city_id", F.row_number().over(numbering).cast("long"))
    rejected = marked.where(reason.isNotNull()).withColumn("reason", reason)
    return accepted, rejected


def seed_if_empty(wh: Warehouse, seed: DataFrame) -> DataFrame:
    """Fill an empty city table from the seed list; returns the city table."""
    if not wh.cities().isEmpty():
        return wh.cities()
    accepted, rejected = seed_lines(seed)
    (rejected.select("line_no", "name", "country", "lat", "lon", "reason")
     .write.mode("overwrite").parquet(f"{wh.root}/city_seed_rejects.parquet"))
    (accepted.select("city_id", "name", "country", "lat", "lon", F.lit(True).alias("is_active"))
     .write.mode("overwrite").parquet(wh.path("cities")))
    return wh.cities()


def seed_cities(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the tables if absent and seed the city table when it is empty."""
    wh = Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"))
    wh.create_tables()
    return seed_if_empty(wh, WeatherTables(spark, tables_dir).city_seed)


SEED_CITIES_SQL = """
WITH ok AS (SELECT * FROM city_seed
            WHERE name IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND name <> ''),
     first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, country ORDER BY line_no) AS r FROM ok)
               WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS city_id, name, country, lat, lon, true AS is_active
FROM first
"""


# ------------------------------------------------------------ checks

def row_counts(t: WeatherTables, names: list[str]) -> DataFrame:
    """One row per table: its name and number of rows."""
    parts = [t.read(n).agg(F.count("*").alias("n_rows"))
             .select(F.lit(n.lower()).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table."""
    return row_counts(WeatherTables(spark, tables_dir), list(schemas.TABLES))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in schemas.TABLES)


def _fact_checks(name: str, facts: DataFrame, keys: list[str], known: DataFrame) -> DataFrame:
    """The three rule counts of one fact table from a single scan.

    Rows are counted per key once; those counts roll up per city, where the
    city table (one row per id) flags unknown cities; a last tiny aggregate
    gives the three totals.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull()
    per_key = facts.groupBy(*keys).agg(F.count("*").alias("c")).withColumn("_null", any_null)
    per_city = per_key.groupBy("city_id").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("c")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(~F.col("_null") & (F.col("c") > 1), F.col("c")).otherwise(0)).alias("dup_rows"))
    flagged = per_city.join(known.withColumn("_known", F.lit(True)), "city_id", "left")
    unknown = F.when(F.col("city_id").isNotNull() & F.col("_known").isNull(), F.col("rows"))
    totals = flagged.agg(F.coalesce(F.sum("null_rows"), F.lit(0)).cast("long").alias("null_key"),
                         F.coalesce(F.sum(unknown), F.lit(0)).cast("long").alias("unknown_city"),
                         F.coalesce(F.sum("dup_rows"), F.lit(0)).cast("long").alias("duplicate_key"))
    return totals.select(F.lit(name).alias("table_name"), F.expr(
        "stack(3, 'null_key', null_key, 'unknown_city', unknown_city, "
        "'duplicate_key', duplicate_key) AS (rule, n_violations)"))


def violations(t: WeatherTables) -> DataFrame:
    """Counts of broken keys, required columns and city references."""
    known = t.cities.select("city_id").distinct()
    out = None
    for name in ["weather_current", "weather_forecast", "weather_predictions"]:
        part = _fact_checks(name, t.read(name), schemas.KEYS[name], known)
        out = part if out is None else out.unionByName(part)

    def dup(cols, rule):
        return (t.cities.dropna(subset=cols).groupBy(*cols).agg(F.count("*").alias("c"))
                .where(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
                .select(F.lit("cities").alias("table_name"), F.lit(rule).alias("rule"),
                        F.col("n").cast("long").alias("n_violations")))
    return (out.unionByName(dup(["city_id"], "duplicate_key"))
            .unionByName(dup(["name", "country"], "duplicate_name_country")))


def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, required-column and city-reference violations per table and rule."""
    return violations(WeatherTables(spark, tables_dir))


def _fact_sql(name: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    all_set = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {any_null}) AS n_violations FROM {name}
UNION ALL
SELECT '{name}', 'unknown_city', count(*) FROM {name}
 WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities)
UNION ALL
SELECT '{name}', 'duplicate_key', coalesce(sum(c), 0) FROM (
  SELECT count(*) AS c FROM {name} WHERE {all_set} GROUP BY {key_list} HAVING count(*) > 1)"""


INTEGRITY_VIOLATIONS_SQL = "SELECT table_name, rule, CAST(n_violations AS BIGINT) AS n_violations FROM (" + \
    " UNION ALL ".join(_fact_sql(n, schemas.KEYS[n]) for n in
                       ["weather_current", "weather_forecast", "weather_predictions"]) + """
UNION ALL
SELECT 'cities', 'duplicate_key', coalesce(sum(c), 0) FROM (
  SELECT count(*) AS c FROM cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1)
UNION ALL
SELECT 'cities', 'duplicate_name_country', coalesce(sum(c), 0) FROM (
  SELECT count(*) AS c FROM cities WHERE name IS NOT NULL AND country IS NOT NULL
  GROUP BY name, country HAVING count(*) > 1))
"""
