"""Archive of landed responses, so that the landing folder does not grow forever.

A landed day is closed once its source holds a record of a later day.  Closed days
move into one table per source, partitioned by day with few files each, where equal
records are stored once.  The open days are written as a new landing folder when the
archive is complete; the old folder is left for its owner to delete.  A run that failed
can simply be repeated: records already archived stay as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm import schemas
from isotherm.operators.merge import PART_COL, create_table_if_absent, finish_interrupted, read_partitioned, upsert
from isotherm.session import fresh_dir
from isotherm.sources.tables import read_table, table_path

SOURCES = ("current_payloads", "forecast_payloads")
#: A record, and how many times it had landed.
ARCHIVED = T.StructType([*schemas.PAYLOAD.fields, T.StructField("n_landed", T.LongType())])


def archive_days(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Adds the closed days of one source to its archive; returns the records that stay.

    Records without a fetch time belong to no day and stay.  A late record of a day
    that was archived before joins that day.
    """
    create_table_if_absent(spark, path, ARCHIVED, "fetched_at")
    finish_interrupted(spark, path, ARCHIVED)
    day = F.to_date("fetched_at")
    newest = landed.agg(F.max(day)).first()[0]
    if newest is None:
        return landed
    closed = landed.where(day < F.lit(newest)).groupBy(*schemas.PAYLOAD.fieldNames()).agg(F.count("*").alias("n_landed"))
    upsert(spark, path, ARCHIVED, closed, schemas.PAYLOAD.fieldNames(), "fetched_at", ["n_landed"], id_col=None,
           batch_wins=F.col("b.n_landed") > F.col("s.n_landed"), null_safe=True)
    return landed.where(day.isNull() | (day >= F.lit(newest)))


def archive_closed_days(spark: SparkSession, landing_dir: str, archive: str) -> str:
    """Archives the closed days of both sources; returns the folder of the new landing."""
    staying = {source: archive_days(spark, read_table(spark, landing_dir, source), table_path(archive, source))
               for source in SOURCES}
    landing = f"{archive.rstrip('/')}/landing-{uuid.uuid4().hex[:12]}"
    for source, records in staying.items():
        records.hint("rebalance").write.parquet(table_path(landing, source))
    return landing


def archived_payloads(spark: SparkSession, archive: str, source: str) -> DataFrame:
    """Archived records of a source, in the form in which they had landed."""
    return read_partitioned(spark, table_path(archive, source), ARCHIVED).select(*schemas.PAYLOAD.fieldNames())


def archive_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Per source and archived day: records landed, records kept, and bytes of their bodies."""
    days = [read_partitioned(spark, table_path(archive, source), ARCHIVED)
            .groupBy(F.lit(source).alias("source"), F.col(PART_COL).alias("landed_day"))
            .agg(F.sum("n_landed").alias("n_records"), F.count("*").alias("n_archived"),
                 F.sum(F.octet_length("body").cast("long")).alias("body_bytes"))
            for source in SOURCES]
    return reduce(DataFrame.unionByName, days)


def archive_landing(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive the closed days of a landing folder, by default in a new archive; its days."""
    archive = archive or fresh_dir(spark, "landing-archive")
    archive_closed_days(spark, tables_dir, archive)
    return archive_summary(spark, archive)


ARCHIVE_LANDING_SQL = """
WITH landed AS (
  SELECT 'current_payloads' AS source, city_id, fetched_at, body FROM current_payloads
  UNION ALL SELECT 'forecast_payloads', city_id, fetched_at, body FROM forecast_payloads),
records AS (
  SELECT source, CAST(fetched_at AS DATE) AS landed_day, body, count(*) AS n
  FROM landed GROUP BY source, city_id, fetched_at, body),
marked AS (SELECT *, max(landed_day) OVER (PARTITION BY source) AS newest FROM records)
SELECT source, landed_day, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_archived,
       CAST(sum(strlen(body)) AS BIGINT) AS body_bytes
FROM marked WHERE landed_day < newest GROUP BY 1, 2
"""
