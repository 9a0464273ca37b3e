"""The city seed list as a CSV file with a header ``name,country,lat,lon``.

The seed file is small (hundreds of lines), so it is read in one partition,
which keeps file order and lets each line carry its line number (the header
is line 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_FIELDS = "name STRING, country STRING, lat DOUBLE, lon DOUBLE"


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Seed lines (line_no, name, country, lat, lon); blank fields become NULL."""
    lines = spark.read.text(path).coalesce(1).withColumn(
        "line_no", F.monotonically_increasing_id() + F.lit(1))
    rows = lines.where(F.col("line_no") > 1).select(
        "line_no", F.from_csv("value", SEED_FIELDS, {"mode": "PERMISSIVE"}).alias("r"))
    return rows.select("line_no", "r.name", "r.country", "r.lat", "r.lon")
