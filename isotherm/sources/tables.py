"""Table scans with explicit schemas.

A table folder holds one ``<name>.parquet`` entry per table, either a single
file or a folder of part files (partitioned or not).  Reading with the
declared schema keeps types stable and lets Spark push filters and column
selections down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (extra stored columns ignored)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class WeatherTables:
    """Lazy access to the weather tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def cities(self) -> DataFrame:
        return self.read("cities")

    @cached_property
    def city_seed(self) -> DataFrame:
        return self.read("city_seed")

    @cached_property
    def weather_current(self) -> DataFrame:
        return self.read("weather_current")

    @cached_property
    def weather_forecast(self) -> DataFrame:
        return self.read("weather_forecast")

    @cached_property
    def weather_predictions(self) -> DataFrame:
        return self.read("weather_predictions")

    @cached_property
    def current_payloads(self) -> DataFrame:
        return self.read("current_payloads")

    @cached_property
    def forecast_payloads(self) -> DataFrame:
        return self.read("forecast_payloads")
