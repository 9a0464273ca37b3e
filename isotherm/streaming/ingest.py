"""Continuous loading of landed responses into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.plans.catalog import Warehouse
from isotherm.plans.load import load_current, load_forecast
from isotherm.session import fresh_dir
from isotherm.sources.payloads import payload_stream
from isotherm.sources.tables import WeatherTables


def start_ingest(spark: SparkSession, kind: str, landing_dir: str, warehouse: str,
                 checkpoint_dir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = False,
                 interval: str = "10 minutes") -> StreamingQuery:
    """Start loading landed ``kind`` ('current' or 'forecast') responses.

    Each micro-batch is validated, reduced to one row per key and merged into
    the warehouse table; rejects go to the quarantine table, once each.
    """
    wh = Warehouse(spark, warehouse)
    load = {"current": load_current, "forecast": load_forecast}[kind]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        load(wh, batch)

    stream = payload_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    writer = (stream.writeStream.queryName(f"ingest_{kind}_{abs(hash(warehouse)) % 10**8}")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(merge_batch))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def _run_once(spark: SparkSession, kind: str, tables_dir: str, warehouse: str | None,
              checkpoint_dir: str | None, max_files_per_trigger: int | None) -> Warehouse:
    t = WeatherTables(spark, tables_dir)
    wh = Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"))
    wh.create_tables(snapshot=t, facts=(f"weather_{kind}",))
    q = start_ingest(spark, kind, tables_dir, wh.root,
                     checkpoint_dir or fresh_dir(spark, f"checkpoint-ingest-{kind}"),
                     file_glob=f"{kind}_payloads.parquet",
                     max_files_per_trigger=max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return wh


def stream_ingest_current(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed current conditions into the observation table; the table."""
    wh = _run_once(spark, "current", tables_dir, warehouse, checkpoint_dir, max_files_per_trigger)
    return wh.public_view("weather_current")


def stream_ingest_forecast(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           checkpoint_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed forecasts into the forecast table; the resulting table."""
    wh = _run_once(spark, "forecast", tables_dir, warehouse, checkpoint_dir, max_files_per_trigger)
    return wh.public_view("weather_forecast")
