"""Landed payloads and predictions as streams.

The poller lands provider responses as Parquet files with the envelope
(city_id, fetched_at, body).  A file stream over the landing folder with an
explicit schema picks up new files as they arrive; ``max_files_per_trigger``
bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm import schemas
from isotherm.session import is_folder, path_exists


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` as a stream.

    ``file_glob`` picks files by a pattern, or one table by its plain name.  A table
    stored as a folder of part files is streamed from that folder.
    """
    reader = spark.readStream.schema(schema)
    if file_glob and not any(sign in file_glob for sign in "*?[{"):
        table = f"{folder.rstrip('/')}/{file_glob}"
        if not path_exists(spark, table):
            raise FileNotFoundError(f"nothing to stream at {table}")
        if is_folder(spark, table):
            folder, file_glob = table, None
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def payload_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses (city_id, fetched_at, body) as a stream."""
    return file_stream(spark, landing_dir, schemas.PAYLOAD, file_glob, max_files_per_trigger)


def prediction_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Prediction rows as they are written, as a stream."""
    return file_stream(spark, folder, schemas.WEATHER_PREDICTIONS, file_glob,
                       max_files_per_trigger)
