"""Field extraction from landed provider JSON.

Bodies are parsed once into a ``VARIANT``.  Unlike ``from_json`` with a
struct schema, a variant tells a key holding ``null`` apart from a missing
key, which the ingest rules need: ``"temp": null`` is a valid reading with an
unknown temperature, while a missing ``temp`` rejects the record.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.timecols import epoch_to_utc


_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_SETTING = threading.Lock()


@contextmanager
def _repeated_keys_allowed(df: DataFrame) -> Iterator[None]:
    """The parser's setting is fixed in a plan when the plan is made, and then restored."""
    conf = df.sparkSession.conf
    with _SETTING:
        before = conf.get(_REPEATED_KEYS, None)
        conf.set(_REPEATED_KEYS, "true")
        try:
            yield
        finally:
            if before is None:
                conf.unset(_REPEATED_KEYS)
            else:
                conf.set(_REPEATED_KEYS, before)


def with_parsed(payloads: DataFrame, body: str = "body", name: str = "_v") -> DataFrame:
    """Adds the body as a variant; NULL when it is not valid JSON.

    Of a key that an object repeats, the last value counts.
    """
    with _repeated_keys_allowed(payloads):
        return payloads.withColumn(name, F.try_parse_json(body))


def is_object(body: Column | str, parsed: Column | str) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    return v.isNotNull() & F.coalesce(b.rlike(r"^\s*\{"), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def null_at(v: Column, path: str) -> Column:
    """True when ``path`` exists and holds JSON null."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "VOID", F.lit(False))


def integer_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, F.try_variant_get(v, path, "bigint"))


def double_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def int_at(v: Column, path: str) -> Column:
    """A number rounded to the nearest integer, halves to even."""
    return F.rint(double_at(v, path)).try_cast("int")


def text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def utc_at(v: Column, path: str) -> Column:
    """Epoch seconds at ``path`` as a UTC wall-clock timestamp."""
    return epoch_to_utc(integer_at(v, path))


def reject_reason(body_is_object: Column, dt_value: Column, has_temp: Column) -> Column:
    """First rule a record breaks, or NULL when it is valid."""
    return (F.when(~body_is_object, F.lit("malformed"))
            .when(dt_value.isNull(), F.lit("missing_dt"))
            .when(~has_temp, F.lit("missing_temp")))


def current_fields(v: Column) -> list[Column]:
    """The eleven observation columns of one current-conditions body."""
    return [
        utc_at(v, "$.dt").alias("ts_utc"),
        double_at(v, "$.main.temp").alias("temp_c"),
        double_at(v, "$.main.feels_like").alias("feels_like_c"),
        int_at(v, "$.main.humidity").alias("humidity_pct"),
        int_at(v, "$.main.pressure").alias("pressure_hpa"),
        double_at(v, "$.wind.speed").alias("wind_speed_ms"),
        int_at(v, "$.wind.deg").alias("wind_deg"),
        int_at(v, "$.clouds.all").alias("clouds_pct"),
        text_at(v, "$.weather[0].main").alias("weather_main"),
        text_at(v, "$.weather[0].description").alias("weather_desc"),
    ]


def forecast_fields(slot: Column) -> list[Column]:
    """The forecast columns of one slot of a forecast body's ``list``."""
    return [
        utc_at(slot, "$.dt").alias("ts_forecast_utc"),
        double_at(slot, "$.main.temp").alias("temp_c"),
        double_at(slot, "$.main.temp_min").alias("temp_min_c"),
        double_at(slot, "$.main.temp_max").alias("temp_max_c"),
        int_at(slot, "$.main.humidity").alias("humidity_pct"),
        int_at(slot, "$.main.pressure").alias("pressure_hpa"),
        double_at(slot, "$.wind.speed").alias("wind_speed_ms"),
        int_at(slot, "$.wind.deg").alias("wind_deg"),
        int_at(slot, "$.clouds.all").alias("clouds_pct"),
        text_at(slot, "$.weather[0].main").alias("weather_main"),
        text_at(slot, "$.weather[0].description").alias("weather_desc"),
    ]
