"""From landed provider responses to observation and forecast rows.

Every landed record is either flattened into rows or quarantined with the
first reason it fails.  A micro-batch can span several polls, so a batch is
reduced to one row per natural key before it is merged: the newest response
(latest ``fetched_at``, then the greatest body text in byte order) wins.
The same functions serve batch jobs and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import payload as P
from isotherm.functions.timecols import exact_seconds_between, micros_between
from isotherm.operators.asof import nearest_in_time
from isotherm.schemas import CURRENT_MEASURES, FORECAST_MEASURES
from isotherm.sources.tables import WeatherTables

CURRENT_COLUMNS = ["city_id", "fetched_at", "ts_utc", *CURRENT_MEASURES]
FORECAST_COLUMNS = ["city_id", "fetched_at", "ts_forecast_utc", *FORECAST_MEASURES]


# ------------------------------------------------------------ parsing

def parse_current(payloads: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every landed current-conditions record with its fields and outcome.

    Columns: city_id, fetched_at, body, reason (NULL when valid) and the
    observation columns; only those in ``fields``, if given, are looked up.
    """
    v = F.col("_v")
    parsed = P.with_parsed(payloads.select("city_id", "fetched_at", "body"))
    reason = P.reject_reason(P.is_object("body", "_v"), P.integer_at(v, "$.dt"),
                             P.has_key(v, "$.main.temp"))
    return once_per_row(parsed.select("city_id", "fetched_at", "body", reason.alias("reason"),
                                      *[c for name, c in zip(CURRENT_COLUMNS[2:], P.current_fields(v))
                                        if fields is None or name in fields]))


def once_per_row(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row.

    Filters on the outcome would otherwise be pushed below the projection and
    repeat the JSON parse for every condition.  A one-element generator is a
    boundary such filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def observations(payloads: DataFrame, fields: list[str] = CURRENT_COLUMNS[2:]) -> DataFrame:
    """Valid current-conditions records as observation rows, duplicates kept."""
    return parse_current(payloads, fields).where(F.col("reason").isNull()).select("city_id", "fetched_at", *fields)


def current_rejected(payloads: DataFrame) -> DataFrame:
    """Records that cannot become an observation, with the first reason."""
    return (parse_current(payloads, []).where(F.col("reason").isNotNull())
            .select("city_id", "fetched_at", "body", "reason"))


def parse_forecast(payloads: DataFrame) -> DataFrame:
    """Landed forecast bodies and slots with their outcome.

    One row per malformed body (slot_index NULL) and one per element of the
    ``list`` of every well-formed body.  A missing, null or empty list gives
    no rows.  Columns: city_id, fetched_at, body_hash, slot_index, slot (JSON
    text), reason and the forecast columns.  Slots carry the hash of their body
    only, so nothing grows with the slots that a body has.

    Each body is parsed once: a malformed body becomes a single marker element
    in the same explode that unnests the slots of good bodies.
    """
    bodies = once_per_row(P.with_parsed(payloads.select("city_id", "fetched_at", "body")).withColumn(
        "_ok", P.is_object("body", "_v")))
    slots = F.try_variant_get(F.col("_v"), "$.list", "array<variant>")
    marker = F.array(F.lit(None).cast("variant"))
    elements = F.when(F.col("_ok"), F.coalesce(slots, F.array().cast("array<variant>"))) \
        .otherwise(marker)
    exploded = bodies.select("city_id", "fetched_at", F.sha2("body", 256).alias("body_hash"), "_ok",
                             F.posexplode(elements).alias("_i", "_s"))
    s = F.col("_s")
    ok = F.col("_ok")
    reason = (F.when(~ok, F.lit("malformed"))
              .when(P.integer_at(s, "$.dt").isNull() & ~P.null_at(s, "$.dt"), F.lit("missing_dt"))
              .when(~P.has_key(s, "$.main.temp"), F.lit("missing_temp")))
    fields = [F.when(ok, c) for c in P.forecast_fields(s)]
    names = [n for n, _ in _FORECAST_TYPES]
    return exploded.select(
        "city_id", "fetched_at", "body_hash",
        F.when(ok, F.col("_i")).cast("int").alias("slot_index"),
        F.when(ok, F.to_json(s)).alias("slot"), reason.alias("reason"),
        *[f.alias(n) for f, n in zip(fields, names)])


_FORECAST_TYPES = [
    ("ts_forecast_utc", "timestamp_ntz"), ("temp_c", "double"), ("temp_min_c", "double"),
    ("temp_max_c", "double"), ("humidity_pct", "int"), ("pressure_hpa", "int"),
    ("wind_speed_ms", "double"), ("wind_deg", "int"), ("clouds_pct", "int"),
    ("weather_main", "string"), ("weather_desc", "string"),
]


def forecast_slots(payloads: DataFrame) -> DataFrame:
    """Valid forecast slots as forecast rows, duplicates kept."""
    return parse_forecast(payloads).where(F.col("reason").isNull()).select(*FORECAST_COLUMNS)


def forecast_rejected(payloads: DataFrame) -> DataFrame:
    """Rejected forecast bodies and slots with a reason."""
    return (parse_forecast(payloads).where(F.col("reason").isNotNull())
            .select("city_id", "fetched_at", "slot_index", "reason", "slot"))


# --------------------------------------------------------- reduction

def active_city_ids(cities: DataFrame) -> DataFrame:
    return cities.where(F.col("is_active")).select("city_id")


def newest_observations(rows: DataFrame, measures: list[str] = CURRENT_MEASURES) -> DataFrame:
    """One observation per (city_id, ts_utc): the newest response wins.

    ``rows`` are parsed records with ``body``.  The winner is the maximum of
    (fetched_at, body, values), computed as a grouped max so that repeated
    keys collapse inside each input partition before the shuffle; a key
    landed thousands of times sends one row per partition.
    """
    winner = F.max(F.struct("fetched_at", "body", *measures)).alias("_w")
    return (rows.groupBy("city_id", "ts_utc")
            .agg(winner, F.count("*").alias("n_records"))
            .select("city_id", "ts_utc", *[F.col(f"_w.{c}").alias(c) for c in measures],
                    F.col("_w.fetched_at").alias("fetched_at"),
                    F.col("_w.body").alias("body"), "n_records"))


def current_batch(payloads: DataFrame, cities: DataFrame | None, measures: list[str] = CURRENT_MEASURES) -> DataFrame:
    """Valid records of active cities reduced to one row per key (with body).

    Only ``measures`` are looked up in the records.
    """
    rows = parse_current(payloads, ["ts_utc", *measures]).where(F.col("reason").isNull())
    if cities is not None:
        rows = rows.join(active_city_ids(cities), "city_id", "left_semi")
    return newest_observations(rows, measures)


def response_bodies(payloads: DataFrame) -> DataFrame:
    """The bodies of landed responses with their hashes."""
    return (payloads.where(F.col("body").isNotNull())
            .select("city_id", "fetched_at", F.sha2("body", 256).alias("body_hash"), "body"))


def tied_bodies(bodies: DataFrame) -> DataFrame:
    """For responses that have different bodies, which bodies each one beats.

    Of responses fetched at the same moment the greatest body counts.  That is rare, so
    texts are compared for such responses only: ``beats`` holds the hashes of the bodies up
    to a row's own.
    """
    key = ["city_id", "fetched_at"]
    several = bodies.groupBy(*key).agg(F.min("body_hash").alias("a"), F.max("body_hash").alias("b")).where("a < b")
    ordered = (bodies.join(several.select(*key), key, "left_semi").groupBy(*key)
               .agg(F.sort_array(F.collect_set(F.struct("body", "body_hash"))).alias("all")))
    return (ordered.select(*key, F.transform("all", lambda x: x["body_hash"]).alias("all"))
            .select(*key, "all", F.posexplode("all").alias("place", "body_hash"))
            .select(*key, "body_hash", F.slice("all", F.lit(1), F.col("place") + 1).alias("beats")))


def newest_forecast_slots(rows: DataFrame, ties: DataFrame) -> DataFrame:
    """One forecast per (city_id, ts_forecast_utc): newest response, greatest body, later slot.

    ``ties`` are the ``tied_bodies`` of the responses that ``rows`` come from.
    """
    ranked = rows.join(ties, ["city_id", "fetched_at", "body_hash"], "left")
    winner = F.max(F.struct("fetched_at", F.coalesce(F.size("beats"), F.lit(0)).alias("rank"), "slot_index", "body_hash",
                            "beats", *FORECAST_MEASURES)).alias("_w")
    return (ranked.groupBy("city_id", "ts_forecast_utc")
            .agg(winner, F.count("*").alias("n_records"))
            .select("city_id", "ts_forecast_utc",
                    *[F.col(f"_w.{c}").alias(c) for c in FORECAST_MEASURES],
                    *[F.col(f"_w.{c}").alias(c) for c in ("fetched_at", "body_hash", "beats", "slot_index")],
                    "n_records"))


def forecast_batch(payloads: DataFrame, cities: DataFrame | None) -> DataFrame:
    """Newest slot per key; a slot whose time is null has no key and is left out."""
    if cities is not None:
        payloads = payloads.join(active_city_ids(cities), "city_id", "left_semi")
    rows = parse_forecast(payloads).where(F.col("reason").isNull() & F.col("ts_forecast_utc").isNotNull())
    return newest_forecast_slots(rows, tied_bodies(response_bodies(payloads)))


# ------------------------------------------------------------ queries

def normalize_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid landed current-conditions record as one observation row."""
    return observations(WeatherTables(spark, tables_dir).current_payloads)


def normalize_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid slot of every landed forecast as one forecast row."""
    return forecast_slots(WeatherTables(spark, tables_dir).forecast_payloads)


def current_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined current-conditions records with their reason."""
    return current_rejected(WeatherTables(spark, tables_dir).current_payloads)


def forecast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined forecast bodies and slots with their reason."""
    return forecast_rejected(WeatherTables(spark, tables_dir).forecast_payloads)


def active_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities the ingest job polls, with coordinates."""
    cities = WeatherTables(spark, tables_dir).cities
    return cities.where(F.col("is_active")).select("city_id", "lat", "lon")


ACTIVE_CITIES_SQL = "SELECT city_id, lat, lon FROM cities WHERE is_active"


def dedupe_current_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed batch of active cities, one row per city and observation time."""
    t = WeatherTables(spark, tables_dir)
    return current_batch(t.current_payloads, t.cities).drop("body")


def delivery_delays(obs: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per city: records, late records, largest and lower-median delay.

    The median is exact without sorting a whole city in one task: delays are
    first counted per (city, whole-second delay), then a running count over
    those distinct values finds the value at position ceil(n / 2).
    """
    micros = micros_between("ts_utc", "fetched_at")
    delay = F.floor(micros / F.lit(1000000)).cast("long")
    per = obs.groupBy("city_id", delay.alias("delay_s")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("city_id").orderBy("delay_s").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("city_id")
    ranked = (per.withColumn("_cum", F.sum("n").over(upto))
              .withColumn("_total", F.sum("n").over(whole)))
    half = F.ceil(F.col("_total") / F.lit(2))
    return (ranked.groupBy("city_id")
            .agg(F.sum("n").alias("n_records"),
                 F.sum(F.when(F.col("delay_s") > late_after_s, F.col("n")).otherwise(0))
                 .cast("long").alias("n_late"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.min(F.when(F.col("_cum") >= half, F.col("delay_s"))).alias("median_delay_s")))


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of landed observations per city."""
    return delivery_delays(observations(WeatherTables(spark, tables_dir).current_payloads, ["ts_utc"]))


def repeated_keys(obs: DataFrame) -> DataFrame:
    """Observation keys landed more than once and how many versions they had."""
    version = F.struct(*CURRENT_MEASURES)
    return (obs.groupBy("city_id", "ts_utc")
            .agg(F.count("*").alias("n_records"),
                 F.count_distinct(version).alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("n_records") >= 2))


def duplicate_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys landed more than once, and whether the copies disagree."""
    return repeated_keys(observations(WeatherTables(spark, tables_dir).current_payloads))


def distinct_keys_per_day(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per fetch day: records and an estimate of distinct observation keys.

    HyperLogLog sketches merge across partitions, so no exact distinct set is
    ever built; the estimate is capped at the record count.
    """
    est = F.approx_count_distinct(F.xxhash64("city_id", "ts_utc"), rsd)
    return (obs.groupBy(F.to_date("fetched_at").alias("fetch_day"))
            .agg(F.count("*").alias("n_records"), est.alias("_est"))
            .select("fetch_day", "n_records",
                    F.least(F.col("_est"), F.col("n_records")).alias("approx_keys")))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct observations landed per day."""
    return distinct_keys_per_day(observations(WeatherTables(spark, tables_dir).current_payloads, ["ts_utc"]))


def revisions(slots: DataFrame) -> DataFrame:
    """How forecasts for one valid time changed across landed responses."""
    per_issue = (slots.groupBy("city_id", "ts_forecast_utc", "fetched_at")
                 .agg(F.max("temp_c").alias("_t"), F.min("temp_c").alias("_lo"),
                      F.max("temp_c").alias("_hi")))
    first = F.min(F.struct("fetched_at", "_t"))["_t"]
    last = F.max(F.struct("fetched_at", "_t"))["_t"]
    return (per_issue.groupBy("city_id", "ts_forecast_utc")
            .agg(F.count("*").alias("n_issues"), first.alias("first_temp_c"),
                 last.alias("last_temp_c"), F.min("_lo").alias("min_temp_c"),
                 F.max("_hi").alias("max_temp_c"))
            .withColumn("spread_c", F.col("max_temp_c") - F.col("min_temp_c")))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast revisions per city and valid time."""
    return revisions(forecast_slots(WeatherTables(spark, tables_dir).forecast_payloads))


def lead_time_errors(fc_payloads: DataFrame, cur_payloads: DataFrame,
                     tolerance_seconds: float = 600.0) -> DataFrame:
    """Provider forecast error by lead time against landed observations.

    Forecasts that agree in city, valid time, lead and temperature are matched as one row with
    their number, so a city polled every few seconds sends no more rows than others.
    """
    lead = F.floor(exact_seconds_between(F.col("fetched_at"), F.col("ts_forecast_utc"))
                   / F.lit(3600.0)).cast("int")
    fc = (forecast_slots(fc_payloads).where(F.col("temp_c").isNotNull()).distinct()
          .withColumn("lead_h", lead).where(F.col("lead_h") >= 0)
          .groupBy("city_id", "ts_forecast_utc", "lead_h", F.col("temp_c").alias("fc_temp"))
          .agg(F.count("*").alias("n")))
    obs = current_batch(cur_payloads, None).select("city_id", "ts_utc", "temp_c")
    matched = nearest_in_time(fc, obs, ["city_id"], "ts_forecast_utc", "ts_utc", ["temp_c"],
                              tolerance_seconds=tolerance_seconds, match_col="obs")
    d = F.col("fc_temp") - F.col("obs.temp_c")
    return (matched.where(F.col("obs.temp_c").isNotNull())
            .groupBy("lead_h")
            .agg(F.sum("n").alias("n"), (F.sum(F.abs(d) * F.col("n")) / F.sum("n")).alias("mae"),
                 (F.sum(d * F.col("n")) / F.sum("n")).alias("bias")))


def forecast_lead_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider forecast error by lead time."""
    t = WeatherTables(spark, tables_dir)
    return lead_time_errors(t.forecast_payloads, t.current_payloads)


# DuckDB reference queries over the landed tables, written with its JSON
# functions rather than variants.

_CURRENT_PARSED_SQL = """
WITH p AS (SELECT city_id, fetched_at, body,
                  CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
           FROM current_payloads)
SELECT city_id, fetched_at, body,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN coalesce(json_type(j, '$.dt') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'missing_dt'
            WHEN json_type(j, '$.main') IS DISTINCT FROM 'OBJECT' OR json_type(j, '$.main.temp') IS NULL
              THEN 'missing_temp' END AS reason,
       TIMESTAMP '1970-01-01' + to_seconds(TRY_CAST(json_extract_string(j, '$.dt') AS BIGINT)) AS ts_utc,
       TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) AS temp_c,
       TRY_CAST(json_extract_string(j, '$.main.feels_like') AS DOUBLE) AS feels_like_c,
       CAST(round_even(TRY_CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE), 0) AS INTEGER) AS humidity_pct,
       CAST(round_even(TRY_CAST(json_extract_string(j, '$.main.pressure') AS DOUBLE), 0) AS INTEGER) AS pressure_hpa,
       TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) AS wind_speed_ms,
       CAST(round_even(TRY_CAST(json_extract_string(j, '$.wind.deg') AS DOUBLE), 0) AS INTEGER) AS wind_deg,
       CAST(round_even(TRY_CAST(json_extract_string(j, '$.clouds.all') AS DOUBLE), 0) AS INTEGER) AS clouds_pct,
       json_extract_string(j, '$.weather[0].main') AS weather_main,
       json_extract_string(j, '$.weather[0].description') AS weather_desc
FROM p
"""

NORMALIZE_CURRENT_SQL = """
SELECT city_id, fetched_at, ts_utc, temp_c, feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms,
       wind_deg, clouds_pct, weather_main, weather_desc
FROM (""" + _CURRENT_PARSED_SQL + """) WHERE reason IS NULL
"""

CURRENT_REJECTS_SQL = """
SELECT city_id, fetched_at, body, reason FROM (""" + _CURRENT_PARSED_SQL + """) WHERE reason IS NOT NULL
"""

_FORECAST_PARSED_SQL = """
WITH p AS (SELECT city_id, fetched_at, body,
                  CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
           FROM forecast_payloads),
     l AS (SELECT city_id, fetched_at, body,
                  CASE WHEN json_type(j, '$.list') = 'ARRAY' THEN json_extract(j, '$.list[*]') ELSE [] END AS arr
           FROM p WHERE j IS NOT NULL),
     s AS (SELECT city_id, fetched_at, body, i, arr[i + 1] AS s
           FROM (SELECT *, unnest(range(len(arr))) AS i FROM l))
SELECT city_id, fetched_at, body, CAST(i AS INTEGER) AS slot_index,
       CASE WHEN coalesce(json_type(s, '$.dt') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), true) THEN 'missing_dt'
            WHEN json_type(s, '$.main') IS DISTINCT FROM 'OBJECT' OR json_type(s, '$.main.temp') IS NULL
              THEN 'missing_temp' END AS reason,
       TIMESTAMP '1970-01-01' + to_seconds(TRY_CAST(json_extract_string(s, '$.dt') AS BIGINT)) AS ts_forecast_utc,
       TRY_CAST(json_extract_string(s, '$.main.temp') AS DOUBLE) AS temp_c,
       TRY_CAST(json_extract_string(s, '$.main.temp_min') AS DOUBLE) AS temp_min_c,
       TRY_CAST(json_extract_string(s, '$.main.temp_max') AS DOUBLE) AS temp_max_c,
       CAST(round_even(TRY_CAST(json_extract_string(s, '$.main.humidity') AS DOUBLE), 0) AS INTEGER) AS humidity_pct,
       CAST(round_even(TRY_CAST(json_extract_string(s, '$.main.pressure') AS DOUBLE), 0) AS INTEGER) AS pressure_hpa,
       TRY_CAST(json_extract_string(s, '$.wind.speed') AS DOUBLE) AS wind_speed_ms,
       CAST(round_even(TRY_CAST(json_extract_string(s, '$.wind.deg') AS DOUBLE), 0) AS INTEGER) AS wind_deg,
       CAST(round_even(TRY_CAST(json_extract_string(s, '$.clouds.all') AS DOUBLE), 0) AS INTEGER) AS clouds_pct,
       json_extract_string(s, '$.weather[0].main') AS weather_main,
       json_extract_string(s, '$.weather[0].description') AS weather_desc
FROM s
"""

NORMALIZE_FORECAST_SQL = """
SELECT city_id, fetched_at, ts_forecast_utc, temp_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa,
       wind_speed_ms, wind_deg, clouds_pct, weather_main, weather_desc
FROM (""" + _FORECAST_PARSED_SQL + """) WHERE reason IS NULL
"""

# Slot text is compared by content elsewhere; here the reject rows without it.
FORECAST_REJECT_KEYS_SQL = """
SELECT city_id, fetched_at, slot_index, reason FROM (""" + _FORECAST_PARSED_SQL + """) WHERE reason IS NOT NULL
UNION ALL
SELECT city_id, fetched_at, NULL, 'malformed' FROM forecast_payloads
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
"""

DEDUPE_CURRENT_BATCH_SQL = """
WITH v AS (SELECT * FROM (""" + _CURRENT_PARSED_SQL + """) WHERE reason IS NULL
           AND city_id IN (SELECT city_id FROM cities WHERE is_active)),
     r AS (SELECT *, row_number() OVER (PARTITION BY city_id, ts_utc ORDER BY fetched_at DESC, body DESC) AS rn,
                  count(*) OVER (PARTITION BY city_id, ts_utc) AS n_records FROM v)
SELECT city_id, ts_utc, temp_c, feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms, wind_deg, clouds_pct,
       weather_main, weather_desc, fetched_at, n_records
FROM r WHERE rn = 1
"""

LATE_PAYLOADS_SQL = """
WITH v AS (SELECT city_id, CAST(floor(epoch_us(fetched_at - ts_utc) / 1e6) AS BIGINT) AS d
           FROM (""" + NORMALIZE_CURRENT_SQL + """)),
     r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY d) AS pos,
                  count(*) OVER (PARTITION BY city_id) AS n FROM v)
SELECT city_id, count(*) AS n_records, count(*) FILTER (WHERE d > 3600) AS n_late, max(d) AS max_delay_s,
       min(d) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_delay_s
FROM r GROUP BY 1
"""

DUPLICATE_PAYLOAD_KEYS_SQL = """
WITH v AS (""" + NORMALIZE_CURRENT_SQL + """)
SELECT city_id, ts_utc, count(*) AS n_records,
       count(DISTINCT (temp_c, feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms, wind_deg, clouds_pct,
                       weather_main, weather_desc)) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

FORECAST_REVISIONS_SQL = """
WITH v AS (""" + NORMALIZE_FORECAST_SQL + """),
     i AS (SELECT city_id, ts_forecast_utc, fetched_at, max(temp_c) AS t, min(temp_c) AS lo, max(temp_c) AS hi
           FROM v GROUP BY 1, 2, 3)
SELECT city_id, ts_forecast_utc, count(*) AS n_issues, arg_min_null(t, fetched_at) AS first_temp_c,
       arg_max_null(t, fetched_at) AS last_temp_c, min(lo) AS min_temp_c, max(hi) AS max_temp_c,
       max(hi) - min(lo) AS spread_c
FROM i GROUP BY 1, 2
"""

FORECAST_LEAD_ACCURACY_SQL = """
WITH f AS (SELECT DISTINCT city_id, fetched_at, ts_forecast_utc, temp_c, temp_min_c, temp_max_c, humidity_pct,
                  pressure_hpa, wind_speed_ms, wind_deg, clouds_pct, weather_main, weather_desc
           FROM (""" + NORMALIZE_FORECAST_SQL + """) WHERE temp_c IS NOT NULL),
     fl AS (SELECT *, CAST(floor(epoch_us(ts_forecast_utc - fetched_at) / 3600e6) AS INTEGER) AS lead_h,
                   row_number() OVER () AS fid FROM f),
     o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, ts_utc ORDER BY fetched_at DESC, body DESC) AS rn
                          FROM (""" + _CURRENT_PARSED_SQL + """) WHERE reason IS NULL) WHERE rn = 1),
     c AS (SELECT fl.fid, fl.lead_h, fl.temp_c AS fc, o.temp_c AS ob,
                  row_number() OVER (PARTITION BY fl.fid ORDER BY abs(epoch_us(o.ts_utc - fl.ts_forecast_utc)), o.ts_utc) AS r
           FROM fl JOIN o ON o.city_id = fl.city_id
            AND abs(epoch_us(o.ts_utc - fl.ts_forecast_utc)) <= 600000000
           WHERE fl.lead_h >= 0)
SELECT lead_h, count(*) AS n, avg(abs(fc - ob)) AS mae, avg(fc - ob) AS bias
FROM c WHERE r = 1 AND ob IS NOT NULL GROUP BY 1
"""
