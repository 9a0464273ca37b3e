"""Nearest-in-time join.

For every left row, find the right row of the same key whose time is nearest
to the left row's time, earlier or later, at any distance or within a
tolerance.  Spark has no native as-of join, and ranking all right rows per
left row would build every pair of a key.  Instead both sides are unioned and
two running ``last(..., ignorenulls)`` windows carry the closest earlier and
closest later right row to each left row.

To keep any one task small even when a single key holds a large share of the
rows, the windows are partitioned by (key, time bucket).  Each bucket also
receives two carried rows: the last right row of any earlier bucket and the
first right row of any later bucket of the same key.  Those come from a small
per-(key, bucket) summary, so the nearest neighbour is found at any distance
without a window over a whole key.  With a tolerance, right rows are instead
copied to every bucket that they can reach, and both sides are read only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.timecols import epoch_micros


def _bucket(micros: Column, bucket_seconds: int) -> Column:
    return F.floor(micros / F.lit(bucket_seconds * 1000000)).cast("long")


def _carried(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """For each bucket of ``left``, the last right row before it and the first one after it.

    Made from the first and last right row per (key, bucket), a table bounded by the
    number of buckets, not by rows.
    """
    ends = right.groupBy(*keys, "_b").agg(F.min(F.struct("_t", "_r")).alias("_first"),
                                          F.max(F.struct("_t", "_r")).alias("_last"))
    asked = left.where(F.col("_t").isNotNull()).select(*keys, "_b").distinct().withColumn("_asked", F.lit(True))
    up = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    return (asked.join(ends, [*keys, "_b"], "full")
            .withColumn("_before", F.last("_last", ignorenulls=True).over(up))
            .withColumn("_after", F.last("_first", ignorenulls=True).over(down))
            .where("_asked")
            .select(*keys, "_b", F.explode(F.array("_before", "_after")).alias("_c"))
            .where(F.col("_c").isNotNull())
            .select(*keys, F.col("_c._t").alias("_t"), F.col("_c._r").alias("_r"), "_b"))


def nearest_in_time(left: DataFrame, right: DataFrame, keys: list[str],
                    left_time: str, right_time: str, right_cols: list[str],
                    prefer: str = "earlier",
                    tolerance_seconds: float | None = None,
                    bucket_seconds: int = 86400,
                    match_col: str = "match") -> DataFrame:
    """Attach to each left row the nearest right row of the same keys.

    Returns every left column plus ``match_col``, a struct of the right row's
    time (named as ``right_time``) and ``right_cols``, or NULL when the key
    has no right row (or none within ``tolerance_seconds``).  A right row with
    NULL values still wins when it is nearest.  At equal distance the earlier
    right row wins (``prefer='earlier'``) or the later one; with
    ``prefer='before'`` only right rows not after the left row count.  Left rows with a
    NULL key or time get NULL.  Left rows are kept as they are, duplicates
    included; right rows should be unique per (keys, time).
    """
    lcols = left.columns
    # Times are compared as microseconds, worked out once per row.
    r = right.where(F.col(right_time).isNotNull())
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    r = r.select(*keys, epoch_micros(right_time).alias("_t"), F.struct(right_time, *right_cols).alias("_match"))
    r = r.select(*keys, "_t", F.struct("_t", "_match").alias("_r"))
    l = left.withColumn("_t", epoch_micros(left_time))
    if tolerance_seconds is None:
        l, r = (side.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)) for side in (l, r))
        r = r.unionByName(_carried(l, r, keys))
    else:
        reach = int(tolerance_seconds * 1000000)
        width = max(bucket_seconds, math.ceil(tolerance_seconds))  # so a right row reaches three buckets at most
        l = l.withColumn("_b", _bucket(F.col("_t"), width))
        r = r.withColumn("_b", F.explode(F.sequence(_bucket(F.col("_t") - reach, width), _bucket(F.col("_t") + reach, width))))

    # One window pass per direction inside each (key, bucket).  At equal
    # times right rows sort before left rows, so an exact match is found in
    # both directions.
    no_right = F.lit(None).cast(r.schema["_r"].dataType)
    l_side = l.select(*[F.col(c) for c in lcols], "_t", "_b", no_right.alias("_r"),
                      F.lit(1).alias("_side"))
    r_side = r.withColumn("_side", F.lit(0))
    for c in lcols:
        if c not in keys:
            r_side = r_side.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l_side.unionByName(r_side.select(l_side.columns))
    asc = Window.partitionBy(*keys, "_b").orderBy(F.col("_t").asc_nulls_last(), "_side") \
        .rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys, "_b").orderBy(F.col("_t").desc_nulls_last(), "_side") \
        .rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_prev", F.last("_r", ignorenulls=True).over(asc))
    if prefer == "before":
        scanned = scanned.withColumn("_next", no_right)
    else:
        scanned = scanned.withColumn("_next", F.last("_r", ignorenulls=True).over(desc))

    d_prev, d_next = F.col("_t") - F.col("_prev._t"), F.col("_next._t") - F.col("_t")
    take_prev = d_prev < d_next if prefer == "later" else d_prev <= d_next
    chosen = (F.when(F.col("_t").isNull(), F.lit(None))
              .when(F.col("_next").isNull(), F.col("_prev"))
              .when(F.col("_prev").isNull(), F.col("_next"))
              .when(take_prev, F.col("_prev"))
              .otherwise(F.col("_next")))
    if tolerance_seconds is not None:
        chosen = F.when(F.abs(chosen["_t"] - F.col("_t")) <= reach, chosen)
    return scanned.where(F.col("_side") == 1).select(*[F.col(c) for c in lcols], chosen["_match"].alias(match_col))
