"""Runs of consecutive days and gaps between consecutive events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def consecutive_day_runs(days: DataFrame, keys: list[str], day_col: str = "day") -> DataFrame:
    """Group one-row-per-(keys, day) rows into runs of consecutive dates.

    Adds ``run_start``: the first day of the run the row belongs to.  The
    window is per key over days, a table bounded by the calendar, not by the
    number of readings.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    island = F.date_sub(F.col(day_col), F.row_number().over(w).cast("int"))
    w2 = Window.partitionBy(*keys, "_island")
    return (days.withColumn("_island", island)
            .withColumn("run_start", F.min(day_col).over(w2))
            .drop("_island"))


def gaps_between_events(events: DataFrame, keys: list[str], time_col: str,
                        bucket_col: str) -> DataFrame:
    """Every pair of consecutive events per key: (keys, prev_time, time_col).

    Events are ordered inside (key, bucket) partitions so that no task holds a
    whole key; the step from one bucket to the next comes from a per-(key,
    bucket) summary of first and last times, which is bounded by the number
    of buckets.
    """
    inner = Window.partitionBy(*keys, bucket_col).orderBy(time_col)
    within = (events.select(*keys, bucket_col, time_col)
              .withColumn("prev_time", F.lag(time_col).over(inner))
              .where(F.col("prev_time").isNotNull())
              .select(*keys, "prev_time", time_col))
    summary = events.groupBy(*keys, bucket_col).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    step = Window.partitionBy(*keys).orderBy(bucket_col)
    across = (summary.withColumn("prev_time", F.lag("_last").over(step))
              .where(F.col("prev_time").isNotNull())
              .select(*keys, "prev_time", F.col("_first").alias(time_col)))
    return within.unionByName(across)
