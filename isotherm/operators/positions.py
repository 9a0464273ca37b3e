"""Global row positions in a sort order, without a single-task window.

A window with no partitioning sends every row to one task.  Instead rows are
range-partitioned and sorted on the order columns, each partition's row count
is taken (one row per partition), running offsets over that tiny table are
broadcast back, and each row's position is its partition offset plus its
index inside the partition.  Range partitioning splits even a single hot key
across tasks because the order includes the time column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import shared_dir


def with_position(df: DataFrame, order_cols: list[str], position_col: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` = 0..n-1 in ascending ``order_cols`` order.

    The range-partitioned rows are checkpointed to the shared folder so that
    partition membership is fixed and the lineage is cut before the counts
    and positions are computed.  Rows equal in all order columns get
    consecutive positions in no fixed order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_min"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_min",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: the broadcast side is bounded by ``n``.
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(position_col, (F.col("_off") + F.col("_mid") - F.col("_min")).cast("long"))
            .drop("_pid", "_mid", "_min", "_off"))
