"""Keyed upsert into a date-partitioned Parquet table.

Plain Parquet has no ``MERGE INTO``.  The merge reads only the date partitions
a batch touches, full-outer-joins them with the batch on the natural key,
writes the merged partitions to a staging folder and then replaces exactly
those partitions with a dynamic partition overwrite.  Every other partition
is left alone, so the cost follows the batch, not the table.

The partition date derives from the key's own timestamp, so a key never moves
between partitions.  The merge is deterministic for a given table and batch,
which makes a repeated or replayed batch harmless: rerunning after a failure
converges to the same table.  One writer per table is assumed; the overwrite
is not atomic across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.session import matching_paths, path_exists, remove_own_dir, write_text

PART_COL = "part_date"
LAST_BATCH = "last_batch"


def by_partition(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every date it holds.  The
    rebalance hint lets adaptive execution keep each date in one or a few
    files while still splitting a date that is much larger than the rest.
    """
    return df.hint("rebalance", *cols)


@dataclass
class MergeCounts:
    batch_keys: int = 0
    inserted: int = 0
    updated: int = 0


def merge_rows(stored: DataFrame, batch: DataFrame, keys: list[str],
               value_cols: list[str], id_col: str | None = "id",
               first_new_id: Column | int = 1,
               batch_wins: Column | None = None, null_safe: bool = False,
               added: Collection[str] = ()) -> DataFrame:
    """Full outer join of stored rows and batch rows on ``keys``.

    Rows only in ``stored`` are kept unchanged.  Rows only in ``batch`` are
    inserted with fresh ids from ``first_new_id`` up (unique, not dense).  On a
    key match the stored id is kept and every column in ``value_cols`` comes
    from the batch, NULLs included, unless ``batch_wins`` (an expression over
    ``s.*`` and ``b.*``) says the stored row is newer.  NULL key parts never
    match unless ``null_safe`` (for summary tables where NULL is a group).  Columns in
    ``added`` are running totals: the batch's value is added to the stored one.
    Adds ``_action``: 'kept', 'inserted' or 'updated'.
    """
    s = stored.withColumn("_in_s", F.lit(True)).alias("s")
    b = batch.withColumn("_in_b", F.lit(True)).alias("b")
    if null_safe:
        cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    else:
        cond = [F.col(f"s.{k}") == F.col(f"b.{k}") for k in keys]
    j = s.join(b, cond, "full")
    in_s = F.col("s._in_s").isNotNull()
    in_b = F.col("b._in_b").isNotNull()
    take_b = in_b & (~in_s | (batch_wins if batch_wins is not None else F.lit(True)))
    out = []
    if id_col:
        new_id = (F.lit(first_new_id) if isinstance(first_new_id, int) else first_new_id) \
            + F.monotonically_increasing_id()
        out.append(F.when(in_s, F.col(f"s.{id_col}")).otherwise(new_id).alias(id_col))
    for k in keys:
        out.append(F.when(in_s, F.col(f"s.{k}")).otherwise(F.col(f"b.{k}")).alias(k))
    for c in value_cols:
        new = F.col(f"b.{c}")
        if c in added:
            new = F.when(in_s, F.col(f"s.{c}") + new).otherwise(new)
        out.append(F.when(take_b, new).otherwise(F.col(f"s.{c}")).alias(c))
    action = (F.when(~in_b, F.lit("kept"))
              .when(in_s, F.lit("updated"))
              .otherwise(F.lit("inserted")))
    out.append(action.alias("_action"))
    return j.select(*out)


def _id_mark_path(path: str) -> str:
    return f"{path.rstrip('/')}_highest_id"


def highest_id(spark: SparkSession, path: str, table: DataFrame, id_col: str) -> int | None:
    """The highest id the table has used.

    Read from the small mark each merge leaves beside the table, so a merge
    does not scan the id column of every partition; only a table without a
    mark (its first merge) is scanned once.
    """
    mark = _id_mark_path(path)
    if path_exists(spark, mark):
        return int(spark.read.text(mark).first()[0])
    return table.agg(F.max(id_col)).first()[0]


def record_highest_id(spark: SparkSession, path: str, value: int) -> None:
    write_text(spark, _id_mark_path(path), str(int(value)))


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           time_col: str, initial: DataFrame | None = None) -> bool:
    """Create a date-partitioned table at ``path`` unless it exists.

    ``initial`` optionally loads an existing snapshot of the table.  Returns
    True when the table was created.
    """
    if path_exists(spark, path):
        return False
    rows = initial if initial is not None else spark.createDataFrame([], schema)
    typed = (rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
             .withColumn(PART_COL, F.to_date(time_col)))
    by_partition(typed, PART_COL).write.mode("errorifexists").partitionBy(PART_COL).parquet(path)
    return True


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module, with its partition column."""
    full = T.StructType(schema.fields + [T.StructField(PART_COL, T.DateType())])
    return spark.read.schema(full).parquet(path)


def upsert(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame,
           keys: list[str], time_col: str, value_cols: list[str],
           id_col: str | None = "id",
           batch_wins: Column | None = None, null_safe: bool = False,
           only_compared: list[str] | None = None, added: Collection[str] = ()) -> MergeCounts:
    """Merge ``batch`` (one row per key) into the table at ``path``.

    ``schema`` is the table schema without the partition column; ``value_cols``
    are replaced on a key match.  ``only_compared`` names batch columns that
    ``batch_wins`` reads and the table does not store.  Returns how many batch keys
    were inserted or updated.  An empty batch writes nothing.
    """
    # The batch is read twice (its dates, then the merge), so it is kept.
    batch = batch.select(*[c for c in schema.fieldNames() if c != id_col], *(only_compared or [])) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _upsert(spark, path, schema, batch, keys, time_col, value_cols, id_col,
                       batch_wins, null_safe, added)
    finally:
        batch.unpersist()


def add_once(spark: SparkSession, path: str, schema: T.StructType, counts: DataFrame, keys: list[str],
             time_col: str, batch_id: int) -> MergeCounts:
    """Add a micro-batch's counts to the running totals at ``path``, once however often it is replayed.

    Every row keeps the number of the last micro-batch that it counts in ``last_batch``, so a
    replay finds the rows it reached before and leaves them as they are.  All columns but
    ``keys`` and ``last_batch`` are totals.  The table belongs to one stream and its
    checkpoint: a stream started anew needs a new table.
    """
    totals = [c for c in schema.fieldNames() if c not in (*keys, LAST_BATCH)]
    return upsert(spark, path, schema, counts.withColumn(LAST_BATCH, F.lit(batch_id).cast("long")), keys,
                  time_col, [*totals, LAST_BATCH], id_col=None, null_safe=True, added=totals,
                  batch_wins=F.col(f"s.{LAST_BATCH}") < F.col(f"b.{LAST_BATCH}"))


def _replace_partitions(spark: SparkSession, path: str, schema: T.StructType, staging: str) -> None:
    """Put the staged rows in place of the dates that they cover."""
    staged = spark.read.schema(T.StructType(schema.fields + [T.StructField(PART_COL, T.DateType())])).parquet(staging)
    (by_partition(staged, PART_COL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART_COL).parquet(path))


def finish_interrupted(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Complete merges that stopped while partitions were being replaced.

    Staged rows are marked ready once complete and done once in place.  Ready rows that
    are not done are put in place again, which gives the same table however far the
    interrupted merge had come.  Returns how many merges were completed.
    """
    finished = 0
    for mark in matching_paths(spark, f"{path.rstrip('/')}_staging_*/_ready"):
        staging = mark.rpartition("/")[0]
        if not path_exists(spark, f"{staging}/_done"):
            _replace_partitions(spark, path, schema, staging)
            write_text(spark, f"{staging}/_done", "")
            finished += 1
    return finished


def _upsert(spark, path, schema, batch, keys, time_col, value_cols, id_col, batch_wins,
            null_safe, added) -> MergeCounts:
    # Touched dates: one per calendar day in the batch, a short list.
    dates = [r[0] for r in batch.select(F.to_date(time_col).alias("d"))
             .where(F.col("d").isNotNull()).distinct().collect()]
    if not dates:
        return MergeCounts()
    finish_interrupted(spark, path, schema)
    table = read_partitioned(spark, path, schema)
    touched = table.where(F.col(PART_COL).isin(dates)).drop(PART_COL)
    first_new_id: Column | int = 1
    if id_col:
        top = highest_id(spark, path, table, id_col)
        first_new_id = (top + 1) if top is not None else 1
    merged = merge_rows(touched, batch, keys, value_cols, id_col=id_col,
                        first_new_id=first_new_id, batch_wins=batch_wins,
                        null_safe=null_safe, added=added)
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    (by_partition(merged.withColumn(PART_COL, F.to_date(time_col)), PART_COL)
     .write.mode("errorifexists").partitionBy(PART_COL).parquet(staging))
    staged_schema = T.StructType(schema.fields + [
        T.StructField("_action", T.StringType()), T.StructField(PART_COL, T.DateType())])
    staged = spark.read.schema(staged_schema).parquet(staging)
    summary = staged.groupBy("_action").agg(
        F.count("*").alias("n"), *([F.max(id_col).alias("top")] if id_col else [])).collect()
    counts = {r["_action"]: r["n"] for r in summary}
    if id_col:
        # Recorded before the partitions are replaced: a failure in between can
        # only leave ids unused, never hand the same id out twice.
        tops = [r["top"] for r in summary if r["top"] is not None]
        if tops:
            record_highest_id(spark, path, max(tops + ([top] if top is not None else [])))
    write_text(spark, f"{staging}/_ready", "")
    _replace_partitions(spark, path, schema, staging)
    remove_own_dir(spark, staging)
    ins, upd = counts.get("inserted", 0), counts.get("updated", 0)
    return MergeCounts(batch_keys=ins + upd, inserted=ins, updated=upd)
