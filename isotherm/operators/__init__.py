"""Relational building blocks made of Spark built-ins.

* ``asof.nearest_in_time``: nearest-in-time join per key, earlier or later,
  with an optional tolerance; windows over (key, time bucket) so no task holds
  a whole key.
* ``merge.upsert``: keyed upsert into a date-partitioned Parquet table,
  rewriting only the touched partitions.
* ``positions.with_position``: exact global row positions in a sort order
  without a single-task window.
* ``runs``: runs of consecutive days and gaps between consecutive events.
"""
