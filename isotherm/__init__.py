"""isotherm: per-city weather analytics on Spark.

The package turns landed weather-provider responses into keyed Parquet tables,
builds labelled training sets with a nearest-in-time join, trains and applies
MLlib temperature models for several horizons, and produces accuracy, alert,
heat and export reports.  Everything is expressed with the DataFrame, SQL,
Structured Streaming and MLlib APIs so that Spark plans, partitions and
shuffles the work.

Layout:

* ``sources``    -- table and payload readers with explicit schemas
* ``functions``  -- column expressions (rounding, time helpers, JSON fields)
* ``operators``  -- reusable relational building blocks (as-of join, keyed
  merge, global positions, consecutive runs)
* ``plans``      -- the jobs and reports, one function per query
* ``models``     -- boosted-tree training, validation and scoring
* ``streaming``  -- incremental versions of ingest and summaries
"""

__version__ = "0.1.0"
