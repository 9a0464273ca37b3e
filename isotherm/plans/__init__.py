"""Jobs and reports.

Each module holds DataFrame-to-DataFrame functions plus, for every report,
a function of ``(spark, tables_dir)`` that reads the tables and runs it.
Where a report can be stated in SQL, a DuckDB reference query sits beside it
as a module constant ending in ``_SQL``; the tests compare the two.
"""
