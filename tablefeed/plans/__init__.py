"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, root, ...)`` where ``root`` is a folder
holding the tables as ``<name>.parquet``, and returns a DataFrame plan. Jobs
that store results (snapshots, feeds, quarantines) take an output folder too.
"""
