"""Column expressions: text forms, docids, rendering, bytes and URLs.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so the work stays inside whole-stage code generation.
"""
