"""Named queries over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write output use a new location under ``spark.checkpoint.dir``; call the underlying job directly to
choose the location. The ``*_sql`` modules provide equivalent DuckDB SQL, used as a reference in the tests.
"""
