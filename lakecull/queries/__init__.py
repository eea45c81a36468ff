"""Predefined ``(spark, data_dir)`` queries that run the jobs and reports with the parameters of a real cleanup.

Any output is written to a new directory under ``spark.checkpoint.dir``. Most queries have an equivalent in plain
DuckDB SQL, which serves as the specification and provides the expected result in tests.
"""
