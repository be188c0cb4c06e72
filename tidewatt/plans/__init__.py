"""Ready-to-run jobs over a data directory.

Each public function takes a Spark session and a directory of input tables, runs one job end to end
and returns its result. Jobs that write tables use a new directory under ``spark.checkpoint.dir``
and never modify their inputs. ``sql/`` contains DuckDB reference queries for most jobs, which the
tests use to verify their results.
"""
