"""Entry points for every job and analysis, each taking a SparkSession and a dataset folder.

The dataset (see :mod:`obsflow.sources.dataset`) is read-only. Functions that write take an
``output_dir``. Passing the same directory again reruns that job; if it is omitted, output goes to
a new folder under ``spark.checkpoint.dir``.

``sql/`` contains DuckDB reference queries for the tests, independent of the Spark code.
"""
