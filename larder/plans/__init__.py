"""Batch jobs. Each takes a SparkSession and the input table location and returns a DataFrame.

Common arguments:

* ``source``: location of the input tables; see :class:`larder.sources.tables.Tables`.
* ``store``: directory of the model store or incrementally maintained table. Jobs that need models
  train them only if the store has none.
* ``output``: directory to publish the result to.
* ``as_of``: reference timestamp that the job treats as the current time.

``store`` and ``output`` default to temporary directories, deleted when the application exits.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
