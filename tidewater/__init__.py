"""tidewater: everyday table and stream data work expressed as Spark jobs.

The package is a set of plain functions from Spark DataFrames to DataFrames:

* ``sources``   - readers and writers: Parquet tables, CSV, JDBC, HTTP feeds.
* ``functions`` - column expressions: JSON decoding, epochs, LIKE patterns, cosine.
* ``operators`` - the data work itself: HR reports, the customer model, sales
  analytics, bulk table changes, data-quality checks, similarity search.
* ``streaming`` - Structured Streaming sources, decoders, state and sinks.
* ``plans``     - runnable jobs that read a folder of tables and return a result.

Everything runs on the public PySpark API; Python runs on executors only where
Spark has no built-in (HTTP fetches, the per-sensor running-average state and
the blocked top-k similarity scan).
"""

__all__ = ["session"]
