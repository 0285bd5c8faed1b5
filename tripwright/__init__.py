"""tripwright: trip analytics on Spark DataFrames.

The package turns raw taxi trip records, a right-to-be-forgotten request log and
an H3 cell to zone lookup into cleaned trip tables and a set of reports.

Layout:

* ``sources``   readers, schema checks and CSV writers for the three inputs.
* ``functions`` column expressions (distance bins, cell keys, hours, id parsing).
* ``operators`` lazy ``DataFrame -> DataFrame`` steps: filters, erasure, geocoding,
  aggregates, rankings, reconciliation, sketches, graph and model jobs.
* ``plans``     the composed jobs: clean trips, working set, the report job, table
  maintenance jobs, and one ``(spark, data_dir)`` function per named query.
* ``streaming`` Structured Streaming versions of the cleaning, erasure and reports.

Every operator is lazy and leaves the session's settings alone; the caller owns
the ``SparkSession``.
"""

__version__ = "0.1.0"
