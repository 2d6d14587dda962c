"""gridspark: smart-meter operations reporting on Apache Spark.

Every report is a plain function from input DataFrames (plus parameters) to a
DataFrame built from Spark's own operators, so Catalyst sees the whole plan:
filters reach the Parquet scan, columns are pruned, and joins and
aggregations are planned for the data at hand.  Most reports stay lazy; a few
run small jobs while their plan is built (row counts that decide a broadcast,
the hierarchy walk's rounds, pinned intermediates), and writers write when
called.

Layout:

* ``gridspark.schemas``     -- declared schemas of the twelve operational tables
* ``gridspark.session``     -- checkpoint and warehouse locations read from the session
* ``gridspark.sources``     -- table, file-listing, JDBC and SQL readers
* ``gridspark.functions``   -- column expressions (day keys, day bounds, size labels)
* ``gridspark.operators``   -- reusable building blocks (best row per key,
  vendor attachment, feeder lists, size-checked broadcasts, exact quantiles,
  global positions, absence runs, hierarchy walk)
* ``gridspark.plans``       -- the reports, grouped by subject (ingestion,
  readings, feeders, billing, energy, jobs, registry, events, storage,
  loading, vee, presence, restatements, service)
* ``gridspark.streaming``   -- Structured Streaming versions of three reports
* ``gridspark.reports``     -- every report as a callable of ``(spark, root)``,
  and ``run_report`` to run one by name
"""

__version__ = "0.1.0"
