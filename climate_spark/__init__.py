"""climate_spark: daily weather observations as Spark jobs.

The package flattens stored weather-archive responses into typed daily
observations, keeps a master table current with latest-wins upserts (batch
or Structured Streaming), and computes climate and travel reports with the
public DataFrame API.

Layout:

* ``functions``  column expressions (scores, rounding, text cleaning, dates)
* ``operators``  reusable DataFrame-to-DataFrame building blocks
* ``sources``    readers and writers (tables, master store, CSV, archive fetch)
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
