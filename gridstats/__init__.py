"""gridstats: hourly power-grid statistics and benchmark-run reports on Spark.

The package is a set of functions from DataFrame to DataFrame, grouped as:

* ``sources``   readers, raw-file ingestion and writers (CSV, Parquet, Avro,
  line-protocol points),
* ``functions`` column expressions shared by every job (period labels,
  country codes, CSV field checks, line-protocol escaping),
* ``operators`` the statistics, rankings, data-quality checks, run reports
  and point transformations,
* ``plans``     end-to-end jobs that read tables from a folder, run the
  operators and write their results,
* ``streaming`` Structured Streaming versions of the incremental jobs.

Every job is expressed with the DataFrame and SQL APIs so that Catalyst plans
it; no job iterates over rows on the driver.
"""

__version__ = "0.1.0"
