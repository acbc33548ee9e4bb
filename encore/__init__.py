"""encore: festival catalog publishing and user-data jobs on Spark.

The package turns the raw catalog tables (artists, venues, sets and their
translations), the user tables and the API logs into published documents,
integrity reports, user-data mutations and traffic statistics. Every job is a
DataFrame plan; nothing is collected to the driver.

Layout:
  sources/    declared schemas, typed readers, versioned table writes
  functions/  Column expressions (trim, media URLs, locales, masks, ...)
  operators/  DataFrame -> DataFrame building blocks
  plans/      the jobs, each taking (spark, tables_dir, ...) and returning a DataFrame
  streaming/  Structured Streaming forms of the log jobs
"""

__version__ = "0.1.0"
