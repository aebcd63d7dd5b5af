"""eventflow: user-event analytics on Spark.

Batch sessionization of click logs, strict decoding of JSON event topics,
watermarked per-minute totals, and restart-safe delivery to Parquet and SQL
serving tables. Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark SQL expressions; jobs in :mod:`eventflow.plans` bind them to
tables on disk.
"""

__version__ = "0.1.0"
