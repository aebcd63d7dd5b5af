"""Jobs: each binds operators to tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``web_events.parquet``, ``event_messages.parquet``,
...).  Jobs that write (sinks, streams) put their output in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""
