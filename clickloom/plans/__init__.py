"""Named end-to-end jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per input table
(``click_events.parquet``, ``product_catalog.parquet``, ...).  Streaming jobs run
their stream to completion into the session's checkpoint folder and return the
sink read back as a table.
"""
