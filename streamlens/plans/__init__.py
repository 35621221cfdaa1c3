"""End-to-end batch jobs over a folder of tables.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per input (``reading_lines``, ``reading_messages``,
``gateway_readings``, ``text_lines``, ``sensor_reading``), and returns a
DataFrame; nothing is collected. Where a job's result can be stated in SQL,
the module keeps that SQL beside it as a constant ending in ``_SQL``,
written for DuckDB over the same tables, to check the job against.
"""
