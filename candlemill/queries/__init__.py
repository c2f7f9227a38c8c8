"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of input tables.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and return the rows read
back. To keep the output, call the job in ``plans`` or ``streaming`` with your own paths.
"""
