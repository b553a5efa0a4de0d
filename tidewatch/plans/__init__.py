"""Jobs: each reads a folder of tables and returns (or writes) one result table.

A job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``positions``,
``zones``, ``zone_attributes`` and ``requests`` as Parquet datasets.
"""
