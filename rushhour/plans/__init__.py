"""Jobs and queries over a folder of stored input tables.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``snapshot_rows.parquet``, ``snapshot_files.parquet``,
``locpoints_2024.parquet`` and ``locpoints_2025.parquet``, and returns a
DataFrame. Jobs that store layers write them under the session's shared
checkpoint folder.
"""
