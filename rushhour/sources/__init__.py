"""Sources and sinks: snapshot CSV files, catalogs, file listings and Parquet layers."""

from rushhour.sources.files import (
    SNAPSHOT_FIELDS,
    SNAPSHOT_SCHEMA,
    list_files,
    read_catalog_csv,
    read_csv,
    read_snapshot_csv,
    with_source_file,
)
from rushhour.sources.tables import (
    Inputs,
    path_exists,
    read_parquet_tree,
    read_table,
    work_dir,
)
from rushhour.sources.sinks import (
    append_run,
    overwrite_partitions,
    overwrite_table,
    write_partitioned,
)

__all__ = [
    "SNAPSHOT_FIELDS",
    "SNAPSHOT_SCHEMA",
    "Inputs",
    "append_run",
    "list_files",
    "overwrite_partitions",
    "overwrite_table",
    "path_exists",
    "read_catalog_csv",
    "read_csv",
    "read_parquet_tree",
    "read_snapshot_csv",
    "read_table",
    "with_source_file",
    "work_dir",
    "write_partitioned",
]
