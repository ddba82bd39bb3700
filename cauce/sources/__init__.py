"""Readers, writers, declared schemas and SQL over named views."""

from cauce.sources.files import (
    from_rows,
    read_csv_inferred,
    read_csv_typed,
    read_json_nested,
    read_parquet,
    read_table,
    sql_query,
    write_csv,
    write_json,
    write_parquet,
    write_partitioned,
)
