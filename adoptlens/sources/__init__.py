"""Readers for the input tables and archive files, and writers for results."""

from adoptlens.sources.tables import (find_tables, read_dimension_csv, read_revision_log_text, read_table,
                                     register_tables, write_dimension_parquet,
                                     write_revision_log_text)

__all__ = ["find_tables", "read_dimension_csv", "read_revision_log_text", "read_table", "register_tables",
           "write_dimension_parquet", "write_revision_log_text"]
