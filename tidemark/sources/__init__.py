"""Sources and sinks: declared-schema readers for the raw exports, Parquet writers."""

from tidemark.sources.schemas import SOURCE_SCHEMAS
from tidemark.sources.tables import read_source, source_path, write_table

__all__ = ["SOURCE_SCHEMAS", "read_source", "source_path", "write_table"]
