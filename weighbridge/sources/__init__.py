"""Readers for the raw inputs: Parquet tables, CSV extracts and sheet exports."""
from weighbridge.sources.tables import read_table, table_reader

__all__ = [
           "read_table", "table_reader"]
