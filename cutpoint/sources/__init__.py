"""Readers and writers: Parquet tables, headered CSV, WKT polygons."""

from cutpoint.sources.tables import read_table, INSPECTION_TABLES
from cutpoint.sources.csv import read_csv, write_csv
from cutpoint.sources.wkt import polygon_edges

__all__ = ["read_table", "INSPECTION_TABLES", "read_csv", "write_csv", "polygon_edges"]
