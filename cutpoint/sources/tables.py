"""Parquet table access by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw export and the side tables the enrichment joins to it.
INSPECTION_TABLES = (
    "inspection_rows",
    "violation_codes",
    "area_shapes",
    "area_demographics",
    "area_economics",
    "cuisine_groups",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
