"""Landed input tables.

Each raw table is one Parquet dataset in a folder; readers only name the
columns the caller needs, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "authorities",
    "practitioner_counts",
    "census_population",
    "case_reports",
    "workforce_returns",
)


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read landed table ``name`` from ``folder``, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df
