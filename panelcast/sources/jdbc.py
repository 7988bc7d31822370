"""Datasets loaded from a database query over JDBC.

The query is mandatory: a dataset read from a database is always a query
result.  With a numeric ``partition_column`` the read is split into
``num_partitions`` parallel range queries between the column's bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str | None,
    name: str = "dataset",
    driver: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    **options,
) -> DataFrame:
    """Load the result of ``query`` from the database at ``url``."""
    if not query or not str(query).strip():
        raise ValueError(f"dataset '{name}' requires a SQL query")

    def reader():
        r = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
        if driver:
            r = r.option("driver", driver)
        for k, v in options.items():
            r = r.option(k, v)
        return r

    subquery = f"({query}) q"
    if partition_column is None:
        return reader().option("dbtable", subquery).load()
    bounds = (
        reader()
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) b")
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader().option("dbtable", subquery).load()
    return (
        reader()
        .option("dbtable", subquery)
        .option("partitionColumn", partition_column)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )
