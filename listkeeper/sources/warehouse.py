"""Reading source tables from an operational SQL database over JDBC.

The query is pushed to the database as a derived table and read in
``num_partitions`` parallel ranges of a numeric column, so no single
connection streams the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, sql: str, *, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int = 1, properties: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """A DataFrame over ``sql`` run by the database at ``url``.

    With ``partition_column`` and bounds, Spark issues one range query per
    partition; the bounds only spread the ranges, rows outside them are still
    read by the first and last partition.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({sql}) q")
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    return read_query(spark, url, f"SELECT * FROM {table}", **kwargs)
