"""Publishing endpoint batches as headed CSV, one folder per application and batch.

Files keep the export headers (``ChannelType``, ``Address``,
``Attributes.md5`` ...). Writes use dynamic partition overwrite: republishing
a batch replaces exactly that batch's folder, so a rerun never duplicates an
export and other batches stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.operators.exports import EDITORIAL_HEADERS, ENDPOINT_HEADERS
from listkeeper.sinks.files import CSV_OPTIONS

PARTITIONS = ("app_id", "batch")


def _write(rows: DataFrame, headers, root: str) -> None:
    out = rows.select(*[F.col(c).alias(h) for c, h in headers], "app_id",
                      F.col("include_id").alias("batch"))
    (out.write.options(**CSV_OPTIONS).option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(*PARTITIONS).csv(root))


def publish_endpoints(newsletter_rows: DataFrame, editorial_rows: DataFrame | None, root: str) -> None:
    """Write the newsletter batches (seven columns) and the editorial batch (four columns)."""
    _write(newsletter_rows, ENDPOINT_HEADERS, root)
    if editorial_rows is not None:
        _write(editorial_rows, EDITORIAL_HEADERS, root)


def read_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every published endpoint: export columns (snake_case) plus ``app_id`` and ``batch``."""
    file_cols = [f"`{c}` string" for c, _ in ENDPOINT_HEADERS]
    schema = ", ".join(file_cols + ["app_id string", "batch string"])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "true")
            .option("nullValue", "\u0000").csv(root))
