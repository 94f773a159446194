"""Strict loading of headed CSV files, as a bulk loader with zero tolerated errors.

Fields bind by position after one header line. A short row is padded with
nulls; a row with more fields than the schema fails the whole load before
anything is returned or written. Spark's permissive reader silently drops
surplus fields, so one spare column is read and checked. That check cannot
see an *empty* surplus field (``a@x.org,``), which the parser reads as null,
so files whose records fit on one line are also checked as text: quoted
sections are removed and the remaining delimiters counted; a quote that stays
open fails the load. Records spanning
lines (``multi_line=True``) get the spare-column check only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OVERFLOW = "_overflow"
# A null marker no CSV field can contain, so empty fields stay empty strings.
_NO_NULL = "\u0000"


class MalformedCsvError(ValueError):
    pass


def _check_lines(spark: SparkSession, path: str, width: int) -> None:
    """Raise on a line with surplus fields, or with a quote that is left open."""
    bare = spark.read.text(path).select(F.regexp_replace("value", '"[^"]*"', "").alias("bare"))
    faults = bare.where(F.contains("bare", F.lit('"')) | (F.size(F.split("bare", ",", -1)) > width)).take(1)
    if faults and '"' in faults[0]["bare"]:
        raise MalformedCsvError(f"{path}: a quoted field runs over the end of a line; load it with multi_line=True")
    if faults:
        raise MalformedCsvError(f"{path}: a row has more fields than the {width} expected")


def load_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read ``path`` (file, folder or glob) and cast to ``schema``; raise on overlong rows."""
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields]
                         + [StructField(OVERFLOW, StringType(), True)])
    raw = (
        spark.read.schema(as_text)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("nullValue", _NO_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    if not multi_line:
        _check_lines(spark, path, len(schema.fields))
    if not raw.where(F.col(OVERFLOW).isNotNull()).isEmpty():
        raise MalformedCsvError(f"{path}: a row has more fields than the {len(schema.fields)} expected")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
