"""Per-newsletter endpoint exports and the campaign segments that select them.

Every export row carries an ``include_id``: the MD5 of the run's UTC second
followed by the list name. A campaign segment is defined as "endpoints of my
app whose include_id is X", so publishing a new batch and repointing the
segment retires the previous batch without deleting anything.

The catalog of newsletters is configuration (a handful of entries), so the
per-newsletter fan-out is an ``explode`` over a literal array inside one
narrow projection of the segment table: no join and no shuffle, and one pass
serves every newsletter.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import (
    EDITORIAL_SEGMENT_NAME,
    TEST_SEGMENT_PREFIX,
    Banners,
    Newsletter,
    RunContext,
)
from listkeeper.functions.emails import batch_id, email_md5, segment_name
from listkeeper.operators.predicates import mark_membership

# Export header of each endpoint column, in file order.
ENDPOINT_HEADERS = (
    ("channel_type", "ChannelType"),
    ("address", "Address"),
    ("md5", "Attributes.md5"),
    ("include_id", "Attributes.includeId"),
    ("newsletter_attribute", "Attributes.newsletter"),
    ("user_type_img", "Attributes.tipo_usuario_img"),
    ("user_type_url", "Attributes.tipo_usuario_url"),
)
EDITORIAL_HEADERS = ENDPOINT_HEADERS[:4]


def newsletter_audience(segments: DataFrame, catalog: Sequence[Newsletter]) -> DataFrame:
    """``newsletter, app_id, attribute, email`` for every flag set and no suppression set.

    A missing (null) suppression flag does not suppress. An empty catalog has no audience.
    """
    if not catalog:
        return segments.sparkSession.createDataFrame(
            [], "newsletter string, app_id string, attribute string, email string")
    entries = F.array(*[
        F.struct(F.lit(n.name).alias("newsletter"), F.lit(n.app_id).alias("app_id"),
                 F.lit(n.attribute).alias("attribute"),
                 F.col(n.flag).eqNullSafe(True).alias("on"))
        for n in catalog
    ])
    clear = ~F.col("hardbounce").eqNullSafe(True) & ~F.col("do_not_contact").eqNullSafe(True)
    return (
        segments.where(clear)
        .select("email", F.explode(F.filter(entries, lambda e: e["on"])).alias("_n"))
        .select("_n.newsletter", "_n.app_id", "_n.attribute", "email")
    )


def newsletter_endpoints(segments: DataFrame, subscribers: DataFrame,
                         catalog: Sequence[Newsletter], run: RunContext,
                         banners: Banners = Banners()) -> DataFrame:
    """Endpoint rows of every newsletter; the banner depends on being an active subscriber."""
    rows = mark_membership(newsletter_audience(segments, catalog), "email", subscribers, "_sub")
    sub = F.col("_sub")
    return rows.select(
        "newsletter",
        "app_id",
        F.lit("EMAIL").alias("channel_type"),
        F.col("email").alias("address"),
        email_md5("email").alias("md5"),
        batch_id(run.utc_text, F.col("newsletter")).alias("include_id"),
        F.col("attribute").alias("newsletter_attribute"),
        F.when(sub, F.lit(banners.subscriber_img)).otherwise(F.lit(banners.registered_img))
        .alias("user_type_img"),
        F.when(sub, F.lit(banners.subscriber_url)).otherwise(F.lit(banners.registered_url))
        .alias("user_type_url"),
    )


def editorial_endpoints(subscribers: DataFrame, run: RunContext, editorial: Newsletter,
                        segments: DataFrame | None = None) -> DataFrame:
    """Every active subscriber in the editorial batch.

    Segment flags are ignored unless ``segments`` is given: then addresses
    flagged hard-bounced or do-not-contact there are left out.
    """
    if segments is not None:
        flagged = segments.where(F.col("hardbounce").eqNullSafe(True)
                                 | F.col("do_not_contact").eqNullSafe(True)).select("email").distinct()
        subscribers = subscribers.join(flagged, "email", "left_anti")
    return subscribers.select(
        F.lit(editorial.name).alias("newsletter"),
        F.lit(editorial.app_id).alias("app_id"),
        F.lit("EMAIL").alias("channel_type"),
        F.col("email").alias("address"),
        email_md5("email").alias("md5"),
        batch_id(run.utc_text, F.lit(editorial.name)).alias("include_id"),
    )


def segment_definitions(spark: SparkSession, catalog: Sequence[Newsletter], editorial: Newsletter,
                        run: RunContext, test: bool = False) -> DataFrame:
    """One definition per campaign segment: the batch id it selects and its title.

    Built from configuration only (one row per newsletter), so it is small by
    construction.
    """
    rows = [(n.app_id, n.segment_id, n.name, n.name) for n in catalog]
    rows.append((editorial.app_id, editorial.segment_id, editorial.name, EDITORIAL_SEGMENT_NAME))
    df = spark.createDataFrame(rows, "app_id string, segment_id string, batch string, title string")
    return df.select(
        "app_id", "segment_id",
        batch_id(run.utc_text, F.col("batch")).alias("include_id"),
        segment_name(run.utc_date_text, F.col("title"), test, TEST_SEGMENT_PREFIX).alias("name"),
    )


def resolve_segments(endpoints: DataFrame, definitions: DataFrame) -> DataFrame:
    """Members of each segment: the app's endpoints carrying the segment's current batch id.

    Endpoints of earlier batches simply find no definition.
    """
    defs = definitions.select("app_id", "segment_id", "include_id")
    return endpoints.join(defs, ["app_id", "include_id"], "inner").select(
        "app_id", "segment_id", F.col("address").alias("Address"))


def export_sizes(endpoints: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Rows exported per batch name; batches with no row report 0."""
    counts = endpoints.groupBy(F.col("newsletter").alias("batch")).agg(F.count(F.lit(1)).alias("rows"))
    names = endpoints.sparkSession.createDataFrame([(b,) for b in batches], "batch string")
    return names.join(counts, "batch", "left").select(
        "batch", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
