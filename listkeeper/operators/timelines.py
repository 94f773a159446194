"""Subscriptions over time: who subscribed when, how many did each day, and who left."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listkeeper.config import Codes
from listkeeper.functions.emails import normalize_email
from listkeeper.operators.predicates import confirmed_header, distinct_keys, is_person, usable_contact


def merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``first`` and ``last`` of each longest run of days that the periods of one key cover.

    ``periods`` has inclusive days ``first`` and ``last``; periods that overlap
    or follow each other without a gap are one. Of the periods that start on one
    day only the longest counts, so a key has at most one row a day to sort.
    """
    longest = periods.where(F.col("first") <= F.col("last")).groupBy(*keys, "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = longest.withColumn("_until", F.max("last").over(before)).withColumn(
        "_starts", F.coalesce(F.col("first") > F.date_add("_until", 1), F.lit(True)))
    upto = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (starts.withColumn("_run", F.count_if("_starts").over(upto)).groupBy(*keys, "_run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run"))


def subscription_periods(lines: DataFrame, headers: DataFrame, products: dict[str, str],
                         codes: Codes = Codes()) -> DataFrame:
    """``product, partner_id, first, last``: the days on which each line of a confirmed contract is live.

    ``products`` maps a name to a LIKE pattern; a bundle counts for every
    pattern that it matches. A line is live from the day after ``valid_from``.
    """
    names = F.array_compact(F.array(*[F.when(F.col("product").like(p), F.lit(n)) for n, p in products.items()]))
    live = lines.where("partner_id is not null and valid_from < valid_to").select(
        "header_id", "partner_id", F.date_add("valid_from", 1).alias("first"), F.col("valid_to").alias("last"),
        F.explode(names).alias("product"))
    return live.join(distinct_keys(headers.where(confirmed_header(codes)), "id", "header_id"), "header_id",
                     "left_semi").drop("header_id")


def subscribers_by_day(periods: DataFrame, products: list[str], first: date, last: date) -> DataFrame:
    """``product, day, live, joined, left`` for every day, also those on which nothing happened.

    Each subscriber adds one at the start of a merged period and takes one off
    after its end; the running total is the number of subscribers. Only one row
    per product and day is ever sorted.
    """
    runs = merged_periods(periods, ["product", "partner_id"])
    steps = runs.select("product", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("left")))).alias("step"))
    changes = steps.select("product", "step.*").groupBy("product", "day").agg(
        F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    spark = periods.sparkSession
    days = spark.createDataFrame([(p,) for p in products], "product string").select(
        "product", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    upto = Window.partitionBy("product").orderBy("day")
    counted = days.join(changes, ["product", "day"], "full").fillna(0, ["joined", "left"]).withColumn(
        "live", F.sum(F.col("joined") - F.col("left")).over(upto))
    return counted.where(F.col("day").between(F.lit(first), F.lit(last))).select("product", "day", "live", "joined", "left")


def former_subscribers(periods: DataFrame, partners: DataFrame, contacts: DataFrame, barred: DataFrame,
                       today: date, codes: Codes = Codes()) -> DataFrame:
    """``email, last_day, days`` of addresses whose subscriptions all ended before ``today``.

    An address subscribes while any of its partners does; days that several
    lines cover count once. Addresses in ``barred`` (column ``email``), trimmed
    and lower-cased, are left out.
    """
    persons = distinct_keys(partners.where(is_person(codes)), "id", "partner_id")
    addresses = contacts.where(usable_contact(codes)).select(
        "partner_id", normalize_email("email").alias("email")).distinct().join(persons, "partner_id", "left_semi")
    runs = merged_periods(periods.join(addresses, "partner_id").select("email", "first", "last"), ["email"])
    length = F.datediff("last", "first") + 1
    ended = runs.groupBy("email").agg(F.max("last").alias("last_day"), F.sum(length).cast("long").alias("days")).where(
        F.col("last_day") < F.lit(today))
    return ended.join(distinct_keys(barred, normalize_email("email"), "email"), "email", "left_anti").select(
        "email", "last_day", "days")
