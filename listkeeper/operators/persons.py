"""One person behind several addresses: who a do-not-mail request really comes from.

Partners who share an address or a national id are taken for one person, also
along a chain of such records. Keys that many partners have, such as an
office's address, say nothing about the person and link nobody.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.functions.emails import normalize_email
from listkeeper.operators.links import connected_components
from listkeeper.operators.quality import national_id_problem
from listkeeper.session import shared_dir

MAX_HOLDERS = 3


def personal_keys(contacts: DataFrame, partners: DataFrame, max_holders: int = MAX_HOLDERS) -> DataFrame:
    """``partner`` and ``key``: every address and valid national id that at most ``max_holders`` partners have.

    Addresses are trimmed and lower-cased and contain an ``@``, which no national id does.
    """
    addresses = contacts.select(F.col("partner_id").alias("partner"), normalize_email("email").alias("key")).where(
        F.col("key").contains("@"))
    ids = partners.where(national_id_problem(F.col("national_id")) == "ok").select(
        F.col("id").alias("partner"), F.col("national_id").alias("key"))
    held = addresses.unionByName(ids).where("partner is not null").distinct()
    shared = held.groupBy("key").agg(F.count("*").alias("holders")).where(F.col("holders") > max_holders)
    return held.join(shared, "key", "left_anti").select("partner", "key")


def persons_of(held: DataFrame, requests: DataFrame) -> DataFrame:
    """Every address of each person who made a request, with the shortest chain of records to it.

    ``held`` comes from ``personal_keys``; ``requests`` has the addresses in
    ``email``, compared without outer spaces. Returns ``address``, ``person_id``
    (the person's smallest partner id), ``hops`` (partners on the chain, 0 for an
    address that made the request itself) and ``path`` (the request's address,
    partner, shared key, partner, ... down to the address; of equally short ones
    the first in order). The search goes out from the requests one partner at a
    time, so its cost follows the persons found, not the whole directory.
    """
    shared_dir(held.sparkSession)
    held = held.checkpoint()
    asked = requests.select(F.trim("email").alias("key")).where(F.col("key").contains("@")).distinct()
    front = held.select("key").distinct().join(asked, "key", "left_semi").select(
        "key", F.lit(0).alias("hops"), F.array("key").alias("path")).checkpoint()
    keys, partners = [front], []
    while not front.isEmpty():
        hops = len(keys)
        reached = held.join(front.select("key", "path"), "key").select(
            "partner", F.concat("path", F.array(F.col("partner").cast("string"))).alias("path"))
        for known in partners[-1:]:
            reached = reached.join(known.select("partner"), "partner", "left_anti")
        step = reached.groupBy("partner").agg(F.min("path").alias("path")).checkpoint()
        partners.append(step)
        found = held.join(step, "partner").select("key", F.concat("path", F.array("key")).alias("path"))
        found = found.join(front.select("key"), "key", "left_anti")
        front = found.groupBy("key").agg(F.min("path").alias("path")).select(
            "key", F.lit(hops).alias("hops"), "path").checkpoint()
        keys.append(front)
    owners = held.join(reduce(DataFrame.unionByName, partners).select("partner"), "partner") if partners else held.limit(0)
    links = owners.groupBy("key").agg(F.min("partner").alias("a"), F.collect_set("partner").alias("holders")).where(
        F.size("holders") > 1).select("a", F.explode("holders").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "partner")
    persons = owners.join(roots, "partner", "left").groupBy("key").agg(
        F.min(F.coalesce("root", "partner")).alias("person_id"))
    return (reduce(DataFrame.unionByName, keys).where(F.col("key").contains("@")).join(persons, "key")
            .select(F.col("key").alias("address"), "person_id", "hops", "path"))
