"""Set laws between the jobs' results at sf0.01."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from table_rows import tables_dir
from listkeeper.plans import audience_jobs as A, ledger_jobs as L, quality_jobs as Q


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def subset(a, b) -> bool:
    return a.subtract(b).count() == 0


def test_subscriber_laws(spark):
    folder = tables_dir("sf0.01")
    active = A.active_subscribers(spark, folder)
    assert subset(A.new_subscribers(spark, folder), active)
    assert subset(A.active_subscribers_normalized_match(spark, folder), active)
    assert subset(A.new_secondary_subscribers(spark, folder), A.secondary_subscribers(spark, folder))
    blocked = A.blocked_in_subscribers(spark, folder)
    assert same(blocked, active.subtract(A.active_subscribers_normalized_match(spark, folder)))
    yesterday = A.new_subscribers_since(spark, folder, since=date(2024, 1, 30))
    assert same(yesterday, A.new_subscribers(spark, folder))
    assert subset(A.new_subscribers(spark, folder), A.new_subscribers_since(spark, folder))


def test_member_branch_laws(spark):
    branches = A.member_branches(spark, tables_dir("sf0.01"))
    rows = branches.collect()
    assert rows and all(r.in_holders or r.in_beneficiaries or r.in_payers for r in rows)
    assert not any(r.in_holders and r.in_beneficiaries for r in rows)
    assert branches.count() == branches.select("national_id").distinct().count()


def test_quarantine_partitions_the_contacts(spark):
    folder = tables_dir("sf0.01")
    split = Q.contact_quarantine_job(spark, folder)
    ids = spark.read.parquet(f"{folder}/contacts.parquet").select("contact_id").distinct()
    assert split.count() == ids.count()
    assert split.where(F.col("quarantined") & F.col("reason").isNull()).count() == 0
    assert split.where(~F.col("quarantined") & F.col("reason").isNotNull()).count() == 0


def test_ledger_laws(spark):
    folder = tables_dir("sf0.01")
    prior = spark.read.parquet(f"{folder}/suppression_ledgers.parquet")
    for name, job in (("unsubscribe", L.unsubscribe_ledger_update),
                      ("hardbounce", L.hardbounce_ledger_update), ("dnc", L.dnc_ledger_update)):
        after = job(spark, folder)
        assert after.count() == after.select("email").distinct().count()
        before = prior.where(F.col("ledger") == name).select("email")
        assert subset(before, after.select("email"))
        assert same(before, after.where(~F.col("is_new")).select("email"))
