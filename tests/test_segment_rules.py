"""Segment-table rules on small hand-built rows, plus properties of a whole refresh."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import df, segment
from table_rows import tables_dir
from listkeeper.operators.segments import (
    Admit,
    Latch,
    Mirror,
    OptIn,
    apply_steps,
    apply_suppression,
    daily_steps,
    flag_changes,
    flags_to_int,
)
from listkeeper.plans.segment_jobs import refreshed_extract
from listkeeper.sources.tables import SourceTables


def keys(spark, *emails):
    return spark.createDataFrame([(e,) for e in emails], "email string")


def by_email(frame):
    return {r.email: r for r in frame.collect()}


def daily(spark, segments, active=(), new=(), secondary=(), members=(), hb=(), dnc=(), unsub=(),
          first_run=False):
    sets = {"active_subscribers": keys(spark, *active), "new_subscribers": keys(spark, *new),
            "secondary_subscribers": keys(spark, *secondary), "members": keys(spark, *members),
            "hardbounce_ledger": keys(spark, *hb), "dnc_ledger": keys(spark, *dnc),
            "unsubscribe_ledger": keys(spark, *unsub)}
    return by_email(apply_steps(segments, sets, daily_steps(first_run=first_run)))


def test_long_standing_subscriber_keeps_opt_out(spark):
    segs = df(spark, "segments", [segment("old@x.org", optin=False)])
    assert daily(spark, segs, active=["old@x.org"])["old@x.org"].nl_optin is False
    assert daily(spark, segs, active=["old@x.org"], first_run=True)["old@x.org"].nl_optin is True


def test_joiner_is_opted_in(spark):
    segs = df(spark, "segments", [segment("new@x.org", optin=False)])
    assert daily(spark, segs, active=["new@x.org"], new=["new@x.org"])["new@x.org"].nl_optin is True


def test_unseen_subscriber_is_admitted_with_null_flag(spark):
    segs = df(spark, "segments", [])
    row = daily(spark, segs, active=["fresh@x.org"])["fresh@x.org"]
    assert row.nl_optin is None and row.nl_product_b is False and row.nl_members is False


def test_lapsed_subscriber_is_turned_off_and_kept(spark):
    segs = df(spark, "segments", [segment("gone@x.org", optin=True, product_b=True, members=True)])
    row = daily(spark, segs)["gone@x.org"]
    assert (row.nl_optin, row.nl_product_b, row.nl_members) == (False, False, False)


def test_member_admitted_late_misses_earlier_rules(spark):
    segs = df(spark, "segments", [])
    row = daily(spark, segs, members=["m@x.org"], secondary=["m@x.org"])["m@x.org"]
    assert row.nl_optin is None and row.nl_product_b is None and row.nl_members is True


def test_secondary_only_address_is_not_admitted(spark):
    segs = df(spark, "segments", [])
    assert daily(spark, segs, secondary=["p@x.org"]) == {}


def test_suppression_latches_and_never_clears(spark):
    segs = df(spark, "segments", [segment("a@x.org", hb=True, dnc=None), segment("b@x.org"),
                                  segment("c@x.org", hb=False, dnc=False)])
    got = by_email(apply_suppression(segs, keys(spark, "b@x.org", " c@x.org"), keys(spark, "c@x.org")))
    assert got["a@x.org"].hardbounce is True and got["a@x.org"].do_not_contact is None
    assert got["b@x.org"].hardbounce is True
    assert got["c@x.org"].hardbounce is False and got["c@x.org"].do_not_contact is True


def test_duplicate_ledger_entries_do_not_multiply_rows(spark):
    segs = df(spark, "segments", [segment("a@x.org")])
    out = apply_suppression(segs, keys(spark, "a@x.org", "a@x.org"), keys(spark, "a@x.org", "a@x.org"))
    assert out.count() == 1


def test_extra_columns_pass_through(spark):
    segs = df(spark, "segments", [segment("a@x.org")]).withColumn("nl_sports", F.lit(True))
    out = apply_steps(segs, {"a": keys(spark, "b@x.org")}, [Admit("a"), Mirror("nl_members", "a")])
    rows = by_email(out)
    assert out.columns[-1] == "nl_sports"
    assert rows["a@x.org"].nl_sports is True and rows["b@x.org"].nl_sports is None


def test_rules_on_a_new_flag_column_create_it(spark):
    segs = df(spark, "segments", [segment("a@x.org")])
    out = apply_steps(segs, {"e": keys(spark, "a@x.org"), "j": keys(spark)},
                      [OptIn("nl_new", "e", "j", everyone=True), Latch("hardbounce", ("j",))])
    assert by_email(out)["a@x.org"].nl_new is True


def test_flags_to_int_keeps_nulls(spark):
    segs = df(spark, "segments", [segment("a@x.org", optin=True, product_b=False)])
    row = flags_to_int(segs).collect()[0]
    assert (row.nl_optin, row.nl_product_b, row.nl_members) == (1, 0, None)


def test_flag_changes_counts_missing_rows_as_null(spark):
    before = df(spark, "segments", [segment("a@x.org", optin=True), segment("b@x.org", optin=True)])
    after = df(spark, "segments", [segment("a@x.org", optin=True), segment("c@x.org", optin=True)])
    got = {r.flag: (r.joined, r.left, r.kept) for r in flag_changes(before, after).collect()}
    assert got["nl_optin"] == (1, 1, 1)
    assert got["hardbounce"] == (0, 0, 0)


flag = st.sampled_from([True, False, None])
addr = st.sampled_from([f"u{i}@x.org" for i in range(8)])


@settings(max_examples=15, deadline=None)
@given(prior=st.dictionaries(addr, st.tuples(flag, flag, flag, flag, flag), max_size=6),
       active=st.sets(addr), members=st.sets(addr), hb=st.sets(addr))
def test_refresh_properties(spark, prior, active, members, hb):
    rows = [segment(e, *v) for e, v in prior.items()]
    segs = df(spark, "segments", rows)
    got = daily(spark, segs, active=sorted(active), members=sorted(members), hb=sorted(hb))
    assert set(prior) <= set(got)                      # no address disappears
    assert set(got) == set(prior) | active | members   # only audiences are admitted
    for e, v in prior.items():
        if v[3] is True:
            assert got[e].hardbounce is True           # latched flags never clear
    for e in hb & set(got):
        assert got[e].hardbounce is True


def test_refresh_keeps_one_row_per_address_and_every_prior_row(spark):
    folder = tables_dir("sf0.01")
    prior = SourceTables(spark, folder).segments
    after = refreshed_extract(spark, folder)
    assert after.count() == after.select("email").distinct().count()
    assert prior.join(after, "email", "left_anti").count() == 0
    latched = prior.where("hardbounce").join(after.where("hardbounce"), "email", "left_anti")
    assert latched.count() == 0


def test_refresh_is_the_same_whatever_the_partitioning(spark):
    folder = tables_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = sorted(map(tuple, refreshed_extract(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(map(tuple, refreshed_extract(spark, folder).collect()), key=str)
    assert few == many


def test_null_suppression_flags_do_not_suppress(spark):
    from listkeeper.config import DEFAULT_CATALOG
    from listkeeper.operators.exports import newsletter_audience
    segs = df(spark, "segments", [segment("a@x.org", optin=True), segment("b@x.org", optin=True, hb=True),
                                  segment("c@x.org", optin=None, members=True, dnc=False),
                                  segment("d@x.org", optin=True, dnc=True)])
    got = sorted((r.newsletter, r.email) for r in newsletter_audience(segs, DEFAULT_CATALOG).collect())
    assert got == [("Daily Digest", "a@x.org"), ("Members Club", "c@x.org")]
