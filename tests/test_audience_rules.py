"""Audience rules on small hand-built rows, one behaviour per test."""

from __future__ import annotations

from datetime import date, datetime

from builders import RUN_DAY, contact, df, header, line
from listkeeper.operators import audiences as aud
from listkeeper.operators.predicates import exclude_keys


def emails(frame):
    return sorted(r[0] for r in frame.collect())


def one_subscriber_world(spark, email_rows, blocks=()):
    partners = df(spark, "partners", [(1, "11111111-1", "N")])
    contacts = df(spark, "contacts", email_rows)
    headers = df(spark, "headers", [header(10, 1)])
    lines = df(spark, "lines", [line(100, 10, 1, "PLAN DIGITAL MONTHLY")])
    return contacts, partners, lines, headers, df(spark, "blocks", [(b,) for b in blocks])


def active(spark, rows, blocks=(), match="raw"):
    c, p, l, h, b = one_subscriber_world(spark, rows, blocks)
    return emails(aud.subscribers(c, p, l, h, "%DIGITAL%", blocks=b, match=match))


def test_case_variants_collapse(spark):
    rows = [contact(1, 1, "A@x.org"), contact(2, 1, "a@x.org"), contact(3, 1, "a@x.org")]
    assert active(spark, rows) == ["a@x.org"]


def test_unusable_addresses_are_in_no_audience(spark):
    rows = [contact(1, 1, ""), contact(2, 1, None), contact(3, 1, "no-at-sign")]
    assert active(spark, rows) == []


def test_codes_compare_exactly(spark):
    rows = [contact(1, 1, "a@x.org", active="y"), contact(2, 1, "b@x.org", kind="3"),
            contact(3, 1, "c@x.org", default="N")]
    assert active(spark, rows) == []


def test_leading_space_and_comma_reach_subscribers_not_members(spark):
    rows = [contact(1, 1, " pad@x.org", nid="11111111-1"), contact(2, 1, "c@x.org,d@x.org", nid="11111111-1")]
    c, p, l, h, b = one_subscriber_world(spark, rows)
    assert emails(aud.subscribers(c, p, l, h, "%DIGITAL%", blocks=b)) == ["c@x.org,d@x.org", "pad@x.org"]
    ids = spark.createDataFrame([("11111111-1",)], "national_id string")
    segs = df(spark, "segments", [])
    assert emails(aud.members(c, ids, b, segs)) == []


def test_raw_block_misses_case_variant_but_normalized_match_catches_it(spark):
    rows = [contact(1, 1, "A@x.org")]
    assert active(spark, rows, blocks=["a@x.org"]) == ["a@x.org"]
    assert active(spark, rows, blocks=["a@x.org"], match="normalized") == []


def test_null_in_block_list_is_ignored_unless_null_aware(spark):
    rows = [contact(1, 1, "a@x.org")]
    assert active(spark, rows, blocks=[None]) == ["a@x.org"]
    contacts = df(spark, "contacts", rows).select("contact_id", "email")
    blocks = df(spark, "blocks", [(None,), ("z@x.org",)])
    assert exclude_keys(contacts, "email", blocks, null_aware=True).count() == 0
    assert exclude_keys(contacts, "email", df(spark, "blocks", [("z@x.org",)]), null_aware=True).count() == 1


def test_null_sub_type_does_not_qualify(spark):
    partners = df(spark, "partners", [(1, "11111111-1", "N")])
    contacts = df(spark, "contacts", [contact(1, 1, "a@x.org")])
    headers = df(spark, "headers", [header(10, 1, sub_type=None)])
    lines = df(spark, "lines", [line(100, 10, 1, "PLAN DIGITAL")])
    assert emails(aud.subscribers(contacts, partners, lines, headers, "%DIGITAL%")) == []


def test_live_line_bounds(spark):
    headers = df(spark, "headers", [header(10, 1)])
    lines = df(spark, "lines", [
        line(1, 10, 1, "PLAN DIGITAL", start=RUN_DAY),                   # starts today: not live
        line(2, 10, 1, "PLAN DIGITAL", start=date(2024, 1, 1), end=RUN_DAY),  # ends today: live
        line(3, 10, 1, "PLAN DIGITAL", end=None),                         # open end: not live
        line(4, 10, 1, "PLAN DIGITAL", start=RUN_DAY, end=date(2024, 1, 1)),  # reversed: not live
    ])
    live = aud.live_lines(lines, headers, "%DIGITAL%", RUN_DAY)
    assert sorted(r.line_id for r in live.collect()) == [2]


def test_beneficiary_with_own_live_line_is_not_a_beneficiary(spark):
    partners = df(spark, "partners", [(1, "H-1", "N"), (2, "B-2", "N"), (3, "B-3", "N")])
    headers = df(spark, "headers", [header(10, 1), header(20, 2)])
    lines = df(spark, "lines", [line(1, 10, 1, "PLAN DIGITAL", nid="H-1"),
                                line(2, 20, 2, "PLAN DIGITAL", nid="B-2")])
    relations = df(spark, "relations", [("H-1", "B-2", "Y"), ("H-1", "B-3", "Y"), ("H-1", "B-3", "Y"),
                                        ("H-1", None, "Y"), ("H-1", "B-9", "N")])
    got = aud.beneficiaries(relations, partners, lines, headers, "%DIGITAL%", RUN_DAY)
    assert [r.national_id for r in got.collect()] == ["B-3"]


def test_payer_of_a_print_line_only_is_a_payer(spark):
    partners = df(spark, "partners", [(1, "S-1", "N"), (2, "P-2", "M"), (3, "R RESERVED", "N")])
    headers = df(spark, "headers", [header(10, 2), header(11, 3)])
    lines = df(spark, "lines", [line(1, 10, 1, "PLAN PRINT WEEKEND"), line(2, 11, 1, "PLAN PRINT")])
    got = aud.payers(partners, lines, headers, ("%DIGITAL%", "%PRINT%"), RUN_DAY)
    assert [r.national_id for r in got.collect()] == ["P-2"]


def test_benefit_opt_out_needs_flag_false_and_a_date(spark):
    rows = [contact(1, 1, "a@x.org", nid="N-1"), contact(2, 1, "b@x.org", nid="N-1"),
            contact(3, 1, "c@x.org", nid="N-1")]
    c = df(spark, "contacts", rows)
    ids = spark.createDataFrame([("N-1",)], "national_id string")
    segs = df(spark, "segments", [("a@x.org", None, None, None, None, None, False, None),
                                  ("b@x.org", None, None, None, None, None, False, date(2023, 1, 1)),
                                  ("c@x.org", None, None, None, None, None, True, date(2023, 1, 1))])
    got = aud.members(c, ids, df(spark, "blocks", []), segs)
    assert emails(got) == ["a@x.org", "c@x.org"]


def test_new_subscriber_needs_the_same_header(spark):
    partners = df(spark, "partners", [(1, "N-1", "N")])
    contacts = df(spark, "contacts", [contact(1, 1, "a@x.org")])
    # header 10 is activated yesterday but only carries a print line; 11 carries digital
    headers = df(spark, "headers", [header(10, 1, activated=datetime(2024, 1, 30, 9)),
                                    header(11, 1, activated=datetime(2023, 5, 1))])
    lines = df(spark, "lines", [line(1, 10, 1, "PLAN PRINT"), line(2, 11, 1, "PLAN DIGITAL")])
    y = date(2024, 1, 30)
    got = aud.subscribers(contacts, partners, lines, headers, "%DIGITAL%", activated_between=(y, y))
    assert emails(got) == []
