"""Audiences derived from the subscription tables.

Each audience is a distinct one-column key set (``email`` or ``national_id``).
Joins are written as semi- and anti-joins against distinct keys instead of a
fan-out join followed by a de-duplication, so no intermediate result grows
with the number of lines per partner.

Two definitions of "holding a product" coexist on purpose:

* subscribers test the contract ``status`` and ignore validity dates;
* members (holders, beneficiaries, payers) test validity dates on the run
  day and ignore ``status``.

Audiences of several days can be worked out together: given their days instead
of one, the live lines and all that derives from them say for each key on which
days it holds (see ``predicates.DAYS``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.config import Codes, Products, RunContext
from listkeeper.functions.emails import normalize_email
from listkeeper.operators.predicates import (
    DAYS,
    clean_member_contact,
    confirmed_header,
    days_of,
    days_when,
    distinct_keys,
    drop_keys,
    exclude_keys,
    is_person,
    keep_keys,
    like_any,
    on_day,
    on_days,
    usable_contact,
    valid_on,
)


def usable_contacts(contacts: DataFrame, codes: Codes = Codes()) -> DataFrame:
    """Contacts usable for e-mail, repeated rows kept, columns unchanged."""
    return contacts.where(usable_contact(codes))


def live_lines(lines: DataFrame, headers: DataFrame, patterns: str | tuple[str, ...],
               as_of: date | Sequence[date], codes: Codes = Codes()) -> DataFrame:
    """Lines of a product live on ``as_of`` on a confirmed, non-excluded contract.

    With several days, lines live on any of them and on which. Contract
    ``status`` is not tested here.
    """
    ok_headers = distinct_keys(headers.where(confirmed_header(codes)), "id", "header_id")
    candidate = lines.where(like_any(F.col("product"), patterns))
    if isinstance(as_of, date):
        candidate = candidate.where(valid_on(as_of))
    else:
        candidate = candidate.withColumn(DAYS, days_when(valid_on, as_of)).where(F.col(DAYS) != 0)
    return candidate.join(ok_headers, "header_id", "left_semi")


def holding_persons(partners: DataFrame, lines: DataFrame, headers: DataFrame, pattern: str,
                    codes: Codes = Codes()) -> DataFrame:
    """``partner_id`` of every person with a line of ``pattern`` on an active contract."""
    active = confirmed_header(codes) & (F.col("status") == codes.active_status)
    held = lines.where(F.col("product").like(pattern)).join(
        distinct_keys(headers.where(active), "id", "header_id"), "header_id", "left_semi")
    return distinct_keys(partners.where(is_person(codes)), "id", "partner_id").join(
        distinct_keys(held, "partner_id", "partner_id"), "partner_id", "left_semi")


def unreachable_subscribers(contacts: DataFrame, partners: DataFrame, lines: DataFrame, headers: DataFrame,
                            pattern: str, blocks: DataFrame, codes: Codes = Codes()) -> DataFrame:
    """Subscribers that no newsletter can reach: ``partner_id`` and the first ``reason`` that applies.

    ``no_contact``: no contact at all; ``no_address``: none holds an ``@``;
    ``not_usable``: none is an active default e-mail contact; ``blocked``: every
    usable address is listed in ``blocks`` as stored.
    """
    usable = F.coalesce(usable_contact(codes), F.lit(False))
    listed = distinct_keys(blocks, "email", "email").withColumn("_listed", F.lit(True))
    reach = (contacts.select("partner_id", "email", usable.alias("_usable"))
             .join(listed, "email", "left").groupBy("partner_id").agg(
                 F.bool_or(F.coalesce(F.col("email").contains("@"), F.lit(False))).alias("_address"),
                 F.bool_or("_usable").alias("_usable"),
                 F.bool_or(F.col("_usable") & F.col("_listed").isNull()).alias("_free")))
    reason = (F.when(F.col("_address").isNull(), "no_contact").when(~F.col("_address"), "no_address")
              .when(~F.col("_usable"), "not_usable").when(~F.col("_free"), "blocked"))
    return (holding_persons(partners, lines, headers, pattern, codes).join(reach, "partner_id", "left")
            .select("partner_id", reason.alias("reason")).where(F.col("reason").isNotNull()))


def subscribers(contacts: DataFrame, partners: DataFrame, lines: DataFrame, headers: DataFrame,
                pattern: str, codes: Codes = Codes(), *, blocks: DataFrame | None = None,
                match: str = "raw", activated_between: tuple[date, date] | None = None,
                line_starts_on: date | None = None) -> DataFrame:
    """Normalised addresses of person contacts holding ``pattern`` on an active contract.

    A contact qualifies when its partner is a person and holds a line of the
    product on a confirmed, active, non-excluded contract; extra tests on the
    contract's activation day (``activated_between``) or the line's start day
    (``line_starts_on``) apply to that same line and contract.

    ``blocks`` (a one-column ``email`` key set, nulls ignored) removes contacts
    whose *raw* address is listed (``match="raw"``), or whose normalised address
    equals a normalised listed one (``match="normalized"``).
    """
    header_ok = confirmed_header(codes) & (F.col("status") == codes.active_status)
    if activated_between is not None:
        header_ok = header_ok & on_days("activated_on", *activated_between)
    ok_headers = distinct_keys(headers.where(header_ok), "id", "header_id")

    line_ok = F.col("product").like(pattern)
    if line_starts_on is not None:
        line_ok = line_ok & (F.col("valid_from") == F.lit(line_starts_on))
    held = lines.where(line_ok)
    held = held.join(ok_headers, "header_id", "left_semi")
    holding = distinct_keys(held, "partner_id", "partner_id")
    persons = distinct_keys(partners.where(is_person(codes)), "id", "partner_id")

    usable = contacts.where(usable_contact(codes)).select("partner_id", "email")
    found = usable.join(persons, "partner_id", "left_semi").join(holding, "partner_id", "left_semi")
    if blocks is None:
        return found.select(normalize_email("email").alias("email")).distinct()
    if match == "raw":
        kept = exclude_keys(found, "email", blocks)
        return kept.select(normalize_email("email").alias("email")).distinct()
    if match == "normalized":
        normed = found.select(normalize_email("email").alias("email"))
        listed = blocks.select(normalize_email("email").alias("email"))
        return exclude_keys(normed, "email", listed).distinct()
    raise ValueError(f"unknown match mode {match!r}")


def subscriber_facts(contacts: DataFrame, partners: DataFrame, lines: DataFrame,
                     headers: DataFrame, products: Products, yesterday: date | Sequence[date],
                     blocks: DataFrame, codes: Codes = Codes()) -> DataFrame:
    """Every subscriber audience in one pass: one row per normalised address with flags.

    ``active`` / ``new``: the primary product on an active confirmed contract
    (``new``: that contract activated ``yesterday``), minus contacts whose raw
    address is listed; ``active_normalized_match`` compares the listing on
    normalised addresses instead. ``secondary`` / ``new_secondary``: the
    secondary product (``new_secondary``: that line starting ``yesterday``),
    without block lists.

    With several days as ``yesterday``, ``new`` and ``new_secondary`` hold one bit
    for each of them; the other flags don't depend on the day.

    Contacts, lines and contracts are each read and shuffled once for all five
    audiences: lines are joined to their qualifying contract, folded to one
    row of flags per partner, and joined to the usable contacts by partner.
    """
    days = (yesterday,) if isinstance(yesterday, date) else yesterday
    none = F.lit(0).cast("long")
    is_a = F.col("product").like(products.primary)
    is_b = F.col("product").like(products.secondary)
    ok_headers = headers.where(confirmed_header(codes) & (F.col("status") == codes.active_status)).select(
        F.col("id").alias("header_id"), days_when(lambda day: on_day("activated_on", day), days).alias("_act_y"))
    held = lines.where(is_a | is_b).select(
        "header_id", "partner_id", is_a.alias("_a"), is_b.alias("_b"),
        days_when(lambda day: F.col("valid_from") == F.lit(day), days).alias("_start_y"),
    ).join(ok_headers, "header_id")
    per_partner = held.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.bool_or("_a").alias("_a"),
        F.bit_or(F.when(F.col("_a"), F.col("_act_y")).otherwise(none)).alias("_a_new"),
        F.bool_or("_b").alias("_b"),
        F.bit_or(F.when(F.col("_b"), F.col("_start_y")).otherwise(none)).alias("_b_new"),
    )
    persons = distinct_keys(partners.where(is_person(codes)), "id", "partner_id")
    usable = (contacts.where(usable_contact(codes)).select("partner_id", "email")
              .join(persons, "partner_id", "left_semi")
              .join(per_partner, "partner_id"))
    raw_listed = distinct_keys(blocks, "email", "email").withColumn("_raw_listed", F.lit(True))
    norm_listed = distinct_keys(blocks, normalize_email("email"), "_norm").withColumn(
        "_norm_listed", F.lit(True))
    marked = (usable.join(raw_listed, "email", "left")
              .withColumn("_norm", normalize_email("email"))
              .join(norm_listed, "_norm", "left"))
    raw_ok = F.col("_raw_listed").isNull()
    norm_ok = F.col("_norm_listed").isNull()
    facts = marked.groupBy(F.col("_norm").alias("email")).agg(
        F.bool_or(F.col("_a") & raw_ok).alias("active"),
        F.bool_or(F.col("_a") & norm_ok).alias("active_normalized_match"),
        F.bit_or(F.when(raw_ok, F.col("_a_new")).otherwise(none)).alias("new"),
        F.bool_or("_b").alias("secondary"),
        F.bit_or("_b_new").alias("new_secondary"),
    )
    if isinstance(yesterday, date):
        return facts.withColumns({c: F.col(c) != 0 for c in ("new", "new_secondary")})
    return facts


def holders(partners: DataFrame, lines: DataFrame, headers: DataFrame, pattern: str,
            as_of: date, codes: Codes = Codes(), *, live: DataFrame | None = None) -> DataFrame:
    """National ids (as stored, without '@') of persons with a live line of ``pattern``.

    ``live`` may pass those live lines in, already computed.
    """
    if live is None:
        live = live_lines(lines, headers, pattern, as_of, codes)
    live = distinct_keys(live, "partner_id", "id")
    people = partners.where(
        is_person(codes) & F.col("national_id").isNotNull() & ~F.col("national_id").contains("@")
    )
    return distinct_keys(keep_keys(people, "id", live), "national_id", "national_id")


def beneficiaries(relations: DataFrame, partners: DataFrame, lines: DataFrame,
                  headers: DataFrame, pattern: str, as_of: date,
                  codes: Codes = Codes(), *, live: DataFrame | None = None) -> DataFrame:
    """Related persons marked beneficiary of a live holder, holding no live line themselves.

    Holders and related parties are matched by national id as text; null ids
    in the live set are ignored.
    """
    if live is None:
        live = live_lines(lines, headers, pattern, as_of, codes)
    live_holder = distinct_keys(live, "national_id", "holder_national_id")
    live_related = distinct_keys(live, "national_id", "related_national_id")
    person_related = distinct_keys(partners.where(is_person(codes)), "national_id",
                                   "related_national_id")
    edges = relations.where(
        (F.col("is_beneficiary") == codes.beneficiary) & F.col("related_national_id").isNotNull()
    ).select("holder_national_id", "related_national_id")
    of_holders = keep_keys(edges, "holder_national_id", live_holder)
    found = keep_keys(drop_keys(of_holders, "related_national_id", live_related), "related_national_id", person_related)
    return distinct_keys(found, "related_national_id", "national_id")


def payers(partners: DataFrame, lines: DataFrame, headers: DataFrame,
           patterns: tuple[str, ...], as_of: date, codes: Codes = Codes(), *,
           live: DataFrame | None = None) -> DataFrame:
    """National ids of persons paying for a contract with a live line of any pattern.

    The id must be present, contain no space and not carry the reserved marker.
    """
    if live is None:
        live = live_lines(lines, headers, patterns, as_of, codes)
    live_headers = distinct_keys(live, "header_id", "id")
    paying = keep_keys(headers, "id", live_headers)
    payer_ids = distinct_keys(paying, "payer_id", "id")
    nid = F.col("national_id")
    people = partners.where(
        is_person(codes) & nid.isNotNull() & ~nid.contains(" ") & ~nid.contains(codes.reserved_marker)
    )
    return distinct_keys(keep_keys(people, "id", payer_ids), "national_id", "national_id")


def member_branches(holder_ids: DataFrame, beneficiary_ids: DataFrame,
                    payer_ids: DataFrame) -> DataFrame:
    """Which member branches each national id qualifies through (one aggregation).

    Over several days: on any of them.
    """
    days = days_of(holder_ids)
    tagged = reduce(
        DataFrame.unionByName,
        [
            holder_ids.select("national_id", F.lit("h").alias("_branch"), *days),
            beneficiary_ids.select("national_id", F.lit("b").alias("_branch"), *days),
            payer_ids.select("national_id", F.lit("p").alias("_branch"), *days),
        ],
    )
    return tagged.groupBy("national_id").agg(
        F.bool_or(F.col("_branch") == "h").alias("in_holders"),
        F.bool_or(F.col("_branch") == "b").alias("in_beneficiaries"),
        F.bool_or(F.col("_branch") == "p").alias("in_payers"),
        *[F.bit_or(c).alias(c) for c in days],
    )


def benefit_opt_outs(segments: DataFrame) -> DataFrame:
    """Addresses that turned their member benefit off (flag false and a date set)."""
    return segments.where(
        (F.col("benefit_active") == F.lit(False)) & F.col("benefit_date").isNotNull()
    ).select("email")


def members(contacts: DataFrame, member_ids: DataFrame, blocks: DataFrame,
            prior_segments: DataFrame | None, codes: Codes = Codes()) -> DataFrame:
    """Member-club addresses; those who opted out too if ``prior_segments`` is None.

    Clean contacts (raw address with '@', no space, no comma) whose national id
    is a holder, beneficiary or payer; normalised, minus listed addresses and
    benefit opt-outs of the *prior* segment table, compared exactly.
    """
    ids = distinct_keys(member_ids, "national_id", "national_id")
    clean = contacts.where(clean_member_contact(codes)).select("national_id", "email")
    found = keep_keys(clean, "national_id", ids)
    normed = found.select(normalize_email("email").alias("email"), *days_of(found))
    excluded = blocks.select("email")
    if prior_segments is not None:
        excluded = excluded.unionByName(benefit_opt_outs(prior_segments))
    return distinct_keys(exclude_keys(normed, "email", excluded), "email", "email")


@dataclass
class Audiences:
    """All audiences of one run over one extract, each built once and reused."""

    contacts: DataFrame
    partners: DataFrame
    lines: DataFrame
    headers: DataFrame
    relations: DataFrame
    blocks: DataFrame
    prior_segments: DataFrame
    run: RunContext
    codes: Codes = Codes()
    products: Products = Products()
    #: Members before opt-outs, if they have been worked out already.
    all_members: DataFrame | None = None

    @classmethod
    def from_sources(cls, src, run: RunContext, codes: Codes = Codes(),
                     products: Products = Products(),
                     prior_segments: DataFrame | None = None) -> "Audiences":
        return cls(src.contacts, src.partners, src.lines, src.headers, src.relations,
                   src.block_emails, src.segments if prior_segments is None else prior_segments,
                   run, codes, products)

    def _subscribers(self, pattern: str, **kw) -> DataFrame:
        return subscribers(self.contacts, self.partners, self.lines, self.headers, pattern,
                           self.codes, **kw)

    @cached_property
    def facts(self) -> DataFrame:
        """All subscriber audiences of the run as flags, from one pass over the tables."""
        return subscriber_facts(self.contacts, self.partners, self.lines, self.headers,
                                self.products, self.run.yesterday, self.blocks, self.codes)

    def _flagged(self, flag: str) -> DataFrame:
        return self.facts.where(F.col(flag)).select("email")

    @cached_property
    def active_subscribers(self) -> DataFrame:
        return self._flagged("active")

    @cached_property
    def active_subscribers_normalized_match(self) -> DataFrame:
        return self._flagged("active_normalized_match")

    @cached_property
    def new_subscribers(self) -> DataFrame:
        return self._flagged("new")

    def new_subscribers_since(self, since: date) -> DataFrame:
        return self._subscribers(self.products.primary, blocks=self.blocks,
                                 activated_between=(since, self.run.yesterday))

    @cached_property
    def secondary_subscribers(self) -> DataFrame:
        return self._flagged("secondary")

    def new_secondary_subscribers(self, day: date | None = None) -> DataFrame:
        if day is None or day == self.run.yesterday:
            return self._flagged("new_secondary")
        return self._subscribers(self.products.secondary, line_starts_on=day)

    @cached_property
    def live_any(self) -> DataFrame:
        """Lines of either product live on the run day, flagged ``_a`` for the primary one.

        Holders, beneficiaries and payers all derive from this one plan, so the
        lines and contracts are shuffled once and the exchange is reused.
        """
        return self.live_on(self.run.as_of)

    def live_on(self, days: date | Sequence[date]) -> DataFrame:
        """``live_any`` for another day, or for several at once."""
        both = (self.products.primary, self.products.secondary)
        return live_lines(self.lines, self.headers, both, days, self.codes).withColumn(
            "_a", F.col("product").like(self.products.primary))

    @cached_property
    def holders(self) -> DataFrame:
        return holders(self.partners, self.lines, self.headers, self.products.primary,
                       self.run.as_of, self.codes, live=self.live_any.where("_a"))

    @cached_property
    def beneficiaries(self) -> DataFrame:
        return beneficiaries(self.relations, self.partners, self.lines, self.headers,
                             self.products.primary, self.run.as_of, self.codes,
                             live=self.live_any.where("_a"))

    @cached_property
    def payers(self) -> DataFrame:
        return payers(self.partners, self.lines, self.headers,
                      (self.products.primary, self.products.secondary), self.run.as_of, self.codes,
                      live=self.live_any)

    @cached_property
    def member_branches(self) -> DataFrame:
        return member_branches(self.holders, self.beneficiaries, self.payers)

    @cached_property
    def members(self) -> DataFrame:
        if self.all_members is not None:
            return exclude_keys(self.all_members, "email", benefit_opt_outs(self.prior_segments))
        return members(self.contacts, self.member_branches, self.blocks, self.prior_segments, self.codes)

    def live_lines(self, pattern: str | None = None) -> DataFrame:
        return live_lines(self.lines, self.headers, pattern or self.products.primary,
                          self.run.as_of, self.codes)
