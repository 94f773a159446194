"""Audience jobs over an extract folder, each with a plain-SQL restatement.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The SQL
constants restate the same audience in plain join-and-subquery form over views
named after the tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings
from listkeeper.functions.emails import normalize_email
from listkeeper.operators.audiences import Audiences, unreachable_subscribers, usable_contacts
from listkeeper.operators.predicates import exclude_keys
from listkeeper.plans.state import new_store, write_live_lines
from listkeeper.session import use_utc
from listkeeper.sources.tables import SourceTables


def audiences_for(spark: SparkSession, tables_dir: str,
                  settings: JobSettings = EXTRACT_SETTINGS) -> Audiences:
    use_utc(spark)
    src = SourceTables(spark, tables_dir, settings.codes)
    return Audiences.from_sources(src, settings.run, settings.codes, settings.products)


def member_audiences(spark: SparkSession, tables_dir: str) -> Audiences:
    """The audiences with their live lines written once, for jobs that need all member branches."""
    aud = audiences_for(spark, tables_dir)
    aud.live_any = write_live_lines(new_store(spark, "live-lines"), aud)
    return aud


def active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers of the digital product, minus raw addresses on a block list."""
    return audiences_for(spark, tables_dir).active_subscribers


def active_subscribers_normalized_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscribers with block lists compared on normalised addresses."""
    return audiences_for(spark, tables_dir).active_subscribers_normalized_match


def new_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscribers whose qualifying contract was activated yesterday."""
    return audiences_for(spark, tables_dir).new_subscribers


def new_subscribers_since(spark: SparkSession, tables_dir: str,
                          since: date = date(2024, 1, 25)) -> DataFrame:
    """Catch-up joiners activated on any day from ``since`` up to yesterday."""
    return audiences_for(spark, tables_dir).new_subscribers_since(since)


def secondary_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers of the print product; block lists are not consulted."""
    return audiences_for(spark, tables_dir).secondary_subscribers


def new_secondary_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print subscribers whose qualifying line starts yesterday."""
    return audiences_for(spark, tables_dir).new_secondary_subscribers()


def holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National ids of persons holding a live digital line on the run day."""
    return audiences_for(spark, tables_dir).holders


def beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beneficiaries of live holders who hold no live digital line themselves."""
    return audiences_for(spark, tables_dir).beneficiaries


def payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National ids of persons paying for a contract with a live digital or print line."""
    return audiences_for(spark, tables_dir).payers


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-club addresses of holders, beneficiaries and payers."""
    return member_audiences(spark, tables_dir).members


def member_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches (holder, beneficiary, payer) each member national id qualifies through."""
    return member_audiences(spark, tables_dir).member_branches


def live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digital lines live on the run day on confirmed, non-excluded contracts."""
    return audiences_for(spark, tables_dir).live_lines().select(
        "line_id", "header_id", "partner_id", "national_id")


def usable_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts usable for e-mail (repeated rows kept)."""
    src = SourceTables(spark, tables_dir)
    return usable_contacts(src.contacts).select("contact_id", "partner_id", "national_id", "email")


def normalize_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact's address with surrounding spaces removed and lower-cased."""
    src = SourceTables(spark, tables_dir)
    return src.contacts.select("contact_id", "email", normalize_email("email").alias("email_norm"))


def null_aware_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose raw address is NOT IN the block list, with SQL's null semantics."""
    src = SourceTables(spark, tables_dir)
    contacts = src.contacts.where(F.col("email").isNotNull()).select("contact_id", "email")
    return exclude_keys(contacts, "email", src.block_emails, null_aware=True)


def blocked_in_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: active subscribers whose normalised address is on a block list."""
    aud = audiences_for(spark, tables_dir)
    listed = aud.blocks.select(normalize_email("email").alias("email")).where(
        F.col("email").isNotNull()).distinct()
    return aud.active_subscribers.join(listed, "email", "left_semi")


def sizes(aud: Audiences) -> DataFrame:
    """``audience, size`` of every derived audience; each kind is counted in one aggregation."""
    flags = {"active_subscribers": "active", "new_subscribers": "new",
             "secondary_subscribers": "secondary", "new_secondary_subscribers": "new_secondary"}
    branches = {"holders": "in_holders", "beneficiaries": "in_beneficiaries", "payers": "in_payers"}
    counted = [
        aud.facts.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()]),
        aud.member_branches.agg(*[F.count_if(flag).alias(name) for name, flag in branches.items()]),
        aud.members.agg(F.count("*").alias("members")),
    ]
    return reduce(DataFrame.unionByName, [c.unpivot([], c.columns, "audience", "size") for c in counted])


def audience_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every derived audience."""
    return sizes(member_audiences(spark, tables_dir))


def unreachable_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digital subscribers whom no newsletter can reach, with the reason to mend."""
    src = SourceTables(spark, tables_dir)
    return unreachable_subscribers(src.contacts, src.partners, src.lines, src.headers,
                                   EXTRACT_SETTINGS.products.primary, src.block_emails)


# --- The same audiences restated in plain SQL (DuckDB; views named after the tables) ---


_RAW_BLOCK = "AND c.email NOT IN (SELECT email FROM address_blocks WHERE email IS NOT NULL)"


_LIVE_SQL = """
SELECT l.* FROM sub_lines l JOIN sub_headers h ON l.header_id = h.id
WHERE ({products}) AND h.state = 'CO' AND h.sub_type <> 'EXCLUDED'
  AND l.valid_from < DATE '2024-01-31' AND l.valid_to >= DATE '2024-01-31'
"""

LIVE_LINES_SQL = ("SELECT line_id, header_id, partner_id, national_id FROM ("
                  + _LIVE_SQL.format(products="l.product LIKE '%DIGITAL%'") + ")")

USABLE_CONTACTS_SQL = """
SELECT contact_id, partner_id, national_id, email FROM contacts
WHERE active = 'Y' AND is_default = 'Y' AND contact_type = '03'
  AND email IS NOT NULL AND email <> '' AND email LIKE '%@%'
"""

NORMALIZE_EMAILS_SQL = "SELECT contact_id, email, lower(trim(email, ' ')) AS email_norm FROM contacts"

NULL_AWARE_EXCLUSION_SQL = """
SELECT contact_id, email FROM contacts
WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM address_blocks)
"""

UNREACHABLE_SUBSCRIBERS_SQL = f"""
WITH usable AS ({USABLE_CONTACTS_SQL}),
subs AS (SELECT id FROM partners p WHERE person_type IN ('N', 'M') AND EXISTS (
  SELECT 1 FROM sub_lines l JOIN sub_headers h ON l.header_id = h.id
  WHERE l.partner_id = p.id AND l.product LIKE '%DIGITAL%'
    AND h.state = 'CO' AND h.status = 'ACTIVE' AND h.sub_type <> 'EXCLUDED'))
SELECT id AS partner_id,
       CASE WHEN id NOT IN (SELECT partner_id FROM contacts WHERE partner_id IS NOT NULL) THEN 'no_contact'
            WHEN id NOT IN (SELECT partner_id FROM contacts WHERE partner_id IS NOT NULL AND contains(email, '@'))
              THEN 'no_address'
            WHEN id NOT IN (SELECT partner_id FROM usable WHERE partner_id IS NOT NULL) THEN 'not_usable'
            ELSE 'blocked' END AS reason
FROM subs WHERE id NOT IN (
  SELECT partner_id FROM usable WHERE partner_id IS NOT NULL
    AND email NOT IN (SELECT email FROM address_blocks WHERE email IS NOT NULL))
"""
