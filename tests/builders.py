"""Small hand-built tables with the extract's schemas, for rule-level tests.

All names, addresses and ids here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

SCHEMAS = {
    "partners": "id bigint, national_id string, person_type string",
    "contacts": ("contact_id bigint, partner_id bigint, national_id string, email string, "
                 "active string, is_default string, contact_type string"),
    "headers": ("id bigint, document_no string, payer_id bigint, state string, status string, "
                "sub_type string, activated_on timestamp_ntz"),
    "lines": ("line_id bigint, header_id bigint, document_no string, partner_id bigint, "
              "national_id string, product string, valid_from date, valid_to date"),
    "relations": "holder_national_id string, related_national_id string, is_beneficiary string",
    "blocks": "email string",
    "segments": ("email string, nl_optin boolean, nl_product_b boolean, nl_members boolean, "
                 "hardbounce boolean, do_not_contact boolean, benefit_active boolean, benefit_date date"),
}

RUN_DAY = date(2024, 1, 31)
YESTERDAY = date(2024, 1, 30)


def df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def contact(cid, pid, email, nid=None, active="Y", default="Y", kind="03"):
    return (cid, pid, nid, email, active, default, kind)


def header(hid, payer, state="CO", status="ACTIVE", sub_type="PAID", activated=datetime(2020, 1, 1)):
    return (hid, f"D{hid}", payer, state, status, sub_type, activated)


def line(lid, hid, pid, product, nid=None, start=date(2023, 1, 1), end=date(2025, 1, 1)):
    return (lid, hid, f"D{hid}", pid, nid, product, start, end)


def segment(email, optin=None, product_b=None, members=None, hb=None, dnc=None,
            benefit=None, benefit_date=None):
    return (email, optin, product_b, members, hb, dnc, benefit, benefit_date)
