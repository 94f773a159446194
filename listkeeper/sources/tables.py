"""Reading the source extract: one Parquet table per entity in a folder.

Columns are bound by name and only the ones an operator needs are selected,
so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import Codes

# Columns each entity contributes, in the order jobs expect them.
COLUMNS: dict[str, tuple[str, ...]] = {
    "partners": ("id", "national_id", "person_type"),
    "contacts": ("contact_id", "partner_id", "national_id", "email", "active",
                 "is_default", "contact_type"),
    "sub_headers": ("id", "document_no", "payer_id", "state", "status", "sub_type",
                    "activated_on"),
    "sub_lines": ("line_id", "header_id", "document_no", "partner_id", "national_id",
                  "product", "valid_from", "valid_to"),
    "relations": ("holder_national_id", "related_national_id", "is_beneficiary"),
    "address_blocks": ("email", "list_name", "added_on"),
    "unsubscribe_events": ("event_id", "destination", "event_ts", "loaded_at", "app_id",
                           "method"),
    "hardbounce_events": ("event_id", "destination", "event_ts", "loaded_at", "app_id",
                          "bounce_code", "diagnostic"),
    "dnc_sheet": ("correo", "requested_by", "requested_on", "note"),
    "suppression_ledgers": ("ledger", "email"),
    "segments": ("email", "nl_optin", "nl_product_b", "nl_members", "hardbounce",
                 "do_not_contact", "benefit_active", "benefit_date"),
    "job_registry": ("name", "language", "last_run", "elapsed", "frequency", "next_run"),
    "ledger_batches": ("ledger", "batch", "committed_at", "email"),
    "segment_updates": ("update_id", "app_id", "segment_id", "include_id", "name", "updated_at"),
}


# Declared schemas of the extract's tables (names and types as documented).
# Declaring them binds columns by name and skips reading every file footer
# on the Spark driver to infer a schema. The segment table is inferred so
# that newsletter flag columns added later pass through untouched.
SCHEMAS: dict[str, str] = {
    "partners": "id bigint, national_id string, person_type string",
    "contacts": ("contact_id bigint, partner_id bigint, national_id string, email string, "
                 "active string, is_default string, contact_type string"),
    "sub_headers": ("id bigint, document_no string, payer_id bigint, state string, status string, "
                    "sub_type string, activated_on timestamp_ntz"),
    "sub_lines": ("line_id bigint, header_id bigint, document_no string, partner_id bigint, "
                  "national_id string, product string, valid_from date, valid_to date"),
    "relations": "holder_national_id string, related_national_id string, is_beneficiary string",
    "address_blocks": "email string, list_name string, added_on date",
    "unsubscribe_events": ("event_id bigint, destination string, event_ts timestamp_ntz, "
                           "loaded_at timestamp, app_id string, method string"),
    "hardbounce_events": ("event_id bigint, destination string, event_ts timestamp_ntz, "
                          "loaded_at timestamp, app_id string, bounce_code string, diagnostic string"),
    "dnc_sheet": "correo string, requested_by string, requested_on date, note string",
    "suppression_ledgers": "ledger string, email string",
    "job_registry": ("name string, language string, last_run timestamp, elapsed string, "
                     "frequency string, next_run timestamp"),
    "ledger_batches": "ledger string, batch string, committed_at timestamp, email string",
    "segment_updates": ("update_id bigint, app_id string, segment_id string, include_id string, "
                        "name string, updated_at timestamp"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the extract under ``root`` (``<root>/<name>.parquet``)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


@dataclass
class SourceTables:
    """Lazily opened tables of one extract folder.

    The raw ``address_blocks`` list is split into the ``bounced`` and
    ``blocked`` views the audience rules exclude.
    """

    spark: SparkSession
    root: str
    codes: Codes = Codes()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.table("contacts")

    @cached_property
    def headers(self) -> DataFrame:
        return self.table("sub_headers")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("sub_lines")

    @cached_property
    def relations(self) -> DataFrame:
        return self.table("relations")

    @cached_property
    def address_blocks(self) -> DataFrame:
        return self.table("address_blocks")

    @property
    def bounced(self) -> DataFrame:
        return self.address_blocks.where(F.col("list_name") == self.codes.bounce_list).select("email")

    @property
    def blocked(self) -> DataFrame:
        return self.address_blocks.where(F.col("list_name") == self.codes.blocked_list).select("email")

    @property
    def block_emails(self) -> DataFrame:
        """Every listed address of either block list (as stored)."""
        return self.address_blocks.select("email")

    @cached_property
    def unsubscribe_events(self) -> DataFrame:
        return self.table("unsubscribe_events")

    @cached_property
    def hardbounce_events(self) -> DataFrame:
        return self.table("hardbounce_events")

    @cached_property
    def dnc_sheet(self) -> DataFrame:
        return self.table("dnc_sheet")

    @cached_property
    def suppression_ledgers(self) -> DataFrame:
        return self.table("suppression_ledgers")

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("segments")

    @cached_property
    def job_registry(self) -> DataFrame:
        return self.table("job_registry")

    @cached_property
    def ledger_batches(self) -> DataFrame:
        return self.table("ledger_batches")

    @cached_property
    def segment_updates(self) -> DataFrame:
        return self.table("segment_updates")

    def prior_ledger(self, ledger: str) -> DataFrame:
        """Addresses stored in one ledger of the extract's ledger table."""
        return self.suppression_ledgers.where(F.col("ledger") == ledger).select("email")
