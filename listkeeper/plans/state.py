"""Opening the job's state store and bringing an existing extract into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listkeeper.operators.audiences import Audiences
from listkeeper.operators.ledgers import LEDGER_SCHEMA, LEDGERS, ledger_table, seed_tasks
from listkeeper.operators.predicates import days_of
from listkeeper.plans.concurrency import run_together
from listkeeper.session import fresh_run_dir
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import COLUMNS, SourceTables

SEGMENTS = "segments"
REGISTRY = "job_registry"
DEFINITIONS = "segment_definitions"
ENDPOINTS = "endpoints"
SUBSCRIBERS = "active_subscribers"
HOLDOUT = "holdout"


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A store in a fresh folder under the cluster's shared checkpoint folder."""
    return TableStore(spark, fresh_run_dir(spark, label))


def bootstrap(store: TableStore, src: SourceTables) -> None:
    """Import the extract's ledgers, segment table and registry where the store has none."""
    tasks = seed_tasks(store, src.suppression_ledgers)
    if not store.has_snapshot(SEGMENTS):
        tasks["segments"] = lambda: store.write_snapshot(SEGMENTS, src.segments)
    if not store.has_snapshot(REGISTRY):
        tasks["registry"] = lambda: store.write_snapshot(
            REGISTRY, src.job_registry.select(*COLUMNS["job_registry"]))
    run_together(tasks)


def write_live_lines(store: TableStore, aud: Audiences) -> DataFrame:
    """The audiences' live lines as a narrow stored table.

    Holders, beneficiaries and payers each read the live lines; written once,
    lines and contracts are not rescanned and reshuffled for each of them.
    """
    live = aud.live_any
    return store.stage("live_lines", live.select("header_id", "partner_id", "national_id", "_a", *days_of(live)))[0]


def copy_live_to_twins(store: TableStore) -> None:
    """Make the ``_test`` twins of the ledgers and the segment table copies of the live tables.

    What earlier tests left in them is gone, so no test depends on the ones before.
    """
    test = store.for_test()
    for name in LEDGERS:
        test.replace_all(ledger_table(name), LEDGER_SCHEMA, store.read_all(ledger_table(name), LEDGER_SCHEMA))
    test.write_snapshot(SEGMENTS, store.read_snapshot(SEGMENTS))
