"""Streaming ledgers equal the batch update, across restarts and replayed micro-batches."""

from __future__ import annotations

import tempfile
from datetime import datetime

from listkeeper.operators.ledgers import (
    grown_ledger,
    hardbounce_candidates,
    seed_ledgers,
    stored_ledger,
    unsubscribe_candidates,
)
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables
from listkeeper.streaming.ledgers import hardbounce_stream, ledger_sink, ledger_with_news, unsubscribe_stream
from table_rows import tables_dir

SINCE = datetime(2024, 1, 20)


def rows(frame):
    return sorted((r.email, r.is_new) for r in frame.collect())


def test_stream_equals_batch_across_a_restart(spark):
    src = SourceTables(spark, tables_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, f"{root}/state")
    seed_ledgers(store, src.suppression_ledgers)
    prior = stored_ledger(store, "unsubscribe")
    events = src.unsubscribe_events
    first, second = events.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{root}/in/a")
    reader = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 2)
    unsubscribe_stream(reader.parquet(f"{root}/in/*"), store, f"{root}/ckpt").awaitTermination()
    second.write.parquet(f"{root}/in/b")                 # more events arrive while stopped
    unsubscribe_stream(reader.parquet(f"{root}/in/*"), store, f"{root}/ckpt").awaitTermination()
    want = grown_ledger(src.prior_ledger("unsubscribe"), unsubscribe_candidates(events))
    assert rows(ledger_with_news(store, "unsubscribe", prior)) == rows(want)
    assert stored_ledger(store, "unsubscribe").count() == stored_ledger(store, "unsubscribe").distinct().count()


def test_replayed_micro_batch_adds_nothing(spark):
    src = SourceTables(spark, tables_dir("sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    seed_ledgers(store, src.suppression_ledgers)
    handle = ledger_sink(store, "hardbounce", lambda b: hardbounce_candidates(b, SINCE))
    handle(src.hardbounce_events, 5)
    once = sorted(r.email for r in stored_ledger(store, "hardbounce").collect())
    handle(src.hardbounce_events, 5)                      # the same batch id, replayed
    assert sorted(r.email for r in stored_ledger(store, "hardbounce").collect()) == once


def test_late_bounces_are_never_dropped(spark):
    src = SourceTables(spark, tables_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="late-")
    store = TableStore(spark, f"{root}/state")
    seed_ledgers(store, src.suppression_ledgers)
    prior = stored_ledger(store, "hardbounce")
    events = src.hardbounce_events
    events.orderBy("loaded_at").write.parquet(f"{root}/in")
    stream = spark.readStream.schema(events.schema).parquet(f"{root}/in")
    hardbounce_stream(stream, store, SINCE, f"{root}/ckpt").awaitTermination()
    want = grown_ledger(src.prior_ledger("hardbounce"), hardbounce_candidates(events, SINCE))
    assert rows(ledger_with_news(store, "hardbounce", prior)) == rows(want)
