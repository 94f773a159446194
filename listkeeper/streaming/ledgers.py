"""Keeping the suppression ledgers (and the hard-bounce flag) current from event streams.

Each micro-batch is handled by ``foreachBatch``: its candidate addresses are
de-duplicated, anti-joined against the ledger as committed so far and
appended as a batch folder of their own. No watermark is
used: a suppression is never dropped for arriving late, and the ledger itself
is the durable state, so the stream keeps no growing state of its own.

Restarts are exactly-once in effect: Spark replays an uncommitted micro-batch
with the same id; its addresses that were already appended are filtered out
by the anti-join, and a half-written attempt has no commit marker, is not
read.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listkeeper.operators.ledgers import (
    HARDBOUNCE,
    LEDGER_SCHEMA,
    hardbounce_candidates,
    ledger_table,
    stored_ledger,
    unsubscribe_candidates,
    update_ledger,
)
from listkeeper.operators.segments import Latch, apply_steps
from listkeeper.sinks.store import TableStore

SEGMENTS = "segments"


def ledger_sink(store: TableStore, ledger: str,
                candidates: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that grows one ledger from a micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_ledger(store, ledger, candidates(batch))
    return handle


def start_ledger_stream(events: DataFrame, store: TableStore, ledger: str,
                        candidates: Callable[[DataFrame], DataFrame], checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining ``ledger`` from the streaming DataFrame ``events``."""
    store.ensure(ledger_table(ledger), LEDGER_SCHEMA)
    writer = (events.writeStream.foreachBatch(ledger_sink(store, ledger, candidates))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def unsubscribe_stream(events: DataFrame, store: TableStore, checkpoint: str, **kw) -> StreamingQuery:
    return start_ledger_stream(events, store, "unsubscribe", unsubscribe_candidates, checkpoint, **kw)


def hardbounce_stream(events: DataFrame, store: TableStore, since: datetime, checkpoint: str,
                      **kw) -> StreamingQuery:
    return start_ledger_stream(events, store, HARDBOUNCE,
                               lambda b: hardbounce_candidates(b, since), checkpoint, **kw)


def ledger_with_news(store: TableStore, ledger: str, prior: DataFrame) -> DataFrame:
    """The stored ledger now, with ``is_new`` for entries absent from ``prior``."""
    old = prior.select("email").distinct().withColumn("_old", F.lit(True))
    return stored_ledger(store, ledger).join(old, "email", "left").select(
        "email", F.col("_old").isNull().alias("is_new"))


def latched_segments(store: TableStore, segments: DataFrame | None = None) -> DataFrame:
    """The segment table (the latest snapshot, if none is given) with every hard-bounce ledger entry latched.

    Latching is idempotent, so applying the whole ledger on read is always
    right; compaction only bounds how much of it a read has to join.
    """
    segments = store.read_snapshot(SEGMENTS) if segments is None else segments
    return apply_steps(segments, {"hb": stored_ledger(store, HARDBOUNCE)}, [Latch("hardbounce", ("hb",))])


def latch_sink(store: TableStore, since: datetime,
               compact_every: int = 10) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: grow the hard-bounce ledger; now and then fold it into segments.

    A micro-batch costs one small append; every ``compact_every`` micro-batches
    the latched table is written as a new snapshot. A replayed micro-batch
    appends nothing twice and a replayed compaction writes the same rows. What
    other jobs do to the segment table meanwhile is kept.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_ledger(store, HARDBOUNCE, hardbounce_candidates(batch, since))
        if (batch_id + 1) % compact_every == 0:
            store.change_snapshot(SEGMENTS, lambda segments: latched_segments(store, segments))
    return handle


def start_latch_stream(events: DataFrame, store: TableStore, since: datetime,
                       checkpoint: str, compact_every: int = 10) -> StreamingQuery:
    store.ensure(ledger_table(HARDBOUNCE), LEDGER_SCHEMA)
    return (events.writeStream.foreachBatch(latch_sink(store, since, compact_every))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
