"""What the days of a backfill need from the source tables, worked out for all of them in one pass.

Contacts, lines, contracts and event logs are the same for every day; only the
day they are asked about differs. So each is read and shuffled once, and what a
day needs is then a filter on narrow stored tables with one row per address.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.config import JobSettings
from listkeeper.functions.times import wall_clock
from listkeeper.operators.audiences import Audiences, members, subscriber_facts
from listkeeper.operators.ledgers import first_events
from listkeeper.operators.predicates import DAYS, has_day
from listkeeper.plans.concurrency import run_together
from listkeeper.plans.state import write_live_lines
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables

#: A mask of days has 63 bits.
DAYS_AT_ONCE = 60
#: Event logs of the source tables, with the setting that ends each for a backfilled day.
LOGS = {"unsubscribe_events": "unsubscribe_until", "hardbounce_events": "hardbounce_until"}


@dataclass
class SharedInputs:
    days: Sequence[JobSettings]
    src: SourceTables
    facts: DataFrame
    members: DataFrame
    #: Each destination's first event, by log.
    events: dict[str, DataFrame]

    @classmethod
    def write(cls, store: TableStore, src: SourceTables, days: Sequence[JobSettings]) -> "SharedInputs":
        """Work out and store the inputs of the runs ``days``, which differ in their day only."""
        one = days[0]
        aud = Audiences.from_sources(src, one.run, one.codes, one.products)

        def all_members() -> DataFrame:
            aud.live_any = aud.live_on([d.run.as_of for d in days])
            aud.live_any = write_live_lines(store, aud)
            return members(src.contacts, aud.member_branches, src.block_emails, None, one.codes)

        tasks = {
            "facts": lambda: subscriber_facts(src.contacts, src.partners, src.lines, src.headers, one.products,
                                              [d.run.yesterday for d in days], src.block_emails, one.codes),
            "members": all_members,
        }
        if not one.deliveries:
            tasks |= {"unsubscribe_events": lambda: first_events(src.unsubscribe_events),
                      "hardbounce_events": lambda: first_events(src.hardbounce_events, one.hardbounce_since)}
        done = run_together({name: (lambda n=name: store.stage(n, tasks[n]())[0]) for name in tasks})
        return cls(days, src, done.pop("facts"), done.pop("members"), done)

    def sources_on(self, i: int) -> SourceTables:
        """The source tables for the ``i``-th day, their event logs without repeats.

        The ledgers hold what earlier days found, so a later day needs only the
        destinations whose first event is its own. A test run starts from the
        live ledgers each time and needs them all.
        """
        src = copy(self.src)
        for log, events in self.events.items():
            if i and not self.days[i].test:
                events = events.where(F.col("event_ts") >= wall_clock(getattr(self.days[i - 1], LOGS[log])))
            setattr(src, log, events)
        return src

    def facts_on(self, i: int) -> DataFrame:
        """The subscriber audiences of the ``i``-th day as flags."""
        return self.facts.withColumns({c: has_day(c, i) for c in ("new", "new_secondary")})

    def members_on(self, i: int) -> DataFrame:
        """The member addresses of the ``i``-th day, before opt-outs."""
        return self.members.where(has_day(DAYS, i)).select("email")
