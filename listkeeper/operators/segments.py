"""The segment table: one row per address with one flag per newsletter and suppression.

A refresh is an ordered list of steps over named key sets (audiences and
ledgers):

* ``Admit(a)``: add a row, other columns null, for each address of ``a`` not
  yet present; no row is ever removed.
* ``OptIn(flag, eligible, joiners)``: off for addresses outside ``eligible``,
  on for ``joiners`` (or every eligible address on a first run), otherwise
  unchanged, so a reader's opt-out survives.
* ``Mirror(flag, a)``: the flag becomes exactly membership of ``a``.
* ``Latch(flag, sources)``: set to true for addresses in any source, never
  cleared.

Order matters: a row admitted by a later step is untouched by earlier rules
and keeps nulls there. Rather than one join per step, the key sets are tagged
with one bit each, unioned and OR-ed into a single membership mask per
address, joined once to the prior table; every step then compiles into
``when`` expressions over that join. A refresh costs one aggregation and one
full outer join on ``email`` whatever the number of steps. A key set may also
be a boolean column of a wider per-address table (``Flag``), so several
audiences computed together are read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Mapping, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

KEY = "email"
FLAG_COLUMNS = ("nl_optin", "nl_product_b", "nl_members", "hardbounce", "do_not_contact")
SEGMENT_COLUMNS = ("email", "nl_optin", "nl_product_b", "nl_members", "hardbounce",
                   "do_not_contact", "benefit_active", "benefit_date")


@dataclass(frozen=True)
class Admit:
    audience: str


@dataclass(frozen=True)
class OptIn:
    flag: str
    eligible: str
    joiners: str
    everyone: bool = False


@dataclass(frozen=True)
class Mirror:
    flag: str
    audience: str


@dataclass(frozen=True)
class Latch:
    flag: str
    sources: tuple[str, ...]


Step = Union[Admit, OptIn, Mirror, Latch]


@dataclass(frozen=True)
class Flag:
    """The addresses of ``frame`` whose boolean ``column`` is true."""

    frame: DataFrame
    column: str


def _referenced(steps: Sequence[Step]) -> list[str]:
    names: list[str] = []
    for s in steps:
        refs = {Admit: lambda x: [x.audience], OptIn: lambda x: [x.eligible, x.joiners],
                Mirror: lambda x: [x.audience], Latch: lambda x: list(x.sources)}[type(s)](s)
        names.extend(r for r in refs if r not in names)
    return names


def _flags_of(steps: Sequence[Step]) -> list[str]:
    out: list[str] = []
    for s in steps:
        if not isinstance(s, Admit) and s.flag not in out:
            out.append(s.flag)
    return out


def _mask_bit(i: int) -> tuple[str, int]:
    """Column and bit that stand for the ``i``-th key set; a column holds 62."""
    return f"_mask{i // 62}", 1 << (i % 62)


def _tagged(frame: DataFrame, hits: Mapping[int, Column], columns: Sequence[str]) -> DataFrame:
    """The addresses of ``frame`` with the bits of the key sets each is in."""
    masks = {c: F.lit(0).cast("long") for c in columns}
    for i, hit in hits.items():
        column, bit = _mask_bit(i)
        masks[column] = masks[column].bitwiseOR(F.when(hit, F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return frame.select(F.col(KEY), *[mask.alias(c) for c, mask in masks.items()])


def membership(key_sets: Mapping[str, DataFrame | Flag], names: Sequence[str]) -> DataFrame:
    """One row per address with mask columns: bit ``i`` is set when it is in key set ``names[i]``.

    Flags of the same frame share one branch of the union, so that frame is
    read once; the OR aggregation combines map-side before the shuffle.
    """
    columns = sorted({_mask_bit(i)[0] for i in range(len(names))})
    branches: list[DataFrame] = []
    by_frame: dict[int, tuple[DataFrame, list[tuple[int, str]]]] = {}
    for i, name in enumerate(names):
        ks = key_sets[name]
        if isinstance(ks, Flag):
            by_frame.setdefault(id(ks.frame), (ks.frame, []))[1].append((i, ks.column))
        else:
            branches.append(_tagged(ks, {i: F.lit(True)}, columns))
    for frame, flags in by_frame.values():
        hits = {i: F.coalesce(F.col(c), F.lit(False)) for i, c in flags}
        branches.append(_tagged(frame.where(reduce(lambda a, b: a | b, hits.values())), hits, columns))
    tagged = reduce(DataFrame.unionByName, branches).where(F.col(KEY).isNotNull())
    return tagged.groupBy(KEY).agg(*[F.bit_or(c).alias(c) for c in columns])


def apply_steps(segments: DataFrame, key_sets: Mapping[str, DataFrame | Flag],
                steps: Sequence[Step]) -> DataFrame:
    """Run ``steps`` in order over ``segments``; returns one row per present address."""
    names = _referenced(steps)
    missing = [n for n in names if n not in key_sets]
    if missing:
        raise KeyError(f"no key set named {missing}")
    base = segments
    for flag in _flags_of(steps):
        if flag not in base.columns:
            base = base.withColumn(flag, F.lit(None).cast(BooleanType()))
    columns = base.columns

    joined = base.withColumn("_prior", F.lit(True)).join(
        membership(key_sets, names), KEY, "full_outer")

    def member(name: str) -> Column:
        column, bit = _mask_bit(names.index(name))
        return F.coalesce(F.col(column).bitwiseAND(F.lit(bit).cast("long")) != 0, F.lit(False))

    present = F.coalesce(F.col("_prior"), F.lit(False))
    values: dict[str, Column] = {c: F.col(c) for c in columns if c != KEY}
    for step in steps:
        if isinstance(step, Admit):
            present = present | member(step.audience)
            continue
        old = values[step.flag]
        if isinstance(step, OptIn):
            turned_on = F.lit(True) if step.everyone else member(step.joiners)
            new = (F.when(~member(step.eligible), F.lit(False))
                   .when(turned_on, F.lit(True))
                   .otherwise(old))
        elif isinstance(step, Mirror):
            new = member(step.audience)
        else:
            hit = reduce(lambda a, b: a | b, [member(s) for s in step.sources])
            new = F.when(hit, F.lit(True)).otherwise(old)
        values[step.flag] = F.when(present, new).otherwise(old)

    out = joined.where(present).select(
        *[F.col(KEY) if c == KEY else values[c].alias(c) for c in columns])
    return out


def daily_steps(*, first_run: bool = False, admit_secondary: bool = False,
                unsubscribes_suppress: bool = False, optin_flag: str = "nl_optin",
                secondary_flag: str = "nl_product_b", members_flag: str = "nl_members") -> list[Step]:
    """The daily refresh, in order.

    Admit active subscribers; opt-in rule; (optionally admit secondary
    subscribers); mirror the print flag; admit members; mirror the members
    flag; latch hard bounces and do-not-contact (optionally unsubscribes too).
    """
    steps: list[Step] = [
        Admit("active_subscribers"),
        OptIn(optin_flag, "active_subscribers", "new_subscribers", everyone=first_run),
    ]
    if admit_secondary:
        steps.append(Admit("secondary_subscribers"))
    steps += [
        Mirror(secondary_flag, "secondary_subscribers"),
        Admit("members"),
        Mirror(members_flag, "members"),
        Latch("hardbounce", ("hardbounce_ledger",)),
        Latch("do_not_contact",
              ("dnc_ledger", "unsubscribe_ledger") if unsubscribes_suppress else ("dnc_ledger",)),
    ]
    return steps


def admit_new_keys(segments: DataFrame, audience: DataFrame) -> DataFrame:
    return apply_steps(segments, {"a": audience}, [Admit("a")])


def optin_rule(segments: DataFrame, eligible: DataFrame, joiners: DataFrame,
               flag: str = "nl_optin", first_run: bool = False) -> DataFrame:
    return apply_steps(segments, {"eligible": eligible, "joiners": joiners},
                       [OptIn(flag, "eligible", "joiners", everyone=first_run)])


def mirror_rule(segments: DataFrame, audience: DataFrame, flag: str) -> DataFrame:
    return apply_steps(segments, {"a": audience}, [Mirror(flag, "a")])


def apply_suppression(segments: DataFrame, hardbounce: DataFrame, dnc: DataFrame,
                      unsubscribe: DataFrame | None = None) -> DataFrame:
    """Latch ``hardbounce`` and ``do_not_contact`` from ledgers (exact address match)."""
    sets = {"hb": hardbounce, "dnc": dnc}
    sources = ("dnc",)
    if unsubscribe is not None:
        sets["unsub"] = unsubscribe
        sources = ("dnc", "unsub")
    return apply_steps(segments, sets, [Latch("hardbounce", ("hb",)), Latch("do_not_contact", sources)])


def flags_to_int(df: DataFrame) -> DataFrame:
    """Booleans as 1/0, null kept, for staging files."""
    return df.select(*[
        F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name)
        for f in df.schema.fields
    ])


def flag_changes(before: DataFrame, after: DataFrame,
                 flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Per flag: addresses that joined, left or kept it between two segment tables."""
    b = before.select(KEY, *[F.col(f).alias(f"_b_{f}") for f in flags])
    a = after.select(KEY, *[F.col(f).alias(f"_a_{f}") for f in flags])
    both = b.join(a, KEY, "full_outer")
    aggs = []
    for f in flags:
        was = F.col(f"_b_{f}").eqNullSafe(True)
        now = F.col(f"_a_{f}").eqNullSafe(True)
        aggs += [F.count(F.when(now & ~was, 1)).alias(f"{f}__joined"),
                 F.count(F.when(was & ~now, 1)).alias(f"{f}__left"),
                 F.count(F.when(was & now, 1)).alias(f"{f}__kept")]
    totals = both.groupBy().agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"{f}__joined").alias("joined"),
                 F.col(f"{f}__left").alias("left"), F.col(f"{f}__kept").alias("kept"))
        for f in flags
    ]))
    return totals.select(stacked.alias("_r")).select("_r.flag", "_r.joined", "_r.left", "_r.kept")


def duplicate_keys(segments: DataFrame) -> DataFrame:
    """Addresses occurring more than once once trimmed and lower-cased."""
    key = F.lower(F.trim(F.col(KEY)))
    return (segments.where(F.col(KEY).isNotNull())
            .groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def drop_columns_like(df: DataFrame, text: str) -> DataFrame:
    """All columns except those whose name contains ``text``, order kept."""
    return df.select(*[F.col(c) for c in df.columns if text not in c])


def opt_out(segments: DataFrame, left: DataFrame, flag: str) -> DataFrame:
    """``segments`` with ``flag`` false for every address in ``left`` (column ``email``); nothing else changes."""
    gone = left.where("email is not null").select("email", F.lit(True).alias("_gone")).distinct()
    return segments.join(gone, "email", "left").withColumn(
        flag, F.when(F.col("_gone"), F.lit(False)).otherwise(F.col(flag))).select(segments.columns)
