"""Codes, product patterns, the newsletter catalog and the run's clock.

Everything a business rule compares against is a parameter here, so a
different subscription system only needs a different ``Codes``/``Products``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Codes:
    """Coded values of the subscription system (compared case-sensitively)."""

    active: str = "Y"
    default: str = "Y"
    email_contact_type: str = "03"
    person_types: tuple[str, ...] = ("N", "M")
    confirmed_state: str = "CO"
    active_status: str = "ACTIVE"
    excluded_type: str = "EXCLUDED"
    reserved_marker: str = "RESERVED"
    beneficiary: str = "Y"
    bounce_list: str = "bounce"
    blocked_list: str = "blocked"


@dataclass(frozen=True)
class Products:
    """SQL LIKE patterns (case-sensitive; ``_`` is a wildcard) for the two products."""

    primary: str = "%DIGITAL%"
    secondary: str = "%PRINT%"


@dataclass(frozen=True)
class Newsletter:
    """One newsletter: its segment-table flag and where its endpoints go.

    A newsletter that is not ``enabled`` is not sent: its endpoints and its
    campaign segment stay as they are, while its flag is still refreshed.
    """

    name: str
    flag: str
    app_id: str
    segment_id: str
    attribute: str
    enabled: bool = True


@dataclass(frozen=True)
class Banners:
    """Banner image and link shown to subscribers versus registered readers."""

    subscriber_img: str = "https://static.example/banners/subscriber.png"
    registered_img: str = "https://static.example/banners/registered.png"
    subscriber_url: str = "#"
    registered_url: str = "https://subscribe.example/"


# The newsletters of the bundled extract: (name, flag column, app, segment, attribute).
DEFAULT_CATALOG: tuple[Newsletter, ...] = (
    Newsletter("Daily Digest", "nl_optin", "app_news_daily", "seg_daily", "daily"),
    Newsletter("Weekend Print", "nl_product_b", "app_news_weekend", "seg_weekend", "weekend"),
    Newsletter("Members Club", "nl_members", "app_news_members", "seg_members", "members"),
)

# The editorial list goes to every active subscriber; its batch name is "base".
EDITORIAL = Newsletter("base", "", "app_editorial", "seg_editorial", "")
EDITORIAL_SEGMENT_NAME = "Newsletter Editorial"
TEST_SEGMENT_PREFIX = "NO USAR - "


@dataclass(frozen=True)
class RunContext:
    """The run's single clock: an instant plus the business time zone.

    ``as_of`` is the local calendar day of ``run_ts``; "yesterday" is the day
    before. No operator reads the wall clock of the machine it runs on.
    """

    run_ts: datetime
    tz: str = "America/Santiago"

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is None:
            raise ValueError("run_ts must be timezone-aware")

    @classmethod
    def at(cls, iso: str, tz: str = "America/Santiago") -> "RunContext":
        ts = datetime.fromisoformat(iso.replace("Z", "+00:00"))
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        return cls(ts.astimezone(timezone.utc), tz)

    @property
    def as_of(self) -> date:
        return self.run_ts.astimezone(ZoneInfo(self.tz)).date()

    @property
    def yesterday(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def utc_text(self) -> str:
        """UTC time to the second, the text hashed into batch ids."""
        return self.run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    @property
    def utc_date_text(self) -> str:
        return self.run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d")


@dataclass(frozen=True)
class JobSettings:
    """Parameters of the daily newsletter job."""

    run: RunContext
    job_name: str = "newsletters"
    upstream_job: str = "upstream_sync"
    hardbounce_since: datetime = datetime(2024, 1, 20)
    hardbounce_until: datetime | None = None
    unsubscribe_until: datetime | None = None
    codes: Codes = field(default_factory=Codes)
    products: Products = field(default_factory=Products)
    catalog: tuple[Newsletter, ...] = DEFAULT_CATALOG
    editorial: Newsletter = EDITORIAL
    banners: Banners = field(default_factory=Banners)
    next_run_hour: int = 3
    test: bool = False
    trim_ledgers: bool = False
    admit_secondary: bool = False
    unsubscribes_suppress: bool = False
    suppress_editorial: bool = False
    suppress_persons: bool = False
    hold_out: bool = False
    keep_history: bool = False
    #: Folder with the event logs in deliveries; without it the extract's whole logs are read.
    deliveries: str | None = None

    @property
    def sent(self) -> tuple[Newsletter, ...]:
        """The newsletters this run exports."""
        return tuple(n for n in self.catalog if n.enabled)


# The run described by the bundled extract: 2024-01-31 at 05:20 in Santiago.
EXTRACT_RUN = RunContext.at("2024-01-31T08:20:00Z")
EXTRACT_SETTINGS = JobSettings(run=EXTRACT_RUN)


def _built(kind: type, given: object, name: str, start: object | None = None) -> object:
    """``kind`` from a JSON object, starting from ``start``; every value must be of the field's kind."""
    if not isinstance(given, dict):
        raise ValueError(f"{name}: expected an object, got {given!r}")
    known = {f.name: f for f in fields(kind)}
    values = {}
    for key, value in given.items():
        if key not in known:
            raise ValueError(f"{name}: unknown setting {key!r}")
        if key == "person_types" and isinstance(value, list) and all(isinstance(v, str) for v in value):
            value = tuple(value)
        wanted = {"bool": bool, "str": str, "str | None": str, "int": int}.get(known[key].type, tuple)
        if type(value) is not wanted:
            raise ValueError(f"{name}.{key}: expected {known[key].type}, got {value!r}")
        values[key] = value
    try:
        return replace(start, **values) if start is not None else kind(**values)
    except TypeError as error:
        raise ValueError(f"{name}: {error}") from None


def with_file(spark: SparkSession, settings: JobSettings, path: str) -> JobSettings:
    """``settings`` with what a JSON file states; the file may lie wherever Spark can read.

    Keys: ``catalog`` (a list of newsletters), ``editorial``, ``banners``,
    ``products`` and ``codes`` (only the values that differ), the wall-clock times
    ``hardbounce_since``, ``hardbounce_until`` and ``unsubscribe_until``, the names
    and numbers of ``JobSettings`` and any true-or-false setting. An unknown key or
    a value of another kind is a ``ValueError``, so nothing runs on half a file.
    """
    given = json.loads(spark.read.text(path, wholetext=True).first()["value"])
    if not isinstance(given, dict):
        raise ValueError("a settings file holds one JSON object")
    changed, plain = {}, {}
    for name, value in given.items():
        if name == "run":
            raise ValueError("run: the time of the run is not a setting")
        if name == "catalog":
            if not isinstance(value, list):
                raise ValueError(f"catalog: expected a list, got {value!r}")
            changed[name] = tuple(_built(Newsletter, item, "catalog") for item in value)
        elif name in ("editorial", "banners", "products", "codes"):
            start = getattr(settings, name)
            changed[name] = _built(type(start), value, name, start)
        elif name in ("hardbounce_since", "hardbounce_until", "unsubscribe_until"):
            try:
                changed[name] = datetime.fromisoformat(value)
            except (TypeError, ValueError):
                raise ValueError(f"{name}: expected a time, got {value!r}") from None
        else:
            plain[name] = value
    return replace(_built(JobSettings, plain, "settings", settings), **changed)


def only_newsletters(settings: JobSettings, names: Sequence[str]) -> JobSettings:
    """``settings`` with the catalog cut down to the named newsletters."""
    known = {n.name: n for n in settings.catalog}
    if missing := [n for n in names if n not in known]:
        raise ValueError(f"not in the catalog: {', '.join(missing)}")
    return replace(settings, catalog=tuple(known[n] for n in names))
