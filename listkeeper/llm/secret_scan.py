"""Secrets in texts: known forms, and strings that pass for random.

Known forms are found by pattern. Any other long token is put to three tests of
randomness under the encoding its characters suggest: are the
characters of the alphabet used evenly (chi-squared), do high and low ones take
turns as often as chance has it (runs), and does a character say nothing about
the next (serial correlation)? Tokens of letters alone take a fourth test, which
tells long words from keys: are letters that are common in words no more common
here than rare ones? Ordinary text, numbers and identifiers fail. Where
the line lies is set by false-discovery control within each encoding and length
class, so that short tokens, on which the tests say less, do not blur it for
long ones: of the tokens set aside as ordinary, only the given share is expected
to be random after all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.session import shared_dir

ASSIGNMENT = r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS_KEY = r"(AKIA[A-Z0-9]{16,})"
HEX_RUN = r"([0-9a-f]{24,})"
#: Long tokens of the characters that encodings use.
TOKEN = r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,})"
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "random")
#: Letters from the most to the least common in words.
_BY_USE = "etaoinsrhldcumfpgwybvkxjqz"
#: Encodings by the characters a token consists of, narrowest first.
ALPHABETS = (
    ("decimal", "0123456789"),
    ("hex", "0123456789abcdef"),
    ("hex_upper", "0123456789ABCDEF"),
    ("lower", _BY_USE),
    ("upper", _BY_USE.upper()),
    ("base32", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("letters", "".join(x + x.upper() for x in _BY_USE)),
    ("base64", "+/-0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
#: The share of random tokens tolerated among those set aside.
FALSE_DISCOVERIES = 0.01
#: Steps for each factor of e in ``p``, and the smallest ``p`` told apart.
_GRID = 20
_LEAST_P = 1e-30


def _running(values: Column, steps: Column, field: str, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` (structs) with ``field`` combined with that of all elements before.

    Every step reaches twice as far back, so that long arrays take time in
    proportion to their length and its logarithm; ``2 ** steps`` must reach it.
    """
    def reach(array: Column, k: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            earlier = F.get(array, i - F.pow(F.lit(2), k).cast("int"))[field]
            return x.withField(field, F.coalesce(combine(earlier, x[field]), x[field]))
        return F.transform(array, one)

    return F.aggregate(F.sequence(F.lit(0), steps), values, reach)


def _matches(pattern: str, hint: Column | None = None) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``found`` of every match in ``text``."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(1))
    gaps = F.split("text", pattern, -1)
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(
        (F.length(gap) + F.length(match)).alias("end"), F.length(match).alias("size"), match.alias("found")))
    real = F.filter(pairs, lambda x: x["found"].isNotNull())
    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")
    # Every match has at least eight characters.
    steps = F.ceil(F.log2(F.length("text") / 8 + 2)).cast("int")
    spans = F.transform(_running(real, steps, "end", lambda a, b: a + b), lambda x: F.struct(
        (x["end"] - x["size"]).alias("start"), x["end"].alias("end"), x["found"].alias("found")))
    return F.when(F.coalesce(hint if hint is not None else F.col("text").rlike(pattern), F.lit(False)), spans).otherwise(none)


def _apart(found: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``known`` and ``other``: the tokens that overlap no known span.

    Both kinds are sorted together. A token then overlaps a known span before it
    if the farthest end so far lies beyond its start, or the one right after it.
    """
    def marked(spans: str, token: bool) -> Column:
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(token).alias("token"), x["end"].alias("end"),
            (F.lit(0) if token else x["end"]).alias("far"), x["found"].alias("found")))

    steps = F.ceil(F.log2(F.size("known") + F.size("token") + 1.0)).cast("int")
    merged = found.withColumn("merged", F.when(F.size("token") > 0, _running(
        F.sort_array(F.concat(marked("known", False), marked("token", True))), steps, "far", F.greatest)))
    free = F.filter("merged", lambda x, i: x["token"] & (x["far"] <= x["start"]) & F.coalesce(
        F.get("merged", i + 1)["token"] | (F.get("merged", i + 1)["start"] >= x["end"]), F.lit(True)))
    other = F.transform(free, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found")))
    return merged.select(F.expr("uuid()").alias("row"), "doc_id", "known", other.alias("other"))


def _upper_tail(z: Column) -> Column:
    """Share of the normal distribution above ``z``, by a logistic fit good to two ten-thousandths."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def _randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``encoding`` and ``p``, how likely a random token would look this uneven.

    The tests count together as so many tries at once (Bonferroni).
    """
    alphabet = F.coalesce(*[F.when(F.translate("token", letters, "") == "", F.struct(
        F.lit(name).alias("name"), F.lit(letters).alias("letters"))) for name, letters in ALPHABETS])
    named = tokens.withColumn("alphabet", alphabet).withColumn("n", F.length("token").cast("double")).withColumn(
        "k", F.length("alphabet.letters").cast("double"))
    coded = named.withColumn("codes", F.transform(
        F.split("token", ""), lambda c: F.instr(F.col("alphabet.letters"), c).cast("double")))
    squares = F.aggregate(
        F.array_distinct("codes"), F.lit(0.0),
        lambda s, x: s + F.pow(F.size(F.filter("codes", lambda y: y == x)).cast("double"), F.lit(2.0)))
    total = F.aggregate("codes", F.lit(0.0), lambda s, x: s + x)
    counted = coded.withColumns({"squares": squares, "mean": total / F.col("n"),
                                 "high": F.size(F.filter("codes", lambda x: x > (F.col("k") + 1) / 2)).cast("double")})
    pairs = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes")),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle = (F.col("k") + 1) / 2
    measured = counted.withColumn("pairs", pairs).withColumns({
        "runs": 1.0 + F.size(F.filter("pairs", lambda x: (x["a"] > middle) != (x["b"] > middle))),
        "lagged": F.aggregate("pairs", F.lit(0.0), lambda s, x: s + (x["a"] - F.col("mean")) * (x["b"] - F.col("mean"))),
        "spread": F.aggregate("codes", F.lit(0.0), lambda s, x: s + F.pow(x - F.col("mean"), F.lit(2.0)))})
    free = F.col("k") - 1
    chi = F.col("k") / F.col("n") * F.col("squares") - F.col("n")
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    low = F.col("n") - F.col("high")
    expected = 2 * F.col("high") * low / F.col("n") + 1
    variance = (expected - 1) * (expected - 2) / (F.col("n") - 1)
    turns = F.when(variance > 0, F.abs(F.col("runs") - expected) / F.sqrt(variance)).otherwise(F.lit(8.0))
    serial = F.when(F.col("spread") > 0, F.abs(F.col("lagged") / F.col("spread") * F.sqrt("n"))).otherwise(F.lit(8.0))
    three = F.least(_upper_tail(uneven), 2 * _upper_tail(turns), 2 * _upper_tail(serial))
    common = _upper_tail((low - F.col("high")) / F.sqrt("n"))
    p = F.least(F.lit(1.0), F.when(F.col("alphabet.name").isin("lower", "upper", "letters"), 4 * F.least(three, common))
                .otherwise(3 * three))
    return measured.select(*tokens.columns, F.col("alphabet.name").alias("encoding"), p.alias("p"))


def _set_aside(tested: DataFrame) -> DataFrame:
    """Per encoding and length class, the largest ``p`` at which a token counts as ordinary.

    Benjamini and Hochberg's rule on a logarithmic grid, which only a count per
    step has to be shuffled for and which keeps tiny values apart.
    """
    steps = (tested.groupBy("encoding", "size_class", F.ceil(F.log(F.greatest("p", F.lit(_LEAST_P))) * _GRID).alias("step"))
             .agg(F.count("*").alias("tokens")))
    one = steps.alias("one").join(steps.alias("other"), ["encoding", "size_class"])
    ranked = one.groupBy("encoding", "size_class", F.col("one.step").alias("step")).agg(
        F.sum(F.when(F.col("other.step") <= F.col("one.step"), F.col("other.tokens")).otherwise(0)).alias("rank"),
        F.sum("other.tokens").alias("all"))
    passed = F.exp(F.col("step") / _GRID) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")
    return ranked.where(passed).groupBy("encoding", "size_class").agg(F.exp(F.max("step") / _GRID).alias("cut"))


def _ranked(spans: Column, rank: int) -> Column:
    """Spans that sort by start and then by their kind's rank."""
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), x["found"].alias("found")))


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda x: x["kind"] == kind)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` of every whole text, one row per input row.

    ``secrets`` is an array of ``start``, ``kind``, ``end`` and ``found``, in
    code points with the end exclusive, by start and then in the order of
    ``KINDS``. Within a kind, matches run from the left and do not overlap;
    ``random`` tokens do not overlap any other secret. A null or empty text has
    an empty array.
    """
    shared_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    found = texts.select(
        "doc_id", _matches(ASSIGNMENT).alias("assign"), _matches(ACCESS_KEY, F.contains("text", F.lit("AKIA"))).alias("access"),
        _matches(HEX_RUN).alias("hex"), _matches(TOKEN).alias("token"))
    assigned = F.filter("assign", lambda x: F.length(F.regexp_extract(x["found"], ASSIGNED_VALUE, 1)) >= 6)
    ranked = [_ranked(c, k) for k, c in enumerate((assigned, F.col("access"), F.col("hex")))]
    known = found.select("doc_id", F.concat(*ranked).alias("known"), "token")
    scanned = _apart(known).checkpoint()

    tokens = scanned.select("row", F.explode("other").alias("at")).select("row", "at", F.col("at.found").alias("token"))
    tested = _randomness(tokens).withColumn(
        "size_class", F.floor(F.log2(F.length("token").cast("double")) * 2)).checkpoint()
    random = (tested.join(_set_aside(tested), ["encoding", "size_class"], "left")
              .where(F.col("p") > F.coalesce("cut", F.lit(0.0)))
              .groupBy("row").agg(_ranked(F.collect_list("at"), 3).alias("random")))
    every = F.sort_array(F.when(F.col("random").isNull(), F.col("known")).otherwise(F.concat("known", "random")))
    kinds = F.array(*map(F.lit, KINDS))
    return scanned.join(random, "row", "left").select("doc_id", F.transform(every, lambda x: F.struct(
        x["start"].alias("start"), F.get(kinds, x["rank"]).alias("kind"), x["end"].alias("end"),
        x["found"].alias("found"))).alias("secrets"))


def joined_spans(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts by known form, a digest of their places, and all places as text.

    For audits that must not hold the secrets themselves: ``doc_id``,
    ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_sha256`` (of the
    known forms' joined places) and ``spans`` (all places).
    """
    secrets = find_secrets(docs, id_col, text_col)
    counts = [F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    base = F.filter("secrets", lambda x: x["kind"] != KINDS[-1])
    return secrets.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                          joined_spans(F.col("secrets")).alias("spans"))
