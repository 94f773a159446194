"""Removal of passages that repeat within and across documents.

A text is laid out in lines: a line ends at a line break, after a word that ends
in one of certain letters or marks, or after twelve words. The words themselves
thus say where lines end, and copies fall into step wherever they start. Every
script has such letters; Chinese and Japanese characters count as words of their
own. Every three consecutive lines form a window; a window that occurs again
later in the corpus marks its three lines there, and marked lines are dropped.
Windows overlap, so a repeated passage is covered but for the words before its
first common line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
LINE_WORDS = 12
#: Marks, and a few letters and a digit for texts without marks.
LINE_ENDS = ".!?,;:gklmyGKLMY7"
#: Shorter windows (in UTF-8 bytes) repeat by chance and mark nothing.
WINDOW_BYTES = 60
#: The last character that ``LINE_ENDS`` decides on.
_LATIN = 0x36F
_IDEOGRAPHS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"


def _every(first: int, last: int, step: int, width: int) -> str:
    """A part of a character class: of every ``step`` characters the first ``width``."""
    return "".join(rf"\x{{{c:X}}}-\x{{{c + width - 1:X}}}" for c in range(first, last, step))


# A fifth of the characters of alphabets, a sixteenth of those that are words themselves, and their marks.
_OTHER_ENDS = (_every(0x380, 0x2000, 32, 6) + _every(0x3040, 0x3100, 32, 2) + _every(0x3400, 0xA000, 512, 32)
               + r"\x{3001}\x{3002}\x{FF01}\x{FF0C}\x{FF1A}\x{FF1B}\x{FF1F}\x{6D4}\x{60C}\x{964}")
_GOES_ON = rf"(?<![{LINE_ENDS}])(?:(?<=[\x00-\x{{{_LATIN:X}}}])|(?<![{_OTHER_ENDS}]))"


def _line(word: str) -> str:
    return (rf"([^\S\n]*+(?:{word}{_GOES_ON}[^\S\n]*+){{0,{LINE_WORDS - 1}}}{word}[^\S\n]*+\n?+"
            r"|\n|[^\S\n]++)")


def laid_out(text: Column) -> Column:
    """The text's lines; joined again they give the text."""
    spaced = F.regexp_extract_all(text, F.lit(_line(r"\S++")), F.lit(1))
    mixed = F.regexp_extract_all(text, F.lit(_line(rf"(?:[^\s{_IDEOGRAPHS}]++|[{_IDEOGRAPHS}])")), F.lit(1))
    return F.when(text.rlike(f"[{_IDEOGRAPHS}]"), mixed).otherwise(spaced)


def _windows(lines: DataFrame) -> DataFrame:
    """``doc``, ``place`` and ``window`` (a hash) of every window that is long enough."""
    bare = lines.select("doc", F.transform("lines", lambda s: F.trim(F.regexp_replace(s, r"\s+$", ""))).alias("bare"))

    def window(i: Column) -> Column:
        three = [F.get("bare", i + k) for k in range(WINDOW_LINES)]
        long_enough = sum((F.octet_length(x) for x in three[1:]), F.octet_length(three[0])) >= WINDOW_BYTES
        return F.when(long_enough, F.xxhash64(*three))

    starts = F.when(F.size("bare") >= WINDOW_LINES, F.sequence(F.lit(0), F.size("bare") - WINDOW_LINES))
    return (bare.select("doc", F.posexplode(F.transform(starts, window)).alias("place", "window"))
            .where("window is not null"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str | None = None) -> DataFrame:
    """``docs`` with every line dropped that belongs to an earlier passage's repeat.

    The first occurrence, by id and then by place, stays. All columns and rows
    are returned; a text of which nothing is left becomes empty. ``count_col``
    names an added column with the number of dropped lines. Texts of fewer than
    three lines, null texts and rows with a null id stay as they are. Rows that
    share an id are told apart by their text; equal ones are treated alike.
    """
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                        F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    lines = keyed.where("doc is not null and body is not null").select("doc", laid_out(F.col("body")).alias("lines"))
    # Dealt by window once, for the grouping and for the join.
    windows = _windows(lines).repartition("window")
    repeated = (windows.groupBy("window")
                .agg(F.count("*").alias("uses"), F.min(F.struct("doc", "place")).alias("first"))
                .where("uses > 1").select("window", "first"))
    later = windows.join(repeated, "window").where(F.struct("doc", "place") > F.col("first"))
    marks = later.groupBy("doc").agg(F.collect_set("place").alias("places"))

    covered = F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.array(*[p + k for k in range(WINDOW_LINES)]))))
    marked = keyed.join(marks, "doc", "left").select(
        "row", "body", F.when(F.col("places").isNotNull(), laid_out(F.col("body"))).alias("lines"), covered.alias("covered"))
    # Marks sort before the line at the same place, so a line looks only at its neighbour.
    merged = F.sort_array(F.concat(
        F.transform("lines", lambda s, i: F.struct(i.alias("place"), F.lit(1).alias("kind"), s.alias("line"))),
        F.transform("covered", lambda p: F.struct(p.alias("place"), F.lit(0).alias("kind"), F.lit("").alias("line")))))
    sorted_lines = marked.select("row", "body", F.size("covered").alias("dropped"), merged.alias("merged"))
    kept = F.filter("merged", lambda x, i: (x["kind"] == 1) & F.coalesce(
        (F.get("merged", i - 1)["kind"] == 1) | (F.get("merged", i - 1)["place"] != x["place"]), F.lit(True)))
    text = F.when(F.col("merged").isNull(), F.col("body")).otherwise(
        F.array_join(F.transform(kept, lambda x: x["line"]), ""))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.when(F.col("merged").isNull(), 0).otherwise(F.col("dropped")).cast("long").alias(count_col))
    return sorted_lines.select(*columns)
