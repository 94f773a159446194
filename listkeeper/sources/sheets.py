"""Reading one named sheet from a folder of spreadsheet workbooks (.xlsx).

Workbooks are read with Spark's ``binaryFile`` source and decoded on the
executors, one workbook per task slot, with ``mapInPandas``; the driver only
plans. An .xlsx file is a zip of XML parts, so the decoder needs nothing but
``zipfile`` and ``xml.etree``: it resolves the sheet's part through the
workbook relationships, reads shared and inline strings, and binds the
requested columns by the header row's names.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from typing import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for s in wb.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{_NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_NS['pr']}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def read_sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of one sheet as lists of cell texts (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return []
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        root = ElementTree.fromstring(z.read(part))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{{{_NS['m']}}}c")):
            ref = _CELL_REF.match(c.get("r") or "")
            col = _column_index(ref.group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text
            cells[col] = value if value != "" else None
        width = max(cells, default=-1) + 1
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_sheets(spark: SparkSession, path: str, sheet: str, columns: Sequence[str],
                glob: str = "*.xlsx") -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook under ``path``.

    Output columns: ``source`` (workbook path), ``row`` (1-based data row) and
    each of ``columns`` as strings, bound by the header row's names (missing
    headers read as null). Workbooks without that sheet contribute no rows.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return sheet_rows(files, sheet, columns)


def sheet_rows(files: DataFrame, sheet: str, columns: Sequence[str]) -> DataFrame:
    """As ``scan_sheets``, over workbooks given as rows of ``path`` and ``content``."""
    cols = list(columns)
    out_schema = ", ".join(["source string", "row int"] + [f"`{c}` string" for c in cols])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, content in zip(batch["path"], batch["content"]):
                rows = read_sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                where = {name: header.index(name) if name in header else None for name in cols}
                data = {"source": [], "row": []}
                data.update({c: [] for c in cols})
                for n, r in enumerate(rows[1:], start=1):
                    data["source"].append(source)
                    data["row"].append(n)
                    for c in cols:
                        i = where[c]
                        data[c].append(r[i] if i is not None and i < len(r) else None)
                yield pd.DataFrame(data, columns=["source", "row"] + cols)

    return files.mapInPandas(decode, out_schema)
