"""Splitting text into the pieces that byte-level BPE merges separately."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z]) ")


def safe_sections(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Cut a long text into sections of about ``size`` characters that split alike.

    A space after an ASCII letter or digit always starts a new piece, whatever
    follows, so the pieces of the sections are the pieces of the whole text. A
    text without such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text
