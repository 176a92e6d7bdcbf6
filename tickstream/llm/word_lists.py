"""Lower-case words of letters, read from texts of any length in bounded steps."""

from __future__ import annotations

import re
from collections.abc import Iterator

STEP = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")
_BREAK = re.compile(r"[\W\d_]")


def letter_words(text: str | None) -> Iterator[list[str]]:
    """The words of ``text`` in order, as lists that each cover about a million characters."""
    text, at = text or "", 0
    while at < len(text):
        stop = _BREAK.search(text, at + STEP) if at + STEP < len(text) else None
        end = stop.start() if stop else len(text)
        yield _WORD.findall(text[at:end].lower())
        at = end
