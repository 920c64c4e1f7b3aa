"""Helpers for replacing spans of text."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Edit(NamedTuple):
    """A ``replacement`` for the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


def merge_overlapping_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    """Return sorted, non-overlapping edits clipped to ``text_length``.

    An edit whose end precedes its start is treated as an insertion. An edit that starts inside an earlier
    one extends that edit's span, and its own replacement is discarded.
    """
    merged: list[Edit] = []
    for start, end, replacement in sorted(edits):
        start = min(max(start, 0), text_length)
        end = min(max(end, start), text_length)
        if merged and start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(end, merged[-1].end))
        else:
            merged.append(Edit(start, end, replacement))
    return merged


def edited(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Apply edits from ``merge_overlapping_edits`` to ``text[start:end]``. All edits must lie within that span."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
