"""Cuts a batch of texts into portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PORTION_CHARS = 4_000_000


def portions(texts: pa.Array, chars: int = PORTION_CHARS) -> Iterator[list[str]]:
    """Runs of ``texts`` (null: empty) with about ``chars`` characters together, in order.

    A longer text is a portion by itself.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        own = text.as_py() or ""
        if held and size + len(own) > chars:
            yield held
            held, size = [], 0
        held.append(own)
        size += len(own)
    if held:
        yield held
