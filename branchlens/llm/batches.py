"""Portions of Arrow batches, so that tasks hold a bounded amount of text besides the batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_slices(texts: pa.Array, chars: int) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a batch up to some ``chars`` signs, with the place of the first; null is an empty text."""
    start, part, length = 0, [], 0
    for at, value in enumerate(texts, 1):
        text = value.as_py() or ""
        part.append(text)
        length += len(text)
        if length >= chars:
            yield start, part
            start, part, length = at, [], 0
    if part:
        yield start, part
