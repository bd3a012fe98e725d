"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text's units are its lines. Two cuts drawn from the document's id part them into
prefix, middle and suffix. Each batch goes through a pipeline of whole-column Arrow
steps; no text is handled on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # untouched; prefix, suffix, middle; suffix, prefix, middle
SLICE_BYTES = 16_000_000  # text handled at once; a longer text is handled alone
RESULT = "n long, form string, prefix_chars long, middle_chars long, text string"


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def line_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lines of all texts with their line ends, the text each belongs to, and its place there."""
    lists = pc.split_pattern(texts, "\n")
    lines, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    sizes = lists.value_lengths().to_numpy()
    place = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = place == np.repeat(sizes, sizes) - 1
    units = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n"), "")
    there = pc.not_equal(units, "")  # nothing follows the last line end
    kept = there.to_numpy(zero_copy_only=False)
    return units.filter(there), parent[kept], place[kept]


def joined_units(units: pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive units joined to one text for each count."""
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), "")


def rearrange(texts: pa.Array, numbers: list[np.ndarray], rate: int, suffix_first_rate: int) -> pa.StructArray:
    """Cut and rearrange texts without nulls; ``numbers`` are the four draws of each."""
    units, parent, place = line_units(texts)
    n = np.bincount(parent, minlength=len(texts))
    one, other = numbers[0] % (n + 1), numbers[1] % (n + 1)
    start, end = np.minimum(one, other), np.maximum(one, other)
    role = (place >= start[parent]).astype(int) + (place >= end[parent])
    prefix, middle, suffix = (
        joined_units(units.filter(pa.array(role == i)), counts) for i, counts in enumerate((start, end - start, n - end))
    )
    plain = pc.or_(pc.equal(texts, ""), pa.array(numbers[2] % 100 >= rate))
    for sign in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, sign))
    suffix_first = pa.array(numbers[3] % 100 < suffix_first_rate)
    moved = pc.if_else(
        suffix_first,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
    )
    length = lambda part: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64()))
    columns = {
        "n": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SPM, PSM)),
        "prefix_chars": length(prefix),
        "middle_chars": length(middle),
        "text": pc.if_else(plain, texts, moved),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Places to cut a batch, so that each portion holds some ``SLICE_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield slice(start, end)
        start = end


def fill_in_middle(text: Column, key: Column, seed: int = 7, rate: int = 100, suffix_first_rate: int = 50) -> Column:
    """Struct of a text's number of lines ``n``, its ``form``, lengths of prefix and middle, and the rearranged ``text``.

    ``rate`` per cent of the texts are rearranged, ``suffix_first_rate`` per cent of
    those with the suffix first. The others stay plain, with null lengths; so do
    empty and null texts, which give an empty text, and texts that hold one of the
    signs. Equal keys draw alike. Texts are handled whole; the longest must fit in a
    task several times.
    """

    def of_batch(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        drawn = [x.to_numpy() for x in numbers]
        parts = [rearrange(texts[at], [x[at] for x in drawn], rate, suffix_first_rate) for at in slices(texts)]
        return pa.concat_arrays(parts) if parts else rearrange(texts, drawn, rate, suffix_first_rate)

    return F.arrow_udf(of_batch, RESULT).asNondeterministic()(text, *draws(key, seed))


def restore(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    after = lambda sign: F.substring_index(text, sign, -1)
    between = lambda sign, following: F.substring_index(after(sign), following, 1)
    prefix_first = F.concat(between(PREFIX, SUFFIX), after(MIDDLE), between(SUFFIX, MIDDLE))
    suffix_first = F.concat(between(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == PLAIN, text).when(form == SPM, suffix_first).otherwise(prefix_first)
