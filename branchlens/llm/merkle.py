"""Document fingerprints as Merkle trees over sections and paragraphs.

A section ends at an empty line, a paragraph at a line break. Each paragraph has
a digest of its text, each section one of its paragraphs' digests, and the root
one of the sections'. Equal roots mean equal texts. Where roots differ, only
branches with differing digests need a look to find the edits. Paragraphs also
carry short hashes of their pieces. These are cut where the text itself suggests
it, so that an inserted word changes one piece and not all that follow.

A tree is a struct of the ``root`` digest and ``sections``, each with ``digest``
and ``paragraphs``, each of those with ``digest`` and ``pieces``. As text it is
about a tenth to a quarter as long as the document. Null counts as the empty
text. Time and memory grow in proportion to a text's length, whatever that is.

Everything is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece ends behind a word with one of these last letters, some 50 characters on average, or behind a CJK stop.
PIECE = r"(?s).{0,254}?(?:[dkm1-4]\s|[、。，])|.{1,256}"
PIECE_DIGITS = 6  # hex digits of a piece's hash
BRANCH_DIGITS = 12  # hex digits kept of the digests below the root
PIECES = "array<int>"


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, "").cast("binary"), 256)


def merkle_tree(text: Column) -> Column:
    """Tree of a text."""

    def paragraph(value: Column) -> Column:
        pieces = F.regexp_extract_all(value, F.lit(PIECE), F.lit(0))
        short = F.transform(pieces, lambda p: F.xxhash64(p).bitwiseAND(F.lit(16**PIECE_DIGITS - 1)).cast("int"))
        return F.struct(F.sha2(value.cast("binary"), 256).alias("digest"), short.alias("pieces"))

    kept = lambda node, below: F.struct(F.left(node["digest"], F.lit(BRANCH_DIGITS)).alias("digest"), below)
    shorter = lambda section: F.transform(section["paragraphs"], lambda p: kept(p, p["pieces"].alias("pieces")))
    section = lambda paragraphs: F.struct(_digest(paragraphs["digest"]).alias("digest"), paragraphs.alias("paragraphs"))
    root = lambda sections: F.struct(
        _digest(sections["digest"]).alias("root"),
        F.transform(sections, lambda s: kept(s, shorter(s).alias("paragraphs"))).alias("sections"),
    )
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))
    # A one-element array binds the value, so that each level is worked out once.
    return F.transform(F.array(F.transform(paragraphs, section)), root)[0]


def fingerprint_text(tree: Column) -> Column:
    """A tree as text: root|section.paragraph-pieces.paragraph-pieces|section..., all in hex."""
    piece = lambda p: F.lpad(F.lower(F.hex(p)), PIECE_DIGITS, "0")
    paragraph = lambda p: F.concat(p["digest"], F.lit("-"), F.array_join(F.transform(p["pieces"], piece), ""))
    section = lambda s: F.concat(s["digest"], F.lit("."), F.array_join(F.transform(s["paragraphs"], paragraph), "."))
    return F.concat(tree["root"], F.lit("|"), F.array_join(F.transform(tree["sections"], section), "|"))


def read_fingerprint(fingerprint: Column) -> Column:
    """The tree that ``fingerprint_text`` wrote."""
    after_first = lambda parts: F.slice(parts, F.lit(2), F.size(parts))
    hashes = lambda p: F.regexp_extract_all(F.substring_index(p, "-", -1), F.lit(f".{{{PIECE_DIGITS}}}"), F.lit(0))
    pieces = lambda p: F.transform(hashes(p), lambda h: F.conv(h, 16, 10).cast("int"))
    paragraph = lambda p: F.struct(F.substring_index(p, "-", 1).alias("digest"), pieces(p).alias("pieces"))
    section = lambda s: F.struct(
        F.substring_index(s, ".", 1).alias("digest"), F.transform(after_first(F.split(s, r"\.")), paragraph).alias("paragraphs")
    )
    sections = F.transform(after_first(F.split(fingerprint, r"\|")), section)
    return F.struct(F.substring_index(fingerprint, "|", 1).alias("root"), sections.alias("sections"))


def _differing(one: Column, other: Column) -> Column:
    """Paragraphs whose digests differ, from the root down: ``section``, ``paragraph``, and the pieces in ``one`` and ``other``."""
    both = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    differs = lambda pair: ~pair["x"]["digest"].eqNullSafe(pair["y"]["digest"])
    pieces = lambda node: F.coalesce(node["pieces"], F.array().cast(PIECES))

    def within(sections: Column, i: Column) -> Column:
        old, new = sections["x"]["paragraphs"], sections["y"]["paragraphs"]
        pairs = F.zip_with(F.coalesce(old, F.slice(new, 1, 0)), F.coalesce(new, F.slice(old, 1, 0)), both)
        found = lambda pair, j: F.struct(
            differs(pair).alias("differs"), i.alias("section"), j.alias("paragraph"),
            pieces(pair["x"]).alias("one"), pieces(pair["y"]).alias("other"),
        )
        return F.when(differs(sections), F.filter(F.transform(pairs, found), lambda p: p["differs"]))

    places = F.transform(F.zip_with(one["sections"], other["sections"], both), within)
    return F.flatten(F.filter(places, lambda found: found.isNotNull()))


def likeness(one: Column, other: Column) -> Column:
    """Share of pieces two trees have in common, 0 to 1; 1 for equal texts.

    Only pieces in branches that differ are compared; text that moved still counts as common.
    """
    n_pieces = lambda tree: F.size(F.array_distinct(F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["pieces"])))))

    def share(found: Column) -> Column:
        old, new = F.flatten(found["one"]), F.flatten(found["other"])
        unlike = F.size(F.array_except(old, new)) + F.size(F.array_except(new, old))
        return 1 - unlike / F.greatest(n_pieces(one) + n_pieces(other), F.lit(1))

    return F.when(one["root"] == other["root"], F.lit(1.0)).otherwise(F.transform(F.array(_differing(one, other)), share)[0])


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Where two trees differ: (``section``, ``paragraph``) positions from 0.

    A branch that only one tree has counts as changed.
    """
    return F.transform(_differing(before, after), lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
