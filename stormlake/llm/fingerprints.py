"""Document fingerprints as Merkle trees, with column expressions only.

A text is cut into sections at blank lines, sections into paragraphs at line
ends, and paragraphs into pieces of a few words. A piece's code is a short
hash. The codes of a paragraph make its hash, those of the paragraphs their
section's, and those of the sections the root. The fingerprint is the root
followed by the leaves in order, so every inner node can be had from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Least characters of a piece, which then runs to the end of its word, and hexadecimal digits of its code.
PIECE = 24
DIGITS = 8


def _hex(value: Column, digits: int) -> Column:
    return F.lower(F.substring(F.lpad(F.hex(value), 16, "0"), 17 - digits, digits))


def _root(leaves: Column) -> Column:
    """Hash of the sections' hashes, which are hashes of their paragraphs' hashes."""
    paragraph = lambda codes: F.xxhash64(codes)
    section = lambda part: F.xxhash64(F.transform(F.split(part, r"\."), paragraph))
    return _hex(F.xxhash64(F.transform(F.split(leaves, "/"), section)), 16)


def leaves(text: Column) -> Column:
    """Codes of all pieces: paragraphs are parted by a point, sections by a slash."""
    piece = lambda part: _hex(F.xxhash64(part), DIGITS)
    pieces = lambda line: F.array_join(F.transform(F.regexp_extract_all(line, F.lit(rf"(?s).{{1,{PIECE}}}[^ ]*+ ?"), F.lit(0)), piece), "")
    section = lambda part: F.array_join(F.transform(F.split(part, "\n"), pieces), ".")
    return F.array_join(F.transform(F.split(text, r"\n[\n\r\t ]*\n"), section), "/")


def fingerprint(text: Column) -> Column:
    """Root and leaves of a text; equal texts have equal fingerprints, and null counts as empty.

    The root also covers the text's own hash, so texts that differ in blank
    lines alone have different roots.
    """
    text = F.coalesce(text, F.lit(""))
    found = leaves(text)
    return F.concat(_hex(F.xxhash64(_root(found), text), 16), F.lit(":"), found)


def codes(print_: Column) -> Column:
    """The different piece codes of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 for equal roots, else twice the shared codes over all codes."""
    a, b = codes(one), codes(other)
    shared = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(F.least(shared, F.lit(1.0)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _equal_from_start(one: Column, other: Column) -> Column:
    """How many entries two arrays share from their start on."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(one)).otherwise(differs.cast("int") - 1)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Numbers, from 0, of the new text's paragraphs that were put in or changed.

    Branches that both trees have at their start or end are passed over. Of
    those between, a paragraph is edited unless the old text has the same
    branch there. So a line put in counts alone, and lines after it don't. A
    removed paragraph has no number. Equal texts give an empty array.
    """
    branches = lambda print_: F.split(F.substring_index(print_, ":", -1), "[./]")

    def without_ends(both: Column) -> Column:
        before, after = both["before"], both["after"]
        shorter = F.least(F.size(before), F.size(after))
        ends = F.struct(_equal_from_start(before, after).alias("head"), _equal_from_start(F.reverse(before), F.reverse(after)).alias("tail"))

        def cut(equal: Column) -> Column:
            head, tail = equal["head"], F.least(equal["tail"], shorter - equal["head"])
            middle = lambda parts: F.slice(parts, head + 1, F.size(parts) - head - tail)
            return F.struct(head.alias("head"), middle(before).alias("before"), middle(after).alias("after"))

        return _with(ends, cut)

    def numbers(rest: Column) -> Column:
        # Each branch is looked up in the shorter of two lists: those that stayed, or those that are new.
        lists = F.struct(F.array_intersect(rest["after"], rest["before"]).alias("stayed"), F.array_except(rest["after"], rest["before"]).alias("fresh"))

        def pick(found: Column) -> Column:
            is_new = lambda part: F.when(F.size(found["stayed"]) < F.size(found["fresh"]), ~F.array_contains(found["stayed"], part)).otherwise(F.array_contains(found["fresh"], part))
            return F.array_compact(F.transform(rest["after"], lambda part, at: F.when(is_new(part), at + rest["head"])))

        return _with(lists, pick)

    return _with(_with(F.struct(branches(old).alias("before"), branches(new).alias("after")), without_ends), numbers)
