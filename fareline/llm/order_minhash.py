"""Fingerprints of documents that reflect the order of their words.

Order MinHash: every run of words gets a number for its occurrence in the text, so
that repetitions count. A hash picks a few of these numbered runs, and what goes into the
fingerprint is the tuple of those picked, in the order in which the text has them. Two
texts agree in an entry only if they have the same runs in the same order there, which
makes the share of equal entries fall with the edit distance.

One hash serves all entries: it deals the runs over two cells for each entry, and the
smallest in a cell is picked. A fingerprint is one expression of Spark's own functions
over one text: nothing is exploded or shuffled, and sorting the hashes of a text both
numbers its runs and finds the smallest of each cell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES = 64
#: Longer words count as several, so that texts without spaces have an order, too.
WORD = r"[^\x20\x09-\x0D]{1,16}"
_NONE = "...."
#: The low bits of a packed number hold a run's place in the text, the high bits its hash.
#: Places beyond the last one count as the last.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_CELL_BITS = 57  # the seven bits above these name the cell


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _pack(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)


def _starts(ordered: Column, bits: int) -> Column:
    """Where the numbers of an ordered array begin to differ above their low ``bits``."""
    return F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (
        F.shiftrightunsigned(F.get(ordered, i), bits) != F.shiftrightunsigned(F.get(ordered, i - 1), bits)))


def _numbered(runs: Column) -> Column:
    """Ordered runs, each hashed again together with the number of its occurrence."""

    def group(starts: Column) -> Column:
        def number(start: Column, j: Column) -> Column:
            last = F.coalesce(F.get(starts, j + 1), F.size(runs)) - 1
            return F.transform(F.sequence(start, last), lambda i: _pack(
                F.xxhash64(F.shiftrightunsigned(F.get(runs, i), _PLACE_BITS), i - start), F.get(runs, i).bitwiseAND(F.lit(_PLACE))))

        return F.flatten(F.transform(starts, number))

    return _let(_starts(runs, _PLACE_BITS), group)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 64 entries of four characters, ``....`` where a short
    text has no run. Equal texts have equal fingerprints; NULL and blank ones have no
    entry at all."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    runs = _let(words, lambda ws: F.sort_array(F.transform(ws, lambda w, i: _pack(
        F.xxhash64(w, F.get(ws, i + 1)), F.least(i, F.lit(_PLACE)).cast("long")))))
    # The largest number of each cell stands for none, so that every cell has a smallest.
    none = F.transform(F.sequence(F.lit(0), F.lit(2 * ENTRIES - 1)), lambda c: F.shiftleft(c.cast("long"), _CELL_BITS).bitwiseOR(F.lit((1 << _CELL_BITS) - 1)))
    numbered = _let(runs, lambda r: F.when(F.size(r) > 0, _numbered(r)).otherwise(F.array().cast("array<bigint>")))
    picked = _let(F.sort_array(F.concat(numbered, none)), lambda o: F.transform(_starts(o, _CELL_BITS), lambda i: F.get(o, i)))

    def entry(a: Column, b: Column) -> Column:
        first, second = (F.shiftrightunsigned(x, _PLACE_BITS) for x in (a, b))
        empty = (1 << _CELL_BITS) - 1
        in_order = F.when(a.bitwiseAND(F.lit(_PLACE)) <= b.bitwiseAND(F.lit(_PLACE)), F.xxhash64(first, second)).otherwise(F.xxhash64(second, first))
        return (F.when((a.bitwiseAND(F.lit(empty)) == empty) & (b.bitwiseAND(F.lit(empty)) == empty), F.lit(_NONE))
                .otherwise(F.lower(F.lpad(F.hex(in_order.bitwiseAND(F.lit(0xFFFF))), 4, "0"))))

    return _let(picked, lambda p: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(ENTRIES - 1)), lambda i: entry(F.get(p, i * 2), F.get(p, i * 2 + 1))), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal entries of two fingerprints, among those that either has;
    1 if neither has any."""

    def entries(c: Column) -> Column:
        return _let(c, lambda x: F.transform(F.sequence(F.lit(0), F.lit(ENTRIES - 1)), lambda i: F.substring(x, i * 4 + 1, F.lit(4))))

    equal = F.zip_with(entries(a), entries(b), lambda x, y: F.when((x != _NONE) | (y != _NONE), x == y))
    return _let(F.filter(equal, lambda e: e.isNotNull()), lambda es: F.when(F.size(es) == 0, F.lit(1.0)).otherwise(F.size(F.filter(es, lambda e: e)) / F.size(es)))
