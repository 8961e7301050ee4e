"""Positions of consecutive pieces of text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths are added up within runs of so many pieces, then over the runs: each sum that is added to an array copies it.
RUN = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once; an expression inside a lambda is computed for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums(sizes: Column) -> Column:
    """0, then the sum of the first size, of the first two, and so on."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda found, size: F.array_append(found, F.element_at(found, -1) + size))


def offsets(pieces: Column) -> Column:
    """Where each of the ``pieces`` starts, in code points, when they are joined; then where the last one ends."""
    def starts(sizes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor(F.greatest(F.size(sizes) - 1, F.lit(0)) / RUN).cast("int"))
        return F.transform(firsts, lambda run: _sums(F.slice(sizes, run * RUN + 1, F.lit(RUN))))

    def moved(runs: Column) -> Column:
        before = _sums(F.transform(runs, lambda run: F.element_at(run, -1)))
        # A run's end is the next one's start, so only the last run keeps it.
        parts = F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, start: F.transform(
            F.slice(run, F.lit(1), F.size(run) - 1), lambda at: at + start))
        return F.concat(F.flatten(parts), F.slice(before, F.lit(-1), F.lit(1)))

    return _with(F.transform(pieces, F.char_length), lambda sizes: _with(starts(sizes), moved))


def match_spans(text: Column, pattern: str) -> Column:
    """``(start, end)`` of each match of a regular expression, leftmost first and not overlapping."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.flatten(F.zip_with(F.split(text, pattern, -1), matches,
                                  lambda gap, match: F.array(gap, F.coalesce(match, F.lit("")))))
    # Gaps and matches alternate: match i is piece 2i + 1, counted from 0.
    ends = F.sequence(F.lit(1), F.size(matches))
    spans = _with(offsets(pieces), lambda at: F.transform(ends, lambda i: F.struct(
        F.element_at(at, 2 * i).alias("start"), F.element_at(at, 2 * i + 1).alias("end"))))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.size(matches) > 0, spans).otherwise(none)
