"""Where a pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,match:string>>"
# Built-in functions add to a list by copying it. So long lists are worked on in parts of this
# many items, which keeps the time in proportion to their length.
PART = 256


def with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, for which the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def in_parts(items: Column) -> Column:
    """A list as a list of lists of up to ``PART`` items."""

    def cut(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(PART))
        return F.transform(starts, lambda start: F.slice(own, start, PART))

    return with_value(items, cut)


def spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``: start, end and text of each.

    Positions count code points; ``end`` is exclusive. The pattern must not match the
    empty string. The text between matches tells how far each match is from the last
    one, so adding up lengths gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text is taken apart only where something matches.
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece).cast("long"))
    nothing = F.array().cast(SPAN)
    zero = F.lit(0).cast("long")

    def last_end(done: Column) -> Column:
        return F.coalesce(F.try_element_at(done, F.lit(-1))["end"], zero)

    def add(done: Column, item: Column) -> Column:
        start = last_end(done) + item["gap"]
        end = start + F.length(item["match"])
        return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"))))

    def placed(parts: Column) -> Column:
        """Spans counted from the end of the part before, moved to where that part ends."""
        ends = F.aggregate(parts, F.array(zero), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + last_end(part))))

        def move(part: Column, by: Column) -> Column:
            return F.transform(
                part, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match"))
            )

        return F.flatten(F.zip_with(parts, F.slice(ends, 1, F.size(parts)), move))

    matches = F.arrays_zip(found.alias("match"), between.alias("gap"))
    matches = F.filter(matches, lambda m: m["match"].isNotNull())  # what follows the last match has none
    parts = F.transform(in_parts(matches), lambda part: F.aggregate(part, nothing, add))
    return F.when(text.rlike(pattern), with_value(parts, placed)).otherwise(nothing)
