"""Segment rules and the segment lookups used by reports and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven segment labels, spelled as stored (no apostrophe in "Cant Lose Them").
SEGMENTS = [
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Cant Lose Them",
    "Hibernating",
    "Others",
]

# Chart colour of each segment, and the colour of any other value.
SEGMENT_COLOURS = {
    "Champions": "#2E7D32",
    "Loyal Customers": "#558B2F",
    "Potential Loyalists": "#9CCC65",
    "At Risk": "#FB8C00",
    "Cant Lose Them": "#E53935",
    "Hibernating": "#757575",
    "Others": "#BDBDBD",
}
DEFAULT_COLOUR = "#95a5a6"

# Recommended marketing action per segment; segments not listed have none.
SEGMENT_ACTIONS = {
    "Champions": "Récompenser",
    "Loyal Customers": "Fidéliser",
    "Potential Loyalists": "Convertir",
    "At Risk": "Reconquérir",
    "Others": "Ignorer",
}


def segment_of(r: Column, f: Column) -> Column:
    """The first matching segment rule on the recency and frequency scores.

    The monetary score plays no part. Rules, in order: r>=4,f>=4 Champions;
    r>=3,f>=3 Loyal Customers; r>=4,f>=2 Potential Loyalists; r>=3,f>=2 At Risk;
    r<3,f>=4 Cant Lose Them; r<3,f>=2 Hibernating; anything else Others.
    """
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f >= 2), "Potential Loyalists")
        .when((r >= 3) & (f >= 2), "At Risk")
        .when((r < 3) & (f >= 4), "Cant Lose Them")
        .when((r < 3) & (f >= 2), "Hibernating")
        .otherwise("Others")
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def segment_colour(segment: Column) -> Column:
    """Colour of a segment label (exact text), the default colour otherwise."""
    return F.coalesce(_lookup(SEGMENT_COLOURS, segment), F.lit(DEFAULT_COLOUR))


def segment_action(segment: Column) -> Column:
    """Marketing action of a segment label (exact text), null otherwise."""
    return _lookup(SEGMENT_ACTIONS, segment)
