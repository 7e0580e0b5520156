"""Spans found in texts: their column type and how reports summarise them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets count code points, the end is exclusive.  ``pattern`` tells spans of
# the fixed patterns from those that the method added.
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"


def by_pattern(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["pattern"])


def count_kind(spans: Column, kind: str) -> Column:
    """How many pattern spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["pattern"] & (s["kind"] == kind))).cast("long")


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                     s["end"].cast("string"))), ",")
