"""Spans found in texts: one column format and its digests.

A span has a kind and code-point offsets, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def find_spans(finder: Callable[[], Callable[[str], list[Span]]], text: Column) -> Column:
    """Spans of every text; ``finder`` makes the search function once per batch of rows."""

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        find = finder()
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(t or "")]
                          for t in texts], dtype=object)

    return run(text)


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def only(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def digest(spans: Column) -> Column:
    """SHA-256 of the written spans in lowercase hexadecimal."""
    return F.sha2(written(spans).cast("binary"), 256)
