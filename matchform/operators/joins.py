"""Lookup joins whose broadcast is decided by a proven size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def is_broadcast(row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a lookup of at most ``row_bound`` rows is small enough to go to every task."""
    return row_bound is not None and row_bound <= limit


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_bound: int | None,
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a lookup table onto a fact table.

    ``row_bound`` is an upper bound on the lookup's rows, typically the row
    count of the table it was derived from (a Parquet count reads footers
    only).  The lookup is broadcast only when that bound is within ``limit``;
    otherwise the join is left to a shuffle join, which Adaptive Query
    Execution can still turn into a broadcast once it has measured the side.
    """
    if is_broadcast(row_bound, limit):
        lookup = F.broadcast(lookup)
    return fact.join(lookup, list(on), how)
