"""Size-checked lookup joins.

A lookup table (a category dictionary, a label index) is joined to a large
fact table.  The lookup side is broadcast only after its size in bytes has been
checked.  A larger one is joined by one shuffle join, whose hot keys Spark's
adaptive execution splits at run time (``spark.sql.adaptive.skewJoin.enabled``,
on by default), so one key may hold a third of all fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
#: What a row takes beside its text.
ROW_BYTES = 32


def table_bytes(text: str) -> Column:
    """Aggregate: about how many bytes the rows take in memory, given their text column."""
    return F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    lookup_bytes: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``lookup`` to ``facts`` on ``fact_key <=> lookup_key`` (null matches null).

    ``lookup`` must hold at most one row per key.  ``lookup_bytes`` may pass a
    known size to save the measuring job.
    """
    size = (lookup.agg(table_bytes(lookup_key)).first()[0] or 0) if lookup_bytes is None else lookup_bytes
    side = F.broadcast(lookup) if size <= broadcast_bytes else lookup
    return facts.join(side, facts[fact_key].eqNullSafe(lookup[lookup_key]), "left").drop(lookup[lookup_key])
