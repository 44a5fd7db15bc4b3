"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardiosift.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_IDS = 4_000_000
SALTS = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "*",
) -> DataFrame:
    """Join a narrow `lookup` table to `rows`, which should include a row identifier.

    The lookup is counted first and broadcast if it is small. Otherwise the join key is salted into
    `SALTS` buckets by hashing the `spread_by` columns, and the lookup is replicated for each salt.
    """
    lookup = checkpoint(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    salted = rows.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({spread_by}), {SALTS}))")
    )
    replicated = lookup.withColumn("_salt", expr(f"explode(sequence(0, {SALTS - 1}))"))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast materialized integer ids if there are few, to avoid shuffling wide rows in a semi or anti join."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
