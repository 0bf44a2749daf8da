"""Joins against small tables, broadcast only behind a size check.

A table is broadcast only after a row count proves it small. Beyond the bound
the join is left to the planner (sort-merge or shuffle-hash, with adaptive
execution free to switch at runtime), so a table that grows with the data never
overwhelms executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without further thought. Small lookup tables
# (per-group bounds, per-corpus sizes, top-k id lists) are far below it.
BROADCAST_MAX_ROWS = 200_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
            known_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Return ``(df, True)`` hinted for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` states a bound that holds by construction (one row per
    corpus, per group, per top-k term); it skips the counting job.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df), True
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when proven small."""
    side, _ = bounded(small, max_rows, known_rows)
    return big.join(side, on=on, how=how)


def collect_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list:
    """Collect a result whose size is bounded by construction, checking the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows on the driver, got more")
    return rows


def join_small_nullsafe(big: DataFrame, small: DataFrame, keys: Sequence[str],
                        how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
                        known_rows: int | None = None) -> DataFrame:
    """Like ``join_small`` but null keys match each other (``<=>``)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_small_nullsafe needs at least one key")
    side, _ = bounded(small, max_rows, known_rows)
    renamed = side.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                          *[c for c in side.columns if c not in keys])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__k_{k}" for k in keys])
