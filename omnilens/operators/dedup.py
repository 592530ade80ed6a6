"""Removing repeated deliveries.

Raw transaction lines and scans may arrive more than once; rows that share
their id are complete copies.  Jobs that sum amounts or quantities therefore
de-duplicate on the id *after* filtering and projecting, so the shuffle moves
only the narrow rows a job needs.  Because copies are equal in every column,
the de-duplication is a ``distinct`` over the id and the kept columns: a hash
aggregation whose map side removes copies inside a task before the shuffle.
(``dropDuplicates([id])`` would keep ``first`` of each other column, which
Spark plans as a sort-based aggregation when a string is among them.)  The id
is part of the key and spreads evenly, so a hot customer or store does not
concentrate the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``; ``columns`` (plus the key) are kept, others dropped."""
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    return df.distinct()


def distinct_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id`` of the transaction lines."""
    return distinct_by(df, "line_id", columns)


def distinct_scans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``scan_id`` of the store visit snapshot."""
    return distinct_by(df, "scan_id", columns)


def distinct_lines_within(df: DataFrame, group: list, columns: list[str]) -> DataFrame:
    """Repeated lines removed, keeping ``group`` keys for a later aggregation by them.

    ``group`` are columns (or named expressions) of the unit the caller will
    aggregate by, such as an order.  The distinct removes copies on the map
    side before its shuffle, which is keyed by the whole row, so neither a
    very large order nor a line delivered very many times lands in a single
    task.  The caller's aggregation by the group then combines on the map side
    as well, so its shuffle carries one partial row per group and task rather
    than the lines.
    """
    return df.select(*group, "line_id", *columns).distinct()
