"""Deterministic customer samples.

Exploratory analyses often run on a fixed share of customers rather than a
random share of rows, so every line of a sampled customer is kept and the
same customers are chosen on every run and every table.  The choice is a
hash of the customer id, evaluated row by row: no shuffle and no driver work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_sample(df: DataFrame, fraction: float, key: str = "ugc_id", seed: int = 0) -> DataFrame:
    """Rows of a fixed ``fraction`` of all ``key`` values (nulls dropped)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    place = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40))
    return df.where(F.col(key).isNotNull() & (place < int(fraction * (1 << 40))))
