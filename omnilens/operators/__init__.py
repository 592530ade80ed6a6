"""Reusable DataFrame compositions used by the analytic jobs."""

from omnilens.operators.dedup import distinct_by, distinct_lines, distinct_lines_within, distinct_scans
from omnilens.operators.joins import left_join_spread_nulls
from omnilens.operators.sampling import customer_sample
from omnilens.operators.ranking import exact_ntile, first_by, tile_of, with_positions

__all__ = [
    "customer_sample",
    "distinct_by",
    "distinct_lines",
    "distinct_lines_within",
    "distinct_scans",
    "exact_ntile",
    "first_by",
    "left_join_spread_nulls",
    "tile_of",
    "with_positions",
]
