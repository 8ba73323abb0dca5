"""Table operators: first rows per key, ranks, shares and joins."""

from mixlens.operators.dedup import asc_nulls_last_key, first_per_key
from mixlens.operators.joins import left_join_on_nonnull_key
from mixlens.operators.ranks import rank_with_nulls_apart, ranks_with_nulls_apart
from mixlens.operators.shares import share_of_total

__all__ = [
    "asc_nulls_last_key",
    "first_per_key",
    "left_join_on_nonnull_key",
    "rank_with_nulls_apart",
    "ranks_with_nulls_apart",
    "share_of_total",
]
