"""Composite DataFrame operators.

Where one Spark call is the whole operator (``select``, ``where``, ``drop``,
``union``) callers use it directly; the operators here name the recurring
multi-step shapes: frequency tables, top-k, top-n per group, labelled pivots,
lookup joins with a size-checked broadcast, and previews.
"""

from tessera.operators.aggregates import (
    count_distinct_values,
    count_present,
    frequency,
    summary,
)
from tessera.operators.display import preview
from tessera.operators.joins import (
    hot_keys,
    is_small,
    lookup_join,
    lookup_outer_join,
    salted_join,
)
from tessera.operators.network import page_rank, shortest_paths
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.reshape import labelled_pivot

__all__ = [
    "count_distinct_values",
    "count_present",
    "frequency",
    "hot_keys",
    "is_small",
    "labelled_pivot",
    "lookup_join",
    "lookup_outer_join",
    "page_rank",
    "preview",
    "salted_join",
    "shortest_paths",
    "summary",
    "top_k",
    "top_n_per_group",
]
