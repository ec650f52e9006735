"""Reusable DataFrame operators: dedupe, currency conversion, ranking and top-k."""

from proculus.operators.dedupe import Sql, keep_first, latest_first, sort_key
from proculus.operators.fx import bounded_broadcast, usd_rates, with_usd_rate
from proculus.operators.ranking import rank_and_running_total, top_n_per_group
from proculus.operators.shaping import null_safe_join, stack_metrics, top_k, with_total

__all__ = [
    "Sql",
    "bounded_broadcast",
    "keep_first",
    "null_safe_join",
    "latest_first",
    "rank_and_running_total",
    "sort_key",
    "stack_metrics",
    "top_k",
    "top_n_per_group",
    "usd_rates",
    "with_total",
    "with_usd_rate",
]
