"""Reusable DataFrame operators shared by the warehouse layers."""

from shopmart.operators.basic import (
    distinct_records,
    earliest_per_key,
    latest_per_key,
    money_sum,
)
from shopmart.operators.periods import explode_periods, unpivot_periods
from shopmart.operators.ranking import top_k_per_group
from shopmart.operators.sequences import step_transitions

__all__ = [
    "distinct_records",
    "earliest_per_key",
    "explode_periods",
    "latest_per_key",
    "money_sum",
    "step_transitions",
    "top_k_per_group",
    "unpivot_periods",
]
