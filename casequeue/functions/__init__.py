"""Column expressions used by the operators."""

from casequeue.functions.columns import (
    bucket_end,
    bucket_start,
    day_rank_order,
    drain_ratio,
    exact_money,
    is_outgoing,
    money_sum,
    nan_to_null,
    primary_reason_text,
    priority_score,
    reason_code,
    strip_blanks,
)

__all__ = [
    "bucket_end",
    "bucket_start",
    "day_rank_order",
    "drain_ratio",
    "exact_money",
    "is_outgoing",
    "money_sum",
    "nan_to_null",
    "primary_reason_text",
    "priority_score",
    "reason_code",
    "strip_blanks",
]
