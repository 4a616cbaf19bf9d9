"""Scalar Column expressions: dates and local time, benefit text, masking, page text."""

from shopmart.functions.dates import (
    date_lit,
    in_log_partitions,
    local_date,
    local_time,
    log_day,
    whole_seconds_between,
)
from shopmart.functions.html import body_text
from shopmart.functions.text import (
    ACTIVITY_BENEFIT_TEMPLATES,
    COUPON_BENEFIT_TEMPLATES,
    benefit_rule,
    mask_personal_data,
)

__all__ = [
    "ACTIVITY_BENEFIT_TEMPLATES",
    "COUPON_BENEFIT_TEMPLATES",
    "benefit_rule",
    "body_text",
    "date_lit",
    "in_log_partitions",
    "local_date",
    "local_time",
    "log_day",
    "mask_personal_data",
    "whole_seconds_between",
]
