"""Shared column expressions and how rows are dealt to tasks."""

from shelfwise.functions.columns import (day, month_text, pence, pounds, ratio, round_half_up,
                                         stock_label, sum_pence, year_days)
from shelfwise.functions.partitions import spread

__all__ = ["day", "month_text", "pence", "pounds", "ratio", "round_half_up", "spread", "stock_label",
           "sum_pence", "year_days"]
