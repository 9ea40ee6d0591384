"""Reusable DataFrame operators."""

from rentwise.operators.currency import convert_currency
from rentwise.operators.dedup import first_touch, keep_latest
from rentwise.operators.funnel import funnel
from rentwise.operators.history import change_history
from rentwise.operators.lookup import asof_join, broadcast_if_small
from rentwise.operators.sessions import close_open_sessions, sessionize
from rentwise.operators.stats import with_global_stats, zscore_outliers
from rentwise.operators.windows import trailing_count, trailing_stats

__all__ = [
    "asof_join", "broadcast_if_small", "change_history", "close_open_sessions", "convert_currency", "first_touch", "funnel",
    "keep_latest",
    "sessionize", "trailing_count", "trailing_stats", "with_global_stats", "zscore_outliers",
]
