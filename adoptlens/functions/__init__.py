"""Reusable column expressions and small DataFrame helpers."""

from adoptlens.functions.dates import (month_index, month_of_index, utc_date, utc_instant,
                                       utc_month)
from adoptlens.functions.names import normalize_name
from adoptlens.functions.statistics import correlation, value_ranks

__all__ = ["correlation", "month_index", "month_of_index", "normalize_name",
           "utc_date", "utc_instant", "utc_month", "value_ranks"]
