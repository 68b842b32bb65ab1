"""Column-level helpers shared by the operators."""

from barwise.functions.calendar import (
    add_business_days,
    business_days_between,
    is_business_day,
    month_start,
    timestamp_lit,
    to_date,
    to_utc,
    utc_date,
)
from barwise.functions.numeric import (
    finite_or_null,
    is_finite,
    is_null_or_nan,
    nan_to_null,
    safe_div,
)
from barwise.functions.symbols import file_symbol, normalized_symbol

__all__ = [
    "add_business_days", "business_days_between", "is_business_day",
    "month_start", "timestamp_lit", "to_date", "to_utc", "utc_date",
    "finite_or_null", "is_finite", "is_null_or_nan", "nan_to_null",
    "safe_div", "file_symbol", "normalized_symbol",
]
