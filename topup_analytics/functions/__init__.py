"""Column expressions used inside the operators: JSON fields, times, numbers, text."""

from topup_analytics.functions.json_fields import LOG_FIELDS, log_fields_struct
from topup_analytics.functions.numbers import finite_decimal
from topup_analytics.functions.text import ascii_lower
from topup_analytics.functions.times import epoch_millis, minute_is_valid

__all__ = [
    "LOG_FIELDS",
    "ascii_lower",
    "epoch_millis",
    "finite_decimal",
    "log_fields_struct",
    "minute_is_valid",
]
