"""Numeric text checks."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent; no spaces.
_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def finite_decimal(text: Column) -> Column:
    """The double value of a decimal number text, or null when it is not one or is not finite.

    ``NaN``, ``Infinity``, empty text, text with spaces and numbers beyond the
    double range all give null.
    """
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(sys.float_info.max), value)
