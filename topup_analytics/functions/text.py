"""Text helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters A-Z only, leaving every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
