"""Text-to-number coercion that keeps the row.

Stored feeds write numbers as text, with '.' for a missing value and occasional padding or 'NaN'.
A value is read only when, after trimming spaces, it is a plain decimal number (optionally with an
exponent); anything else becomes NULL. The pattern guard matters because ``try_cast`` alone accepts
Java literals such as '1d', '0x1p3' and 'NaN'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, e.g. '6.4', '-.5', '+2', '1e3'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column | str) -> Column:
    """Decimal text to DOUBLE after trimming spaces; non-numbers give NULL."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
