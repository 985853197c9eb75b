"""Null-aware numeric expressions.

Division never raises and never yields infinity: a zero or null divisor gives
null, which keeps ANSI mode and downstream averages well defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal written with ASCII digits, optional sign, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def z(x) -> Column:
    """x with null read as 0."""
    return F.coalesce(_c(x), F.lit(0))


def safe_div(num, den) -> Column:
    """num / den as double; null when den is null or 0."""
    den = _c(den).cast("double")
    return F.when(den != 0, _c(num).cast("double") / den)


def clean_numeric_text(x) -> Column:
    """Parse numeric text: trim, read a decimal comma as a point, keep only plain decimals.

    Empty strings, junk ("N/A", "-", "nan", full-width digits) and nulls give null.
    """
    text = F.regexp_replace(F.trim(_c(x).cast("string")), ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def coerce_numeric(x, fill: float = 0.0) -> Column:
    """clean_numeric_text with failures and nulls replaced by ``fill``."""
    return F.coalesce(clean_numeric_text(x), F.lit(float(fill)))
