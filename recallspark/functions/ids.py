"""Player ID normalisation.

Exports spell the same numeric player ID in several ways (``7``, ``007``,
``7.0``).  These expressions map every spelling to one value without ever
passing through a floating-point number, so IDs above 2^53 stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits, optionally followed by a point and zeros only.
NUMERIC_ID_PATTERN = r"^[0-9]+(\.0*)?\z"


def is_numeric_id(c: Column) -> Column:
    return c.rlike(NUMERIC_ID_PATTERN)


def id_digits(c: Column) -> Column:
    """The digits of a numeric ID without leading zeros, as text of any length ("007" -> "7", "0" -> "0")."""
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(is_numeric_id(c), F.regexp_replace(digits, r"^0+(?=[0-9])", ""))


def role_num(c: Column) -> Column:
    """The ID's integer value when it is numeric and fits a signed 64-bit integer, else null."""
    return F.when(is_numeric_id(c), id_digits(c).try_cast("bigint"))
