"""Strict integer parsing of option values.

An option value counts as an integer only if it is an optional sign followed by
decimal digits, with no white space, and lies in the signed 32-bit range. Any
other text (``five``, ``3.0``, `` 4``, empty, null) is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def strict_int(value: Column) -> Column:
    """The value as BIGINT if it is a 32-bit integer in strict form, else null."""
    sign = F.regexp_extract(value, r"^([+-]?)[0-9]+\z", 1)
    digits = F.regexp_extract(value, r"^[+-]?([0-9]+)\z", 1)
    # Leading zeros do not change the value; strip them before the length test
    # so that a long run of zeros cannot overflow the cast.
    significant = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    magnitude = F.when(F.length(significant) <= 10, significant.try_cast("bigint"))
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    well_formed = value.rlike(r"^[+-]?[0-9]+\z")
    return F.when(
        well_formed & signed.between(F.lit(INT32_MIN), F.lit(INT32_MAX)), signed
    ).cast("bigint")


def idiv(a: Column, b: Column | int) -> Column:
    """Exact integral division (SQL ``div``), without a detour through doubles."""
    divisor = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a, divisor)
