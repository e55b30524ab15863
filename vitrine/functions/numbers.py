"""Number readers for payload text and the rounding rules of the reports.

Shop payloads carry numbers as text in many shapes ('369000', '369.000 ₫',
'369,000', padded, 'nan').  Two readers exist because two stages of the
catalogue read them differently:

* digits: keep only 0-9 (signs and separators are lost); used when mapping
  shop responses.
* lenient: blank/'nan'/'none' are null, commas are dropped and a decimal
  number is truncated toward zero, else the digits and '-' are read as an
  integer; used by the cleaner.

Both return null instead of failing, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col, collapse_ws

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def digits_number(c) -> Column:
    """Digits reading of text: only 0-9 kept; no digit gives null."""
    kept = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(kept == "", F.lit(None).cast("bigint")).otherwise(kept.try_cast("bigint"))


def whole_number(c) -> Column:
    """Digits reading of a JSON number: rounded half to even to a whole value."""
    return F.bround(_col(c).cast("double"), 0).try_cast("bigint")


def lenient_number(c) -> Column:
    """Lenient reading of number text (see module docstring)."""
    t = collapse_ws(c)
    no_commas = F.regexp_replace(t, ",", "")
    signed_digits = F.regexp_replace(t, r"[^0-9-]", "")
    return (
        F.when(_col(c).isNull() | F.lower(t).isin("", "nan", "none"), F.lit(None).cast("bigint"))
        .when(no_commas.rlike(DECIMAL_PATTERN), no_commas.try_cast("double").try_cast("bigint"))
        .otherwise(signed_digits.try_cast("bigint"))
    )


def round_half_up(c, scale: int = 0) -> Column:
    """Round half toward +infinity at `scale` decimals: floor(x * 10^s + 0.5) / 10^s.

    Whole-number results (scale 0) are BIGINT, others DOUBLE.
    """
    x = _col(c).cast("double")
    if scale == 0:
        return F.floor(x + F.lit(0.5)).cast("bigint")
    factor = float(10**scale)
    return (F.floor(x * F.lit(factor) + F.lit(0.5)) / F.lit(factor)).cast("double")


def round_binary_half_even(c, scale: int) -> Column:
    """Round a double half to even at `scale` decimals, judged on its exact binary value.

    2.675 is stored as 2.67499999..., so it rounds to 2.67; 0.125 is exact and
    rounds to 0.12.  Scaling by 10^scale in floating point can land exactly on
    a tie that the stored value does not sit on (2.675 * 100 gives 267.5), so
    such ties are settled by comparing the value's exact mantissa and exponent
    with the tie point in decimal arithmetic.
    """
    x = _col(c).cast("double")
    factor = 10**scale
    ax = F.abs(x)
    y = ax * F.lit(float(factor))
    k = F.floor(y)
    is_tie = (y - k) == F.lit(0.5)
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), ax).cast("bigint")
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF) - F.lit(1075)
    mantissa = bits.bitwiseAND((1 << 52) - 1).bitwiseOR(1 << 52)
    lhs = mantissa.cast("decimal(38,0)") * F.lit(2 * factor).cast("decimal(38,0)")
    rhs = (F.lit(2) * k + F.lit(1)).cast("decimal(38,0)") * F.pow(F.lit(2.0), -exponent).cast("decimal(38,0)")
    settled = (
        F.when(lhs < rhs, k)
        .when(lhs > rhs, k + F.lit(1))
        .otherwise(k + F.pmod(k, F.lit(2)))
    )
    whole = F.when(is_tie & (exponent < 0), settled).otherwise(F.bround(y, 0))
    return (F.signum(x) * whole / F.lit(float(factor))).cast("double")
