"""Number handling shared by the decoders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number with an optional sign, as station CSV files and
#: satellite text write them (no exponent, no 'NaN', no type suffixes).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: A number Python's float() would read, minus 'nan'/'inf' words: decimals
#: with an optional exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN is a value in Spark; turn it into NULL so it counts as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Read ``text`` as a double only when it matches ``pattern``, else NULL.

    Spark's cast is lenient ('1.5d', '2F' parse); checking the pattern first
    keeps the parse as strict as the data's writers intend.
    """
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))


#: Coefficients of a rational approximation of the normal quantile (relative error 1.2e-9):
#: numerator and denominator near the middle, then in the tails, highest power first.
QUANTILE_MIDDLE = ([-39.69683028665376, 220.9460984245205, -275.9285104469687, 138.3577518672690, -30.66479806614716, 2.506628277459239],
                   [-54.47609879822406, 161.5858368580409, -155.6989798598866, 66.80131188771972, -13.28068155288572, 1.0])
QUANTILE_TAIL = ([-0.007784894002430293, -0.3223964580411365, -2.400758277161838, -2.549732539343734, 4.374664141464968, 2.938163982698783],
                 [0.007784695709041462, 0.3224671290700398, 2.445134137142996, 3.754408661907416, 1.0])
TAIL_SHARE = 0.02425


def _ratio(x: Column, coefficients: tuple[list[float], list[float]]) -> Column:
    above, below = (reduce(lambda total, c: total * x + c, rest, F.lit(first)) for first, *rest in coefficients)
    return above / below


def normal_quantile(p: Column) -> Column:
    """The value that a standard normal variable stays under with probability ``p`` (between 0 and 1)."""
    q = p - 0.5
    lower = F.least(p, 1 - p)
    tail = _ratio(F.sqrt(-2 * F.log(lower)), QUANTILE_TAIL)
    return F.when(lower >= TAIL_SHARE, q * _ratio(q * q, QUANTILE_MIDDLE)).otherwise(-F.signum(q) * tail)
