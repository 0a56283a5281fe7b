"""Column expressions over registry fields.

Every function takes and returns ``pyspark.sql.Column`` values so the work stays
inside Catalyst's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions import codes


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass. Use on every double at ingest."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def parse_packed_date(c: Column | str) -> Column:
    """Parse a packed ``ddMMyyyy`` date that may have lost its leading zero.

    Text of one to eight ASCII digits is left-padded with zeros to eight and
    parsed strictly; a nonexistent date, longer text, spaces, other characters
    or null give null. No trimming is done.
    """
    c = col(c)
    return F.when(
        c.rlike("^[0-9]{1,8}$"),
        F.try_to_date(F.lpad(c, 8, "0"), "ddMMyyyy"),
    )


def state_code(codmun: Column | str) -> Column:
    """First two characters of a municipality code (its state code)."""
    return F.substring(col(codmun), 1, 2)


def _lookup(uf: Column, pos: int) -> Column:
    pairs = []
    for row in codes.STATES:
        pairs += [F.lit(row[0]), F.lit(row[pos])]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), uf), F.lit(codes.UNKNOWN_STATE))


def region_of_state(uf: Column | str) -> Column:
    """Region of a two-digit state code, ``'NA'`` when unknown or null."""
    return _lookup(col(uf), 3)


def state_abbreviation(uf: Column | str) -> Column:
    """Two-letter abbreviation of a state code, ``'NA'`` when unknown or null."""
    return _lookup(col(uf), 1)


def state_name(uf: Column | str) -> Column:
    """Portuguese name of a state code, ``'NA'`` when unknown or null."""
    return _lookup(col(uf), 2)


def low_weight_flag(weight: Column | str, inclusive: bool = False) -> Column:
    """1 when the weight is below the low-weight cut, else 0 (null and NaN give 0).

    ``inclusive=True`` counts a weight equal to the cut as low, as the published
    rates do; the model label uses the strict comparison.
    """
    w = nan_to_null(weight)
    cond = w <= codes.LOW_WEIGHT_GRAMS if inclusive else w < codes.LOW_WEIGHT_GRAMS
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def valid_weight(weight: Column | str) -> Column:
    """True for a recorded positive weight; null, NaN and 0 are not valid."""
    w = nan_to_null(weight)
    return F.coalesce(w > 0, F.lit(False))


def cap_count(c: Column | str, cap: float = codes.COUNT_CAP) -> Column:
    """Values above ``cap`` become ``cap``; null (and NaN) stay null.

    ``least`` is not used because it skips nulls.
    """
    v = nan_to_null(c)
    return F.when(v > cap, F.lit(float(cap))).otherwise(v)


def band(c: Column | str, bounds, labels, right_closed: bool, missing=None) -> Column:
    """Label a value by ordered cut points.

    With ``right_closed`` a value equal to a bound falls in the lower band;
    otherwise in the upper band. Null and NaN give ``missing``.
    """
    v = nan_to_null(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = v <= bound if right_closed else v < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(v.isNotNull(), F.lit(labels[len(bounds)]))
    return expr.otherwise(F.lit(missing))


def age_band(age: Column | str) -> Column:
    """Right-closed parental age band; a missing age is ``'Unknown'``."""
    return band(age, codes.AGE_BAND_BOUNDS, codes.AGE_BAND_LABELS, True, codes.UNKNOWN_BAND)


def risk_band(score: Column | str) -> Column:
    """Left-closed risk band label of a probability; null stays null."""
    return band(score, codes.RISK_BAND_BOUNDS, codes.RISK_BAND_LABELS, False, None)


def risk_band_order(score: Column | str) -> Column:
    """Position 1-4 of the risk band of a probability; null stays null."""
    return band(score, codes.RISK_BAND_BOUNDS, [1, 2, 3, 4], False, None).cast("int")


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places, ties to even on the scaled double.

    This is ``rint(v * 10^n) / 10^n``: Spark's ``round`` rounds ties away from zero
    and ``bround`` works on the decimal text of the double, both of which differ.
    """
    scale = float(10 ** decimals)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def two_decimals_text(c: Column | str) -> Column:
    """A number written with exactly two decimals, ties to even, no separators."""
    return F.regexp_replace(F.format_number(col(c), 2), ",", "")


def format_percent(c: Column | str, with_sign: bool = False) -> Column:
    """A percentage as text with two decimals, optionally followed by ``%``."""
    text = two_decimals_text(c)
    return F.concat(text, F.lit("%")) if with_sign else text


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator as a double (null when the denominator is 0)."""
    return F.try_divide(F.lit(100.0) * col(numerator), col(denominator))
