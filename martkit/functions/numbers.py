"""Reading spreadsheet cell text as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


# Plain decimal numbers with an optional exponent: "12", "-3.5", ".5", "1e2".
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _parsed(cell: Column) -> tuple[Column, Column]:
    """The trimmed cell as an exact decimal, and whether it is written as a number
    at all (a number too large for the decimal still counts)."""
    text = F.trim(cell)
    numeric = F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    exact = F.when(numeric, text.try_cast("decimal(38,18)"))
    return exact, numeric


def _integral(text: Column) -> Column:
    """Whether a number's text has no fraction, told from its digits and exponent alone."""
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1)
    exponent = F.coalesce(F.nullif(F.regexp_extract(text, r"[eE](.+)$", 1), F.lit("")), F.lit("0")).try_cast("int")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    decimals = F.when(F.instr(mantissa, ".") > 0, F.length(mantissa) - F.instr(mantissa, ".")).otherwise(0)
    significant = F.length(F.regexp_replace(digits, "0+$", ""))
    ends_in_zeros = F.length(digits) - significant
    return (significant == 0) | (ends_in_zeros.cast("long") >= decimals.cast("long") - exponent.cast("long"))


def cell_int(cell: Column) -> Column:
    """Read a cell as a 32-bit integer: ``struct(value int, outcome string)``.

    The trimmed text is read as a number: integral values (``3.0``, ``1e2``,
    `` 4 ``) give the value and ``ok``; empty, NULL or non-numeric text (``95%``,
    ``n/a``) give NULL and ``null``; a fraction or a value outside the int range
    gives NULL and ``reject``.
    """
    exact, numeric = _parsed(cell)
    integral = exact.isNotNull() & F.coalesce(_integral(F.trim(cell)), F.lit(False))
    in_range = exact.isNotNull() & (exact >= F.lit(INT_MIN)) & (exact <= F.lit(INT_MAX))
    outcome = (
        F.when(integral & in_range, F.lit("ok"))
        .when(numeric, F.lit("reject"))
        .otherwise(F.lit("null"))
    )
    value = F.when(outcome == "ok", exact.cast("int"))
    return F.struct(value.alias("value"), outcome.alias("outcome"))


def cell_long_truncated(cell: Column) -> Column:
    """Read a cell as a 64-bit integer, truncating a fraction toward zero.

    Empty, NULL and non-numeric text give NULL.
    """
    exact, _ = _parsed(cell)
    return exact.try_cast("long")
