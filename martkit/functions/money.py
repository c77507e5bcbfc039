"""Order values packed as ``amount*CODE`` and their conversion into the base currency.

All expressions are native Spark columns, safe under ANSI mode: bad text, missing
parts and overflow give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "EUR"
AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
WHOLE_TYPE = "decimal(10,0)"
# 14 decimals hold a rate of 6, an amount of 2 and a unit of up to a million
VALUE_TYPE = "decimal(38,14)"


def parse_money(value: Column) -> Column:
    """Split ``amount*CODE`` at the first ``*``.

    ``amount`` is the trimmed text before the star (the whole value without a star)
    read as decimal(18,2), NULL when unparseable. ``currency`` is the text after the
    star, unchanged (``''`` when nothing follows), NULL without a star.
    """
    star = F.instr(value, "*")
    amount_text = F.substring_index(value, "*", 1)
    currency = F.when(star > 0, value.substr(star + 1, F.length(value)))
    return F.struct(
        F.trim(amount_text).try_cast(AMOUNT_TYPE).alias("amount"),
        currency.alias("currency"),
    )


def line_rate(currency: Column, looked_up_rate: Column, base: str = BASE_CURRENCY) -> Column:
    """Rate of one line: 1 for the base currency or no code, else the looked-up rate."""
    return (
        F.when(currency.isNull() | (currency == F.lit(base)), F.lit(1).cast(RATE_TYPE))
        .otherwise(looked_up_rate.cast(RATE_TYPE))
    )


def line_unit(quotation_per: Column) -> Column:
    """Units a rate is quoted for; a NULL unit is 1."""
    return F.coalesce(quotation_per.cast("int"), F.lit(1))


def _quotient(amount: Column, unit: Column, rate: Column) -> tuple[Column, Column, Column]:
    """``amount * rate / unit`` as a whole number and a remainder, with the unit used.

    Whole units are split off before multiplying, so that sums of up to 26 digits before
    the point stay exact. A unit of 0, NULL operands and results beyond any decimal give NULL.
    """
    unit = F.nullif(unit.cast("decimal(10,0)"), F.lit(0))
    amount, rate = amount.try_cast("decimal(28,2)"), rate.cast(RATE_TYPE)
    left = amount % unit
    of_units = F.try_multiply(((amount - left) / unit).cast("decimal(26,0)"), rate)
    fraction = (of_units % F.lit(1)).cast("decimal(7,6)")
    rest = fraction * unit + left.cast("decimal(12,2)") * rate
    below = rest % unit
    whole = (of_units - fraction).cast("decimal(38,0)") + ((rest - below) / unit).cast("decimal(30,0)")
    return whole, below, unit


def convert_to_whole(amount: Column, unit: Column, rate: Column) -> Column:
    """``amount / unit * rate`` rounded half away from zero to decimal(10,0).

    Results wider than 10 digits, and NULL operands, give NULL.
    """
    whole, rest, unit = _quotient(amount, unit, rate)
    return (whole + F.when(F.abs(rest) * 2 >= unit, F.signum(rest).cast("int")).otherwise(0)).try_cast(WHOLE_TYPE)


def line_value(amount: Column, unit: Column, rate: Column) -> Column:
    """Exact ``amount / unit * rate`` of one line, before any rounding."""
    whole, rest, unit = _quotient(amount, unit, rate)
    return whole.try_cast(VALUE_TYPE) + (rest.cast("decimal(18,8)") / unit).cast(VALUE_TYPE)


def round_whole(value: Column) -> Column:
    """Round half away from zero to decimal(10,0); NULL when wider than 10 digits."""
    return F.round(value, 0).try_cast(WHOLE_TYPE)
