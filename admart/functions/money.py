"""Money held in micros (1,000,000 micros = one unit of account currency)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.schemas import MONEY

MICROS_PER_UNIT = 1_000_000

# A value converts only when the whole text is ASCII digits; \A and \z anchor
# the match to the whole string (a trailing newline does not sneak through).
_DIGITS_ONLY = r"\A[0-9]+\z"


def micros_to_units(micros: Column) -> Column:
    """Exact conversion of an integer micros amount to decimal(24,6) units."""
    return (micros.cast("decimal(38,0)") / F.lit(MICROS_PER_UNIT)).cast(MONEY)


def guarded_micros(text: Column) -> Column:
    """Micros held as text to units; anything but a plain digit string is NULL.

    ``' --'``, ``'auto: 500000'``, ``''``, ``'-5'``, ``'1.5'`` and text with a
    trailing newline give NULL.  Long digit strings are cast wide, so
    ``'5000000000'`` gives 5000 instead of overflowing; a value too large for
    decimal(24,6) gives NULL.
    """
    wide = text.try_cast("decimal(38,0)")
    units = (wide / F.lit(MICROS_PER_UNIT)).try_cast(MONEY)
    return F.when(text.rlike(_DIGITS_ONLY), units)
