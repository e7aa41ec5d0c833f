"""Lenient number parsing for text exported by the traffic feed.

Feed values arrive as text: ids like ``581.0``, measures like ``0.37`` but
also ``0,37``, ``-``, ``NaN``, padded or empty values. Everything here stays a
native Spark expression, so it runs inside whole-stage code generation and is
independent of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, optionally signed; no thousands
# separators, comma decimals, hex or type suffixes.
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Text (or any numeric column) as a finite DOUBLE; anything else is NULL.

    The value is trimmed of spaces first. Comma decimals, ``-``, ``NaN``,
    ``Infinity`` and empty text give NULL, so averages skip them.
    """
    text = F.trim(_col(c).cast("string"))
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(NUMBER_TEXT) & finite, value)


def to_int(c: Column | str) -> Column:
    """Text as an INT location id: parsed as a number, truncated toward zero.

    ``'581.0'`` and ``'581'`` give 581, ``'7e0'`` gives 7, ``'-5.0'`` gives -5;
    junk, NaN and values outside the INT range give NULL. Going through DOUBLE
    keeps float-formatted ids, which a direct INT cast would reject.
    """
    return to_double(c).try_cast("int")
