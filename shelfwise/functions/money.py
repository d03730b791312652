"""Exact money arithmetic of receipt lines.

A line's value is ``unit_price * (1 - discount) * unit``: the discount is a
fraction of the price even when the stored rule checks it as an amount, an
empty discount counts as 0 and an empty price gives a value of 0.  All of it
stays in decimal arithmetic; ``F.round`` on decimals rounds half away from
zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def one() -> Column:
    """Decimal 1; ``lit(1.0)`` would be a double."""
    return F.lit(1).cast("decimal(1,0)")


def zero4() -> Column:
    return F.lit(0).cast("decimal(19,4)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(unit_price: Column | str = "unit_price",
               discount: Column | str = "unit_price_discount",
               unit: Column | str = "unit") -> Column:
    """Exact value of a line as ``decimal(28,8)``; 0 when the price is empty."""
    price = _col(unit_price).cast("decimal(10,4)")
    disc = F.coalesce(_col(discount).cast("decimal(10,4)"), F.lit(0).cast("decimal(10,4)"))
    units = _col(unit).cast("decimal(5,0)")
    value = price * (one() - disc) * units
    return F.coalesce(value, F.lit(0)).cast("decimal(28,8)")


def round4(value: Column) -> Column:
    """Round half away from zero to 4 places."""
    return F.round(value, 4)


def pct_hundredths(numerator_ok: Column, total: Column) -> Column:
    """``100 * ok / total`` rounded half up to 2 places, as ``decimal(5,2)``.

    Integer arithmetic: hundredths = floor((20000 * ok + total) / (2 * total)),
    the floor taken exactly by subtracting the remainder before dividing.
    """
    ok = numerator_ok.cast("long")
    n = total.cast("long")
    num = F.lit(20000) * ok + n
    den = F.lit(2) * n
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    return (hundredths.cast("decimal(12,0)") / F.lit(100)).cast("decimal(5,2)")
