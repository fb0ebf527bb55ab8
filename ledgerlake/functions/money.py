"""Exact money and quantity expressions.

Money is ``decimal(15,2)`` and quantities ``decimal(15,4)``. Products and
sums stay exact decimals; rounding happens only where a value is stored,
by a cast, which rounds half-up (away from zero on a tie).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import MONEY, QTY

QTY_SCALE = 10_000   # quantity units per 1
CENT_SCALE = 100     # cents per 1


def notional(quantity: str | Column = "quantity",
             price: str | Column = "price_per_unit") -> Column:
    """quantity x price, exact: decimal(15,4) x decimal(15,2) is decimal(31,6)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def to_cents(value: Column) -> Column:
    """Round half-up to cents and store as money."""
    return value.cast(MONEY)


def to_qty(value: Column) -> Column:
    return value.cast(QTY)


def scaled_units(value: Column, scale: int) -> Column:
    """An exact decimal as a whole number of 1/scale units (a long)."""
    return (value * F.lit(scale)).cast("long")


def from_scaled(units: Column, scale: int, dtype) -> Column:
    """Whole units of 1/scale back to an exact decimal of type ``dtype``."""
    step = Decimal(1).scaleb(-len(str(scale)) + 1)
    return (units.cast("decimal(20,0)") * F.lit(step)).cast(dtype)


def qty_from_units(units: Column) -> Column:
    return from_scaled(units, QTY_SCALE, QTY)


def money_from_cents(cents: Column) -> Column:
    return from_scaled(cents, CENT_SCALE, MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exceeds_fraction(part: Column, whole: Column, fraction: str) -> Column:
    """part > fraction x whole, compared exactly in decimals."""
    return part > whole * F.lit(Decimal(fraction))


def half_up_div(numerator: int, denominator: int) -> int:
    """Integer division rounded half-up (away from zero), for a positive denominator."""
    if numerator >= 0:
        return (2 * numerator + denominator) // (2 * denominator)
    return -((2 * -numerator + denominator) // (2 * denominator))
