"""Exact arithmetic for monetary amounts and percentages. Sums stay decimal and only final values are rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from snapledger.schema import INFLOW, MONEY, MONEY_DIFF, MONEY_TOTAL


def to_money(amount: Column) -> Column:
    """Cast to ``MONEY``, rounding half up to cents. Invalid, non-finite and out-of-range values become null."""
    return amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert an amount, or a difference of two amounts, to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal wide enough for the difference of two amounts."""
    return (cents.cast("decimal(19,0)") / 100).cast(MONEY_DIFF)


def net_amount(amount: Column | None = None) -> Column:
    """Return a transaction's effect on the balance: the amount for inflows, the negated amount otherwise."""
    amount = F.col("amount") if amount is None else amount
    return F.when(F.col("type") == INFLOW, amount).otherwise(-amount)


def amount_for_type(movement_type: str) -> Column:
    """Return the amount for transactions of the given type and null for all others."""
    return F.when(F.col("type") == movement_type, F.col("amount"))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, returning null when there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def scale_amount(amount: Column, power_of_ten: int, places: int) -> Column:
    """Divide an amount by a power of ten, rounding once (half away from zero) to ``places`` decimals."""
    # Round first, because dividing a high-precision decimal would already lose decimal places.
    return (F.round(amount, places - power_of_ten) / 10**power_of_ten).cast(
        DecimalType(20, places)
    )


def to_millions(amount: Column, places: int) -> Column:
    """Express an amount in millions."""
    return scale_amount(amount, 6, places)


def to_billions(amount: Column, places: int) -> Column:
    """Express an amount in billions."""
    return scale_amount(amount, 9, places)


def percent(
    numerator: Column, denominator: Column, places: int = 1, digits: int | None = None
) -> Column:
    """Express one count as a percentage of another, rounded half away from zero; null when ``denominator`` is 0.

    The default precision fits 100 percent. Set ``digits`` to allow larger values.
    """
    count_type = DecimalType(19, 0)
    percentage = F.try_divide(
        (numerator * 100).cast(count_type), denominator.cast(count_type)
    )
    return percentage.cast(DecimalType(digits or places + 3, places))
