"""Money arithmetic in integer cents, so that sums and ties do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    return when(F.abs(amount) < float("inf"), _to_column(amount))


def cents(amount: Column | str) -> Column:
    """Convert an amount to cents, rounding half away from zero; null for null, NaN or infinity.

    Most amounts are close to a whole cent, so floating-point rounding is sufficient. The rest fall
    back to a much slower decimal cast, which correctly treats ``1.005`` as a rounding tie.
    """
    amount = _to_column(amount)
    scaled = amount * 100
    rounded = rint(scaled)
    exact_cents = (amount.cast("decimal(30,2)") * 100).cast("long")
    return when(F.abs(scaled - rounded) < 0.25, rounded.cast("long")).otherwise(
        exact_cents
    )


def revenue_cents(
    price: Column | str = "price", freight: Column | str = "freight_value"
) -> Column:
    """Return an item's price plus freight in cents, or null if either is missing."""
    return cents(price) + cents(freight)


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def cents_to_amount(amount_in_cents: Column | str) -> Column:
    """Convert cents to a floating-point amount."""
    return _to_column(amount_in_cents) / 100


def sum_as_amount(amount_in_cents: Column | str) -> Column:
    """Sum a group's cents and convert to an amount, returning 0 if there are no non-null values."""
    return cents_to_amount(total(amount_in_cents))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100
