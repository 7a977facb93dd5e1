"""Half-even rounding that does not depend on floating-point noise or on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, pmod, rint, when

# Relative error that a log1p/expm1 round trip can introduce.
_FLOAT_TOLERANCE = 2e-14


def round_amount(amount: Column, places: int = 2) -> Column:
    """Round an exact decimal half-even and return it as a double."""
    return bround(amount, places).cast("double")


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return ``numerator / denominator`` as a decimal, rounded half-even from the exact quotient.

    The numerator must have at most three decimal places and the denominator must be a positive
    integer. Taking the remainder modulo twice the denominator leaves an even quotient, which is
    used to break ties.
    """
    scaled = numerator.cast("decimal(32,3)") * 10**places
    divisor = denominator.cast("decimal(30,0)")
    remainder = pmod(scaled, divisor * 2)
    increment = (
        when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return (((scaled - remainder) / divisor + increment) / 10**places).cast(
        f"decimal(30,{places})"
    )


def round_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return :func:`exact_ratio` as a double."""
    return exact_ratio(numerator, denominator, places).cast("double")


def round_estimate(value: Column, places: int) -> Column:
    """Round a computed double half-even, treating values within tolerance of a tie as ties."""
    half_units = value * (2 * 10**places)
    nearest = rint(half_units)
    snapped = when(
        F.abs(half_units - nearest) <= F.abs(nearest) * _FLOAT_TOLERANCE, nearest
    )
    return rint(snapped.otherwise(half_units) / 2) / 10**places
