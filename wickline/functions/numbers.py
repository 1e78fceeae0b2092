"""Rounding and statistics helpers that handle degenerate input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    covar_pop,
    floor,
    least,
    lit,
    log2,
    pmod,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def round_decimal(value: Column, scale: int) -> Column:
    """Round half away from zero, as SQL decimals do.

    Casting to nine decimal places first prevents floating-point summation error from deciding a
    tie. Values that do not fit the decimal type (too large, infinite, NaN) are returned unchanged.
    """
    return coalesce(
        F.round(value.try_cast("decimal(38,9)"), scale).cast("double"), value
    )


def round_float(value: Column, scale: int) -> Column:
    """Round half to even, as floating-point libraries do."""
    return bround(value, scale)


def log_scale(value: Column | str) -> Column:
    """Map a non-negative ``value`` to a monotonically non-decreasing integer, with 2**32 steps per doubling."""
    clamped_log2 = least(coalesce(log2(value), lit(-2000.0)), lit(2000.0))
    return floor(clamped_log2 * 2**32)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def slope(y: str, x: str) -> Column:
    """Return a group's least-squares slope of ``y`` on ``x``; null if ``x`` is constant."""
    return when(has_multiple_values(x), try_divide(covar_pop(y, x), var_pop(x)))


def correlation(y: str, x: str) -> Column:
    """Return a group's Pearson correlation; null rather than an error if either column is constant."""
    stddev_product = sqrt(var_pop(y)) * sqrt(var_pop(x))
    corr = try_divide(covar_pop(y, x), stddev_product)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr),
    )
