"""Decimal arithmetic on measurements that avoids floating-point error.

A mean of doubles that should be exactly 59.95 can be slightly higher or lower, depending on the
order in which partitions are summed. Values are therefore scaled to fixed-point integers, which
doubles add exactly and several times faster than Spark's decimal type. For published metrics, the
rare values that don't scale to an integer are summed as decimals. Outliers beyond the decimal
range lose precision but don't overflow.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    rint,
    try_divide,
    try_sum,
    when,
)

_SCALE_FACTOR = 1e9
_DECIMAL_TYPE = "decimal(37, 18)"


def denoised(value: Column) -> Column:
    """Remove the floating-point error left by a few additions, so that 70.3 - 70.2 is 0.1."""
    return _if_finite(_to_fixed_point(value) / _SCALE_FACTOR, value)


def denoised_mean(value: Column) -> Column:
    """Return the aggregate mean of :func:`denoised` values, rounded to nine decimal places."""
    scaled_mean = try_divide(F.sum(_to_fixed_point(value)), count(value))
    return _if_finite(F.round(scaled_mean) / _SCALE_FACTOR, avg(value))


def denoised_sum(value: Column) -> Column:
    """Return the aggregate sum of :func:`denoised` values."""
    return _if_finite(F.sum(_to_fixed_point(value)) / _SCALE_FACTOR, F.sum(value))


def exact_mean(value: Column, places: int) -> Column:
    """Return the aggregate mean of the decimal values, rounded half away from zero."""
    return _round_with_fallback(
        try_divide(_decimal_sum(value), count(value)), avg(value), places
    )


def exact_sum(value: Column, places: int) -> Column:
    """Return the aggregate sum of the decimal values, rounded half away from zero."""
    return _round_with_fallback(_decimal_sum(value), F.sum(value), places)


def _decimal_sum(value: Column) -> Column:
    value = value.cast("double")
    thousandths = rint(value * 1000)
    fits_fixed_point = (thousandths / 1000 == value) & (F.abs(value) < 1e6)
    fixed_point_sum = (
        F.sum(when(fits_fixed_point, thousandths).otherwise(0)).try_cast(
            "decimal(16, 0)"
        )
        / 1000
    )
    fallback_sum = try_sum(
        when(~fits_fixed_point, value.try_cast(_DECIMAL_TYPE))
    ).try_cast(_DECIMAL_TYPE)
    return when(
        F.sum(F.abs(value)) < 9e18, fixed_point_sum + coalesce(fallback_sum, lit(0))
    )


def _round_with_fallback(exact: Column, approximate: Column, places: int) -> Column:
    return coalesce(F.round(exact, places).cast("double"), F.round(approximate, places))


def _to_fixed_point(value: Column) -> Column:
    return rint(value * _SCALE_FACTOR)


def _if_finite(value: Column, fallback: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return when(F.abs(value) < math.inf, value + 0.0).otherwise(fallback)
