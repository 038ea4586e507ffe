"""Sums, fractions and integer division with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in a group, optionally filtered by ``where``. Return 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that match ``condition``, treating null as false."""
    return F.count_if(condition) / F.count("*")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. The result is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def binary_search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for the zero-based index of the last element <= ``value``, or 0 if none."""

    def advance_index(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate) <= value, candidate).otherwise(
            index
        )

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.array_size(sorted_array))).cast("int"), F.lit(0)),
        F.lit(0),
        advance_index,
    )
