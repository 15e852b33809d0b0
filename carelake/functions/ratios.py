"""Ratios of counts with exact rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, when

WIDE_INTEGER = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers and round to ``digits`` decimal places, with ties away from zero.

    Returns null if the denominator is zero. Uses exact arithmetic because a double can fall just
    short of a tie, which would make the last digit of a published rate wrong.
    """
    scale = 10**digits
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = nullif(denominator, lit(0)).cast(WIDE_INTEGER)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return (
        call_function("div", dividend * (2 * scale) + rounding_offset, divisor * 2)
        / scale
    )
