"""Exact arithmetic on money and counts. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(24,2)"

# Maximum decimal precision that round-trips through a double without losing cents.
NARROW_MONEY_PRECISION = 15
_LOW_BITS = 17


def sum_money(amount: str) -> Column:
    return expr(f"CAST(sum({amount}) AS {MONEY_TYPE})")


def sum_narrow_money(amount: str) -> Column:
    """Sum a decimal with scale 2 and precision up to 15 exactly, over twice as fast as ``sum``.

    ``sum`` allocates a BigDecimal per row once the result precision exceeds 18. This function sums
    the high and low bits of the cents in two 64-bit accumulators instead. The high accumulator
    holds any total that fits the result type, and the low one supports 7 * 10**13 rows.
    """
    cents = f"CAST(rint(CAST({amount} AS double) * 100) AS bigint)"
    high_sum = f"CAST(sum(shiftright({cents}, {_LOW_BITS})) AS decimal(19,0))"
    low_sum = f"sum({cents} & {2**_LOW_BITS - 1})"
    return expr(
        f"CAST(({high_sum} * {2**_LOW_BITS} + {low_sum}) * 0.01 AS {MONEY_TYPE})"
    )


def divide_and_round(
    numerator: str, denominator: str, precision: int = 24, places: int = 2
) -> Column:
    """Return the exact quotient rounded half away from zero, or null for a zero denominator.

    Decimal division already rounds, and double rounding can be off by a cent. The quotient is
    therefore truncated exactly to one extra decimal place, so that only the final cast rounds.
    """
    scaled = f"CAST({numerator} AS decimal(30,2)) * {10 ** (places + 1)}"
    divisor = f"nullif(CAST({denominator} AS decimal(30,2)), 0)"
    truncated = f"({scaled} - {scaled} % {divisor}) / {divisor}"
    return expr(
        f"CAST({truncated} / {10 ** (places + 1)} AS decimal({precision},{places}))"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null for a zero denominator."""
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def allocate_by_weight(total: str, weight: str, total_weight: str) -> Column:
    """Return the weighted share of ``total``, rounded down to an integer with a minimum of one.

    All three inputs are integers. The product falls back to a decimal on 64-bit overflow.
    """
    bigint_share = f"try_multiply(CAST({total} AS bigint), {weight}) DIV {total_weight}"
    decimal_share = f"CAST({total} AS decimal(19,0)) * {weight} DIV {total_weight}"
    return expr(f"greatest(1, coalesce({bigint_share}, {decimal_share}))")
