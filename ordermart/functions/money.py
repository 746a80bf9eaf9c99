"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on the order of addition, and therefore on how the data is partitioned. To keep totals
deterministic, each amount is cast to the decimal matching its string form, and totals are cast back to double
only after rounding.

Spark decimals have a maximum precision of 38 and silently lose scale when a result could exceed it. Amounts use
24 integer digits and 12 fractional digits, and these functions keep every intermediate result within the limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.values import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,12)"
_AMOUNT_TYPE = "decimal(36,12)"


def exact(amount: ColumnOrName) -> Column:
    """Cast a double amount to decimal."""
    return as_column(amount).cast(_AMOUNT_TYPE)


def exact_amount() -> Column:
    """Return an item's ``price`` plus ``freight_value`` as a decimal, or null if either is null."""
    return exact("price") + exact("freight_value")


def multiply_exact(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply a decimal total by an integer exactly. Plain multiplication would keep only six decimal places."""
    total, count = as_column(total), as_column(count)
    fraction = total % 1
    integer_product = ((total - fraction).cast("decimal(26,0)") * count).cast(
        "decimal(25,0)"
    )
    return F.when(count == 1, total).otherwise(integer_product + fraction * count)


def round_to_decimal(total: ColumnOrName) -> Column:
    """Round a decimal total to cents (half away from zero) and return a decimal. Null is treated as 0."""
    return F.round(F.coalesce(total, F.lit(0)), 2)


def round_money(total: ColumnOrName) -> Column:
    """Round a decimal total to cents (half away from zero) and return a double. Nulls are preserved."""
    return F.round(total, 2).cast("double")


def round_money_or_zero(total: ColumnOrName) -> Column:
    """Round like `round_money`, but return 0 for null."""
    return round_to_decimal(total).cast("double")


def rounded_mean(total: ColumnOrName, count: ColumnOrName, scale: int = 2) -> Column:
    """Return ``total / count`` rounded exactly (half away from zero) as a double, or null if the count is 0.

    Decimal division rounds its own result, so double rounding could push 0.0049999 up to the next cent.
    Subtracting the remainder first truncates the quotient to ``scale + 1`` decimal places.
    """
    total = as_column(total)
    count = F.nullif(as_column(count), F.lit(0))
    divisible_total = total - total % (count * Decimal(1).scaleb(-scale - 1))
    return F.round(divisible_total / count, scale).cast("double")
