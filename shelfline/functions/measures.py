"""Column expressions for monetary amounts, aggregates and ratios.

Monetary amounts stay decimal end to end, so totals do not depend on how rows are partitioned.
Sums of empty input are 0. Means and ratios are null for empty input or a zero divisor.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def exact(number: float | Decimal) -> Column:
    """Return a decimal literal, for thresholds and factors that must avoid floating-point error."""
    return lit(Decimal(str(number)))


def cast_money(amount: Column | str) -> Column:
    """Cast an amount that is already rounded to cents to the `MONEY` type."""
    return column(amount).cast(MONEY.simpleString())


def round_to_cents(amount: Column) -> Column:
    """Round an exact decimal amount to the nearest cent using half-even (banker's) rounding."""
    return cast_money(bround(amount, 2))


def to_hundredths(amount: Column | str) -> Column:
    """Convert a two-decimal amount to bigint hundredths, as wide decimals are slow for per-row fact table math."""
    return (column(amount) * 100).cast("bigint")


def from_hundredths(hundredths: Column | str) -> Column:
    """Convert integer hundredths to the `MONEY` type. Inverse of `to_hundredths`."""
    return cast_money(column(hundredths) * exact(0.01))


def total(values: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Aggregate function: return `total` cast to the `MONEY` type."""
    return cast_money(total(amounts))


def mean(values: Column | str) -> Column:
    """Aggregate function: return the mean as a double. Spark's `avg` would limit a decimal mean to six places."""
    return ratio(F.sum(values), count(values))


def percent_of_rows(condition: Column | str) -> Column:
    """Aggregate function: return the percentage of all rows matching the condition. Null counts as false."""
    return percent(count_if(condition), count("*"))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles. Equivalent integer fractions give identical results."""
    return try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`."""
    return ratio(column(part) * 100, whole)


def change_pct(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from `old` to `new`."""
    return percent(column(new) - column(old), old)


def decimal_ratio(
    dividend: Column | str, divisor: Column | str, whole_digits: int = 22
) -> Column:
    """Divide as decimals, for results that are later rounded or ranked and must preserve exact ties.

    Both operands must be counts or monetary amounts. Spark caps the quotient's precision at 38 digits and reduces
    its scale to fit the integer part, so a smaller `whole_digits` for the dividend gives more decimal places.
    """
    return try_divide(
        column(dividend).cast(f"decimal({whole_digits + 2},2)"),
        column(divisor).cast("decimal(22,2)"),
    )


def trend_slope(step: Column | str, amount: Column | str) -> Column:
    """Aggregate function: return the least-squares slope of `amount` over steps 0, 1, ... n - 1, or null if n is 1.

    The numerator is exact, so a constant series gives exactly 0 rather than floating-point noise of either sign.
    """
    num_steps = count("*")
    numerator = 12 * F.sum(column(step) * column(amount)) - 6 * (num_steps - 1) * F.sum(
        amount
    )
    return ratio(numerator, num_steps * (num_steps * num_steps - 1))
