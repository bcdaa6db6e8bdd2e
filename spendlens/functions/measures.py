"""Sum and ratio expressions. Monetary amounts are summed as exact decimals before any division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from spendlens.functions.columns import ColumnOrName, column

AMOUNT_TYPE = "decimal(28,2)"


def dollars(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Sum the amounts of rows matching ``where``, returning null if there are none."""
    filtered_amount = column(amount) if where is None else when(where, column(amount))
    return F.sum(filtered_amount).cast(AMOUNT_TYPE)


def sum_amount_or_zero(
    amount: ColumnOrName = "amount", where: Column | None = None
) -> Column:
    """Sum the amounts of rows matching ``where``, returning zero if there are none."""
    return zero_if_null(dollars(amount, where))


def total(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the counts of rows matching ``where``, returning zero if there are none."""
    return zero_if_null(
        F.sum(column(count) if where is None else when(where, column(count)))
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(column(value), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
