"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through."""
    return col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a nullable boolean is true, treating null as false."""
    return column(flag).eqNullSafe(True)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, even if filtered on later.

    Predicate pushdown inlines a projected expression into each filter, but does not push through
    a generator. As with any generator, the result must be a top-level column of its ``select``.
    """
    return explode(array(expr))
