"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not evaluate it twice.

    Spark pushes a filter below a projection by inlining the expression, but not below a generator.
    """
    return F.explode(F.array(col))


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Return struct fields that sort by the named columns in order, with nulls last."""
    fields = []
    for name in names:
        fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return fields


def round_money(amount: Column, decimals: int = 8) -> Column:
    """Round a monetary amount to remove floating-point noise.

    The last digits of a sum of doubles depend on task completion order. Rounding at a precision
    well below a cent keeps thresholds and ties deterministic across runs.
    """
    return F.round(amount, decimals)


def is_whole_number(number: ColumnOrName) -> Column:
    """Return whether a double has no fractional part, or null for null input."""
    return as_column(number) % 1 == 0
