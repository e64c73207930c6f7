"""Array column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, so Spark evaluates it once rather than per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array with a Hillis-Steele scan.

    Appending to an array accumulator would copy it for every element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return let(numbers, scan)


def joined_sha256(values: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of an array's comma-joined values."""
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)
