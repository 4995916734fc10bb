"""Array column expressions whose cost stays near-linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    call_function,
    ceil,
    coalesce,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

# Up to this length, a linear scan is faster than an interpreted binary search.
_SHORT_ARRAY = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values`, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        levels = ceil(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), levels), array, scan_step)

    return let(values, scan)


def subarray(array: Column, start: Column, end: Column) -> Column:
    """Return the elements in the 0-based range `[start, end)`; `slice` would copy the whole array."""
    first = greatest(start, lit(0))
    last = least(end, size(array)) - 1
    indices = when(first <= last, sequence(first, last)).otherwise(F.array())
    return transform(indices, lambda i: get(array, i))


def sorted_contains(array: Column, value: Column) -> Column:
    """Check whether an ascending array contains `value`, using binary search for long arrays."""

    def search_step(index: Column, level: Column) -> Column:
        probe_index = index + call_function("shiftleft", lit(1), level)
        return when(get(array, probe_index) <= value, probe_index).otherwise(index)

    levels = floor(log2(greatest(size(array), lit(1)))).cast("int")
    position = aggregate(sequence(levels, lit(0), lit(-1)), lit(0), search_step)
    scan_result = when(size(array) <= _SHORT_ARRAY, array_contains(array, value))
    return coalesce(scan_result, get(array, position).eqNullSafe(value))
