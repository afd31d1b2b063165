"""Column expressions for processing per-row arrays in near-linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)

_STRIDE = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each element of an integer array, fold ``combine`` from 0 over the preceding elements.

    Running totals are stored once per stride, as appending one per element would be quadratic.
    """

    def fold(
        values: Column, stride: Column, count: Column | int, initial: Column
    ) -> Column:
        return aggregate(F.slice(values, stride * _STRIDE + 1, count), initial, combine)

    def scan(values: Column) -> Column:
        running_totals = aggregate(
            sequence(lit(0), _stride_index(size(values))),
            array(lit(0)),
            lambda acc, stride: array_append(
                acc, fold(values, stride, _STRIDE, acc[stride])
            ),
        )
        return let(
            running_totals,
            lambda totals: transform(
                values,
                lambda _, i: fold(
                    values, _stride_index(i), i % _STRIDE, totals[_stride_index(i)]
                ),
            ),
        )

    return let(numbers, scan)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array."""
    return exclusive_scan(numbers, lambda acc, x: acc + x)


def sorted_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted, non-empty array contains ``target``, using binary search.

    ``array_contains`` scans the array, which is quadratic if done for every word of a text.
    """
    bits = sequence(floor(log2(size(values))), lit(0))

    def search(value: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.pow(2, bit).cast("int")
            return when(get(values, next_index) <= value, next_index).otherwise(index)

        return get(values, aggregate(bits, lit(0), advance)) == value

    return let(target, search)


def characters(text: Column) -> Column:
    """Split text into an array of code points, which unlike a string can be sliced without a scan."""
    return split(text, "")


def between(chars: Column, start: Column, end: Column) -> Column:
    """Return the substring at the zero-based range ``[start, end)`` of a ``characters`` array."""
    return array_join(F.slice(chars, start + 1, greatest(end - start, lit(0))), "")


def _stride_index(position: Column) -> Column:
    return floor(position / _STRIDE).cast("int")
