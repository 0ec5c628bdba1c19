"""Helpers for array column expressions, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    element_at,
    flatten,
    lit,
    sequence,
    transform,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced, even inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``func`` applied to each array element, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are built in small blocks to limit the cost for very long arrays.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        sums = aggregate(
            block,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, _BLOCK_SIZE)

    def scan_array(values: Column) -> Column:
        def append_block(blocks: Column, offset: Column) -> Column:
            running_total = element_at(element_at(blocks, -1), -1)
            return array_append(
                blocks,
                scan_block(F.slice(values, offset + 1, _BLOCK_SIZE), running_total),
            )

        offsets = sequence(lit(0), array_size(values), lit(_BLOCK_SIZE))
        blocks = aggregate(
            offsets, array(array(lit(0))).cast("array<array<int>>"), append_block
        )
        return F.slice(flatten(blocks), 2, array_size(values))

    return let(values, scan_array)
