"""Native column expressions for operators that run without Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array that the planner sees as a single literal, whatever its length."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column, element_type: str = "long") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(numbers, F.lit(0).cast(element_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array of integers.

    Sums are computed in blocks, because appending one element at a time would take quadratic time.
    """

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: _sequential_prefix_sums(F.slice(values, start, _BLOCK_SIZE)),
        )

    def merge_blocks(scanned_blocks: Column) -> Column:
        def add_offset(block: Column, running_total: Column) -> Column:
            return F.transform(
                block,
                lambda local_sum: local_sum + running_total - F.element_at(block, -1),
            )

        running_totals = _sequential_prefix_sums(
            F.transform(scanned_blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(F.zip_with(scanned_blocks, running_totals, add_offset))

    return let(let(numbers, scan_blocks), merge_blocks)


def _sequential_prefix_sums(numbers: Column) -> Column:
    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(
            acc, F.array(F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + x)
        )

    return F.aggregate(numbers, F.array().cast("array<long>"), append_sum)
