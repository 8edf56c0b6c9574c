"""Binary search over array columns. Spark's built-in array and map searches are linear scans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, size, when

# Strides past the end of an array are no-ops, so short arrays skip the larger ones.
_SHORT_BITS, _ALL_BITS = 8, 31


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``. All matching elements must come first."""

    def advance(last_index: Column, stride: Column) -> Column:
        next_index = last_index + stride
        return when(predicate(get(values, next_index)), next_index).otherwise(
            last_index
        )

    is_short = size(values) < 1 << _SHORT_BITS
    strides = when(is_short, _binary_search_strides(_SHORT_BITS)).otherwise(
        _binary_search_strides(_ALL_BITS)
    )
    return aggregate(strides, lit(-1), advance) + 1


def _binary_search_strides(bits: int) -> Column:
    return expr(f"array({', '.join(str(1 << bit) for bit in reversed(range(bits)))})")
