"""Expression helpers for data-driven rules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap `value` so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into each
    predicate. It cannot do that across a generator, so this explodes a single-element array.
    """
    return F.explode(F.array(value))
