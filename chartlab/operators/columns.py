"""Column helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the expression at every reference, which
    would parse a message a dozen times. Filters on a generator's output are not pushed down. The
    generator only passes the value through, because it would evaluate the expression in
    interpreted mode, whereas a projection uses codegen.
    """
    return df.withColumn(name, value).withColumn(
        name, F.expr(f"explode_outer(array({name}))")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def find_range_index(value: Column, upper_bounds: list[int]) -> Column:
    """Count the ascending `upper_bounds` that are less than `value`, using binary search."""
    bounds_array = F.expr(f"array({', '.join(f'{bound}L' for bound in upper_bounds)})")
    steps = F.lit([2**power for power in range(len(upper_bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)
