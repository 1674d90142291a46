"""Sufficient statistics for closed-form least-squares fits.

The sums are additive across tasks, days and micro-batches, so a fit costs one partial aggregation
regardless of skew. They use exact arithmetic: view counts reach billions while varying by only a
few units, and doubles would lose that variation. A sum of products can overflow even a 38-digit
decimal, so it is stored as three limbs with place values 1, 2^32 and 2^64.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

_LIMB_BASE = 2**32


class Moments:
    """Row count, sums and sums of products for non-null `bigints` and 32-bit `ints` columns."""

    def __init__(self, *bigints: str, ints: Sequence[str] = ()):
        limbs = {a: _split_limbs(a) for a in bigints} | {
            a: [f"bigint({a})"] for a in ints
        }
        self._columns = sorted(limbs)
        self._terms = {"n_rows": "1"} | {
            f"sum_{a}": _to_decimal(a) for a in self._columns
        }
        for a, b in combinations_with_replacement(self._columns, 2):
            for name, limb in zip(
                _product_sum_names(a, b), _multiply_limbs(limbs[a], limbs[b])
            ):
                self._terms[name] = limb and _to_decimal(limb)

    def of_rows(self, where: str | None = None) -> list[Column]:
        """Return aggregates that compute the sums from raw rows, optionally filtered by `where`."""
        filter_clause = f"FILTER (WHERE {where})" if where else ""
        return [
            F.expr(f"sum({term}) {filter_clause}" if term else "0BD").alias(name)
            for name, term in self._terms.items()
        ]

    def added_up(self, window: WindowSpec | None = None) -> list[Column]:
        """Return aggregates that merge partial sums, evaluated over `window` if given."""
        totals = {name: F.sum(name) for name in self._terms}
        return [
            (total.over(window) if window else total).alias(name)
            for name, total in totals.items()
        ]

    def with_constant(self, sums_df: DataFrame, column: str) -> DataFrame:
        """Extend `sums_df` with the sums for a `column` that is constant within each group."""
        products = {
            name: F.expr(limb)
            for other_col in self._columns
            for name, limb in zip(
                _product_sum_names(column, other_col),
                _multiply_limbs(_split_limbs(column), _split_sum_limbs(other_col)),
            )
        }
        total = F.expr(f"{_to_decimal(column)} * n_rows")
        return sums_df.withColumn(f"sum_{column}", total).withColumns(products)


def mean(column: str) -> str:
    """Return SQL for a column's mean."""
    return f"(double(sum_{column}) / n_rows)"


def mean_integer_part(column: str) -> str:
    """Return SQL for the integer part of a column's mean."""
    return f"(sum_{column} DIV n_rows)"


def mean_fractional_part(column: str) -> str:
    """Return SQL for the fractional part of a column's mean."""
    return f"(double(sum_{column} % n_rows) / n_rows)"


def centred_product_sum(a: str, b: str) -> str:
    """Return SQL for the sum of (a - mean a) * (b - mean b).

    The columns are centred on the integer parts of their means in exact arithmetic, so a constant
    column gives exactly 0 and the result is shift-invariant. Carries are rounded to the nearest
    integer to avoid catastrophic cancellation when the limbs are combined as doubles.
    """
    shift_limbs = _multiply_limbs(
        _split_limbs(mean_integer_part(a)), _split_sum_limbs(b)
    )
    low, middle, high = (
        f"{total} - ({limb})"
        for total, limb in zip(_product_sum_names(a, b), shift_limbs)
    )
    carry = _to_decimal(f"(below.carry + limb) / {_LIMB_BASE}")
    return f"""(
        aggregate(
            array({low} - {mean_integer_part(b)} * (sum_{a} % n_rows), {middle}),
            struct({_to_decimal("0")} AS carry, 0D AS rest),
            (below, limb) -> struct(
                {carry} AS carry,
                (below.rest + double(below.carry + limb - {carry} * {_LIMB_BASE})) / {_LIMB_BASE} AS rest),
            below -> (double({high} + below.carry) + below.rest) * {_LIMB_BASE} * {_LIMB_BASE})
        - double(sum_{a} % n_rows) * double(sum_{b} % n_rows) / n_rows)"""


def _to_decimal(sql: str) -> str:
    return f"CAST({sql} AS decimal(28, 0))"


def _split_limbs(sql: str) -> list[str]:
    """Split a bigint into low and high limbs of magnitude at most 2^31, so products fit a bigint."""
    low = f"shiftright(shiftleft(bigint({sql}), 32), 32)"
    return [low, f"(shiftright(bigint({sql}), 32) + int({low} < 0))"]


def _split_sum_limbs(column: str) -> list[str]:
    high = _to_decimal(f"sum_{column} / {_LIMB_BASE}")
    return [f"(sum_{column} - {high} * {_LIMB_BASE})", high]


def _multiply_limbs(a: list[str], b: list[str]) -> list[str]:
    """Return SQL for the three limbs of a product; a limb with no terms is an empty string."""
    partial_products = [
        (i + j, f"{x} * {y}") for i, x in enumerate(a) for j, y in enumerate(b)
    ]
    return [
        " + ".join(term for power, term in partial_products if power == limb_index)
        for limb_index in range(3)
    ]


def _product_sum_names(a: str, b: str) -> list[str]:
    return ["_".join([limb, *sorted([a, b])]) for limb in ("low", "middle", "high")]
