"""Event weights, ratios, hash buckets and vector arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    bround,
    coalesce,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from aislerank.profiles import EVENT_WEIGHTS

# Longer sums produce an expression tree that is too deep for the optimizer.
_MAX_UNROLLED_TERMS = 128


def event_weight(
    event_type: Column | str = "event_type",
    weights: Mapping[str, int] = EVENT_WEIGHTS,
    default: int | None = 1,
) -> Column:
    """Look up an event type's weight by exact match. Unknown and null types get ``default``."""
    lookup = create_map(*(lit(part) for entry in weights.items() for part in entry))
    return coalesce(try_element_at(lookup, event_type), lit(default))


def rounded_ratio(
    numerator: Column, denominator: Column, digits: int, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` half-even to ``digits``; null on null input or division by zero."""
    return bround(try_divide(numerator * scale, denominator), digits)


def integer_array(values: Iterable[int]) -> Column:
    """Build an array literal from one SQL expression, since ``lit`` would make a JVM call per element."""
    return expr(f"array({', '.join(map(str, values))})")


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket ID from 0 to ``num_buckets - 1``. Deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row for every bucket ID from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0), (lit(num_buckets) - 1).cast("int")))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def unrolled_dot(left: str, right: str, dim: int) -> Column:
    """Compute the same value as ``dot``, unrolling the sum for arrays of length ``dim`` to enable Spark codegen."""
    if dim > _MAX_UNROLLED_TERMS:
        return dot(left, right)
    unrolled_sum = expr(
        " + ".join(["0D", *(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim))])
    )
    has_expected_dim = (array_size(left) == dim) & (array_size(right) == dim)
    return when(has_expected_dim, unrolled_sum).otherwise(dot(left, right))


def vector_sum(vector_col: str, dim: int, weight: str = "1D") -> Column:
    """Aggregate an array column into its element-wise sum, weighting each row by the ``weight`` column."""
    return expr(
        f"array({', '.join(f'sum({vector_col}[{i}] * {weight})' for i in range(dim))})"
    )


def vector_mean(vector_col: str, dim: int) -> Column:
    """Aggregate an array column into its element-wise mean."""
    return expr(f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(dim))})")


def zero_vector(dim: int) -> Column:
    """Return an array of ``dim`` zeros."""
    return array_repeat(lit(0.0), dim)
