"""Null handling, recoding and other scalar expressions."""

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    from_json,
    lit,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, safe for spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return col(quoted(column)) if isinstance(column, str) else column


def alias_columns(**values: Any) -> list[Column]:
    """Alias each column or literal to its keyword name, for ``select``, ``agg`` or ``struct``."""
    return [lit(value).alias(name) for name, value in values.items()]


def string_array(strings: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM as one JSON string and parsed at plan time."""
    return from_json(lit(json.dumps(list(strings))), "array<string>")


def double_literal(value: float) -> str:
    """Format a finite double as a SQL literal without loss of precision."""
    if not math.isfinite(value):
        raise ValueError(f"expected a finite number, got {value}")
    return f"({float(value)!r}D)"


def finite_sql(name: str) -> str:
    """Build a SQL predicate that is true for finite values and false or null otherwise."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(f"CASE WHEN {finite_sql(name)} THEN double({quoted(name)}) END")


def all_finite(columns: Sequence[str]) -> Column:
    """Build a filter for rows in which all the given numeric columns are finite and non-null."""
    return expr(" AND ".join(map(finite_sql, columns)) or "true")


def recode(
    column: Column | str, mapping: Mapping[Any, Any], keep_unmapped: bool = False
) -> Column:
    """Map values by exact match. Unmapped values become null unless ``keep_unmapped`` is set."""
    value = as_column(column)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    recoded = try_element_at(lookup_map, value)
    return coalesce(recoded, value) if keep_unmapped else recoded


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def none_of(conditions: Iterable[Column]) -> Column:
    """Return true unless one of the conditions is true; never null."""
    return ~is_true(any_of(conditions))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match the condition; 0 if none match."""
    value = as_column(value)
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def seeded_hash(key_columns: Sequence[str], seed: int) -> Column:
    """Compute a uniformly distributed 64-bit hash of the seed and the row's key columns.

    Unlike ``rand``, the result is deterministic regardless of how the rows are partitioned or how
    often a task is retried.
    """
    return xxhash64(lit(seed), *map(quoted, key_columns))


def pushdown_barrier(expression: Column) -> Column:
    """Wrap the expression so that predicate pushdown cannot inline it into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    evaluates an expensive expression once per reference. Generator output is never inlined.
    """
    return explode(array(expression))
