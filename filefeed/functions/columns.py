"""Small helpers for writing Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    rlike,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def optional_string_column(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null string column if it is missing from ``df``."""
    return col(name) if name in df.columns else lit(None).cast("string").alias(name)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters use them.

    Predicate pushdown inlines projected expressions into filters, which re-parses every name or
    key for each condition. Spark does not push a filter below the generator of a column it uses.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))


def first_matching_value(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str | None = None
) -> Column:
    """Return the value of the first matching ``(condition, value)``. Null conditions never match."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, in the order given."""
    return first_matching_value(
        ((condition, label) for label, condition in cases.items()), otherwise
    )


def regexp_full_match(text: ColumnOrName, pattern: Column | str) -> Column:
    """Check whether a Java regex, given as a literal or a column, matches all of ``text``."""
    if isinstance(pattern, str):
        return column(text).rlike(rf"\A(?:{pattern})\z")
    return rlike(text, concat(lit(r"\A(?:"), pattern, lit(r")\z")))


def byte_length(value: ColumnOrName) -> Column:
    return octet_length(value).cast("bigint")


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without precision loss over the full bigint range."""
    return call_function("div", column(dividend), lit(divisor))
