"""Helpers for non-finite values. Missing values must be null: Spark sorts NaN highest, which would signal a buy."""

from collections.abc import Iterable


def finite_or_null_sql(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values in a column with null."""
    return f"if(abs({column}) < double('inf'), {column}, NULL)"


def all_finite_sql(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if all columns are finite, and false (never null) otherwise."""
    return f"({' + '.join(f'{column} * 0' for column in columns)}) <=> 0"
