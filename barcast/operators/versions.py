"""Deduplication that keeps the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many value columns, per-column aggregates are faster than a single struct aggregate, because numeric
# columns use hash aggregation instead of sort aggregation.
_MAX_SEPARATE_VALUES = 10


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the latest row for each key, comparing ``version_cols`` from left to right.

    Rows with the same key and version must be exact duplicates. Partial aggregation reduces each key's rows before
    the shuffle, however many there are.
    """
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    version = (
        version_cols[0]
        if len(version_cols) == 1
        else f"struct({', '.join(version_cols)})"
    )
    if len(version_cols) == 1 and len(value_cols) <= _MAX_SEPARATE_VALUES:
        latest = df.groupBy(*keys).agg(
            *[F.expr(f"max_by({name}, {version}) AS {name}") for name in value_cols]
        )
    else:
        latest_struct = F.expr(
            f"max_by(struct({', '.join(value_cols)}), {version}) AS latest"
        )
        latest = df.groupBy(*keys).agg(latest_struct).select(*keys, "latest.*")
    return latest.selectExpr(*[f"`{name}`" for name in df.columns])
