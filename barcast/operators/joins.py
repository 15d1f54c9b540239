"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.slicing import OVERFILL_FACTOR, compute_group_sizes
from barcast.settings import BROADCAST_ROWS
from barcast.workspace import checkpoint_df


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Check a narrow table against the broadcast row limit. Runs a count, so the input should be cheap to re-read."""
    return materialized_df.count() <= BROADCAST_ROWS.of(materialized_df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with one row per key; ``how`` is ``inner`` or ``left``.

    The lookup is counted, and broadcast if it is small. Otherwise each hot key is salted, in proportion to its row
    count, by a hash of the ``spread_by`` columns, which must distinguish its rows. Omit them if no key can be skewed.
    """
    keys, lookup = list(keys), checkpoint_df(lookup)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    # The merge hints stop Spark from broadcasting a lookup whose size it underestimates, such as a directory listing.
    if not spread_by or not (sizes := compute_group_sizes(df, keys)).skewed:
        return df.join(lookup.hint("merge"), keys, how)
    # Hot keys are safe to broadcast: each spans several slices, and the number of slices is bounded.
    hot_keys = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / sizes.slice_rows).alias("salts")
    )
    hot_keys = F.broadcast(
        checkpoint_df(hot_keys.filter(F.col("salts") > OVERFILL_FACTOR))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts").hint("merge"), [*keys, "salt"], how)
        .drop("salt")
    )
