"""Hash partitioning with bounded partition weight, even when duplicate rows cause heavy skew.

Identical rows have the same hash, so they would all land in one partition. Heavily duplicated rows are therefore
collapsed to a count before the shuffle and expanded into numbered copies afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Skewed ids are tracked by hash bucket, which keeps the list bounded however many there are.
_NUM_HASH_BUCKETS = 4096

# Copies are expanded in runs of at most this size to distribute the work across tasks.
_MAX_COPIES_PER_RUN = 4096


@dataclass(frozen=True)
class Dealing:
    """Partitioning plan: the partition count and the hash buckets of ids whose extra rows would overflow one."""

    parts: int
    crowded_marks: tuple[int, ...] = ()
    id_column: str = "doc_id"

    @staticmethod
    def of(
        df: DataFrame, weight: Column, partition_weight: int, id_column: str = "doc_id"
    ) -> "Dealing":
        """Compute the partition count and detect skewed ids in one pass, shuffling only ids and aggregates."""
        weights = df.select(
            F.col(id_column).cast("long").alias("id"), weight.alias("weight")
        )
        id_weights = weights.groupBy("id").agg(
            F.sum("weight").alias("total"), F.max("weight").alias("heaviest")
        )
        is_skewed = F.col("total") - F.col("heaviest") > partition_weight
        total_weight, skewed_buckets = id_weights.agg(
            F.sum("total"), F.collect_set(F.when(is_skewed, _hash_bucket("id")))
        ).first()
        return Dealing(
            (total_weight or 0) // partition_weight + 1,
            tuple(sorted(skewed_buckets)),
            id_column,
        )

    def folded(self, df: DataFrame) -> DataFrame:
        """Collapse duplicate rows with skewed ids into a ``copies`` count. Other rows get 1 and are not shuffled."""
        single_copy_df = df.withColumn("copies", F.lit(1).cast("long"))
        if not self.crowded_marks:
            return single_copy_df
        is_skewed = _hash_bucket(self.id_column).isin(*self.crowded_marks)
        collapsed_df = (
            df.filter(is_skewed).groupBy(*df.columns).agg(F.count("*").alias("copies"))
        )
        return single_copy_df.filter(~is_skewed).unionByName(collapsed_df)

    def unfolded(self, df: DataFrame) -> DataFrame:
        """Repeat each row from ``folded`` ``copies`` times, replacing the count with a zero-based ``copy`` index."""
        if not self.crowded_marks:
            return df.withColumn("copy", F.lit(0).cast("long")).drop("copies")
        runs = df.withColumn(
            "run", F.expr(f"explode(sequence(0L, copies - 1, {_MAX_COPIES_PER_RUN}))")
        )
        copy_index = F.expr(
            f"explode(sequence(run, least(run + {_MAX_COPIES_PER_RUN}, copies) - 1))"
        )
        return (
            runs.repartition(F.xxhash64(*runs.columns))
            .withColumn("copy", copy_index)
            .drop("copies", "run")
        )


def _hash_bucket(id_column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(_NUM_HASH_BUCKETS))
