"""Holdout split and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.documents import doc_id, text_or_empty
from barcast.operators.joins import lookup_join
from barcast.workspace import checkpoint_df

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, based on its id's checksum. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(False),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``text`` and ``label`` by hash, with a ``draw`` column as a sort key.

    Only labels 0 and 1 are used; an id with both gets 1. Unmatched labels and null ids are ignored. Duplicate ids
    are reduced to their lexicographically smallest text, so the row limit holds regardless of duplicates.
    """
    valid_labels = labels.select(
        doc_id(), F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(
        docs.groupBy(doc_id()).agg(F.count("*").alias("rows")), "doc_id"
    )
    sampled_labels = checkpoint_df(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    examples = lookup_join(
        docs.select(doc_id(), text_or_empty()), sampled_labels, ["doc_id"], ["text"]
    )
    if not sampled_labels.filter("rows > 1").isEmpty():
        examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return examples.select("text", "label", F.xxhash64("text", "doc_id").alias("draw"))
