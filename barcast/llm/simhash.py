"""Near-duplicate clustering of 64-bit SimHash fingerprints using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) of both. Each distinct fingerprint is
therefore exploded into all variants within that radius, and only fingerprints that share a variant are compared.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barcast.llm.components import connected_components
from barcast.llm.documents import document_key, text_or_empty, join_decisions
from barcast.operators.joins import lookup_join
from barcast.workspace import checkpoint_df

HASH_SEED = 42

# Small enough that the per-bit counts of a batch cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 65_535


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a non-null text as a long. A bit is set if it is set in over half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by single spaces and hashed with XXH64; every occurrence
    counts. A text shorter than ``shingle_words`` is a single shingle, and a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(digests, "<i8"))

    return simhash_udf(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Regardless of skew, a variant groups at most one Hamming ball of fingerprints (65 for distance 2). Each is linked
    only to the hub, the member nearest to the variant. Any pair that depends on this variant is within
    ``max_distance`` of the hub, so the connected components are the same as with all pairwise edges.
    """
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(64), flips)
    ]
    masks_sql = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS flips"
    )
    variants = variants.selectExpr("fingerprint ^ flips AS variant", "flips")
    variant_window = Window.partitionBy("variant").orderBy(
        F.bit_count("flips"), "flips"
    )
    hub = F.first("flips").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    collisions = variants.withColumn("hub", hub).filter("flips != hub")
    edges = collisions.selectExpr(
        "least(variant ^ flips, variant ^ hub) AS a",
        "greatest(variant ^ flips, variant ^ hub) AS b",
    )
    return edges.distinct().filter(F.expr("bit_count(a ^ b)") <= max_distance)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Identical fingerprints are aggregated before the search, so a group of duplicates costs as much as one text. Null
    and empty texts have fingerprint 0 and cluster like any other. Duplicate rows are all returned. Null ids are
    clustered too, but ``component_id`` is null only if the cluster has no other id. Other columns are ignored.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of ``cluster_near_duplicates``, with all its columns.

    Ties on id are broken by a hash of the text. Rows that match on both are deduplicated to one.
    """
    representatives = _assign_clusters(docs, shingle_words, max_distance).filter(
        "key = leader.key"
    )
    representatives = checkpoint_df(
        representatives.groupBy("key").agg(F.count("*").alias("copies"))
    )
    deduplicated = join_decisions(docs, document_key(), representatives)
    if not representatives.filter("copies > 1").isEmpty():
        deduplicated = deduplicated.filter("copies = 1").unionByName(
            deduplicated.filter("copies > 1").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key in its cluster (null ids last) in ``leader``."""
    fingerprints = checkpoint_df(
        docs.select(
            document_key(),
            simhash_fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = checkpoint_df(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    connected_nodes = checkpoint_df(lookup_join(nodes, roots, ["fingerprint"]))
    cluster_min_keys = connected_nodes.groupBy("root").agg(
        F.min("leader").alias("head")
    )
    cluster_min_keys = lookup_join(
        connected_nodes, cluster_min_keys, ["root"], ["fingerprint"]
    ).select("fingerprint", "head")
    representatives = lookup_join(nodes, cluster_min_keys, ["fingerprint"], how="left")
    representatives = representatives.select(
        "fingerprint", F.coalesce("head", "leader").alias("leader")
    )
    return lookup_join(fingerprints, representatives, ["fingerprint"], ["key"])
