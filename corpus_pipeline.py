"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact PII, resample and pack.

Every stage takes the session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, whatever their names. Null text is treated as empty, and every stage accepts an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import jobs
from barcast.llm.documents import limit_arrow_batch_size
from barcast.llm.mixing import mix_sources
from barcast.llm.packing import pack_pieces, plan_pools
from barcast.llm.privacy import sanitise
from barcast.llm.simhash import drop_near_duplicates
from barcast.workspace import new_temp_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the stored labelled documents."""
    limit_arrow_batch_size(spark)
    return jobs.quality_model(spark, sf_dir).accepted(docs, jobs.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicate rows are also removed."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, jobs.WORDS_PER_SHINGLE, jobs.MAX_HAMMING_DISTANCE)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and ``n_chars`` is recomputed for changed text."""
    sanitised_docs = sanitise(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    redacted_row = F.col("original").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField("n_chars", F.length("sanitised"))
    output_row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("original"))
    return sanitised_docs.select(F.inline(F.array(output_row)))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled copies keep their id."""
    limit_arrow_batch_size(spark)
    return mix_sources(docs, jobs.SOURCE_MIX)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, including duplicates, with its token ids, sequence id and offset."""
    # Use smaller pools than the default because each chunk includes its token ids (up to 8 KiB).
    pools = plan_pools(docs, jobs.SEQUENCE_CAPACITY, pool_pieces=8192)
    packed = pack_pieces(jobs.document_pieces(docs), pools, jobs.SEQUENCE_CAPACITY)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_pii),
    ("source_mixing", resample_sources),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materialising each stage's output as Parquet in the shared directory."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
