"""Jobs that run each operator on a full stored table with the corpus preparation settings.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.documents import limit_arrow_batch_size
from barcast.llm.labelled import is_held_out
from barcast.llm.mixing import MixConfig, plan_mix
from barcast.llm.packing import SequenceCapacity, pack_pieces, plan_pools
from barcast.llm.privacy import ENTITY_KINDS, TERM_KIND, sanitise
from barcast.llm.quality import QualityModel, fit_quality_model
from barcast.llm.repetition import with_repetition
from barcast.llm.search import VectorIndex, to_fixed_point
from barcast.llm.simhash import cluster_near_duplicates
from barcast.llm.substrings import remove_repeated_substrings
from barcast.llm.tokens import tokenize_pieces
from barcast.llm.toxicity import fit_toxicity_model
from barcast.llm.urls import UrlRule, classify_urls

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
WORDS_PER_SHINGLE = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all redacted spans."""
    spans = F.col("spans")

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, ENTITY_KINDS),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span.kind != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, using eight fractional bits."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", to_fixed_point(F.col("embedding"), 256)
    )
    return VectorIndex.of(vectors).top_k(vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        WORDS_PER_SHINGLE,
        MAX_HAMMING_DISTANCE,
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the blocklist when no rule matches."""
    return classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES).drop(
        "url"
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with token id checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        docs, tokenizer_file, SEQUENCE_CAPACITY.longest_piece
    ).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_pieces(
        document_pieces(docs, tokenizer_dir).drop("ids"),
        plan_pools(docs, SEQUENCE_CAPACITY),
        SEQUENCE_CAPACITY,
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a hash of what remains."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``SOURCE_MIX`` samples from each document, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the stored documents and their training labels."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at ``QUALITY_THRESHOLD``."""
    scored_docs = quality_model(spark, data_dir).with_scores(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored_docs, QUALITY_THRESHOLD)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the repetition filters."""
    count_columns = [
        f"repetition.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return with_repetition(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "repetition.repeated_chars",
        "repetition.longest_repeat",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label at ``TOXICITY_THRESHOLD``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity_model(docs, training_labels(spark, data_dir)).with_scores(docs),
        TOXICITY_THRESHOLD,
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
