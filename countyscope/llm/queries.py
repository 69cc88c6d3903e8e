"""Queries that run each corpus operator on a data directory and return a per-row report.

The directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.bpe import BytePairCodec
from countyscope.llm.byte_network import ByteNetwork
from countyscope.llm.columns import all_finite, text_or_empty, word_count
from countyscope.llm.embedding_dedup import find_embedding_duplicates
from countyscope.llm.language import fit_languages, identify_languages
from countyscope.llm.mixing import assign_schedules_round_robin, schedule_documents
from countyscope.llm.near_dedup import OrderMinHash
from countyscope.llm.quality import fit_quality_network, with_quality_score
from countyscope.llm.search import top_k_search
from countyscope.llm.substring_dedup import remove_duplicate_passages
from countyscope.llm.suffix_dedup import remove_repeated_bytes
from countyscope.llm.warc import read_warc, resolve_revisits, write_warc
from countyscope.sources.tables import spread, table_path
from countyscope.storage.workspace import materialize, resolve_output_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
MIN_QUALITY = 0.7

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. The first schedule
# decays, the second is constant and the third ramps up late.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 0.75, 2))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the 50k byte-level BPE codec from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _is_in_fold(2, 4)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels in ``data_dir``, holding out a quarter."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_network(read_corpus(spark, data_dir), labels)


def run_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    codec = load_default_codec(spark, tokenizer_dir)
    token_ids = F.col("token_ids")
    return codec.decode(codec.encode(spread(read_corpus(spark, data_dir)))).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a training mix 1.5 times the corpus size, ordering documents by first position."""
    size = word_count(text_or_empty()).alias("size")
    sizes = materialize(read_corpus(spark, data_dir).select("doc_id", "source", size))
    scheduled = schedule_documents(
        sizes, assign_schedules_round_robin(sizes, CURRICULUM), F.col("size")
    )
    return scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record."""
    archive_dir = f"{resolve_output_folder(spark, output_dir, 'warc')}/archives"
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        read_warc(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url")
    )
    resolved = resolve_revisits(records, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by fixed-point inner product."""
    vector = F.col("embedding")
    vectors = (
        read_corpus(spark, data_dir, "embeddings")
        .filter(all_finite(vector))
        .withColumn(
            "embedding", F.transform(vector, lambda x: F.floor(256 * x.cast("double")))
        )
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = spread(read_corpus(spark, data_dir))
    return with_quality_score(
        documents, train_quality_classifier(spark, data_dir)
    ).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report what remains of each document."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and flag the 20% held out from training."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    predictions = identify_languages(
        spread(documents), fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def run_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-word passages that occur in an earlier document and report what remains."""
    return remove_duplicate_passages(read_corpus(spark, data_dir), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return OrderMinHash(threshold=0.8, shingle_words=5).classes(
        read_corpus(spark, data_dir)
    )
