"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.columns import packed
from countyscope.llm.mixing import (
    assign_schedules_round_robin,
    training_order,
    with_stored_position,
)
from countyscope.llm.near_dedup import OrderMinHash
from countyscope.llm.quality import with_quality_score
from countyscope.llm.queries import (
    CURRICULUM,
    MIN_QUALITY,
    load_default_codec,
    train_quality_classifier,
    read_corpus,
)
from countyscope.llm.suffix_dedup import remove_repeated_bytes
from countyscope.sources.tables import spread
from countyscope.storage.workspace import resolve_output_folder

# A repeated passage is removed if it meets either threshold. The byte threshold also covers
# languages written without spaces.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 300


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    scored_df = with_quality_score(
        spread(docs).select(packed(), "text"), train_quality_classifier(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group (smallest id, nulls last)."""
    return OrderMinHash().drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop any documents left blank.

    Documents with no repeated passages are unchanged, even if their text is null or empty.
    """
    packed_df = docs.select(packed(), "doc_id", "text")
    deduped_df = remove_repeated_bytes(packed_df, PASSAGE_BYTES, words=PASSAGE_WORDS)
    is_unchanged = F.col("n_removed") == 0
    text = F.col("kept_text")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        deduped_df.filter(is_unchanged | text.rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the curriculum, and sort into training order.

    Documents with no words are dropped. Upsampled copies keep the original id.
    """
    return training_order(docs, assign_schedules_round_robin(docs, CURRICULUM))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document. Null or empty text produces no tokens.

    Returns the training ``position``, ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``.
    """
    passthrough_cols = ("position", "doc_id", "source")
    encoded_df = load_default_codec(spark).encode(
        with_stored_position(docs), passthrough_cols
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each output to a directory named after its stage."""
    output_path = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
