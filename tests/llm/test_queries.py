"""Validate reports on the sample tables against SQL, brute-force results and held-out labels."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from countyscope.llm import queries, query_sql
from countyscope.sources.tables import table_path
from tests.llm import test_suffix_dedup
from tests.support import assert_same_rows


def sample(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table_name))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.run_warc_round_trip, query_sql.PAGE_RECORDS_SQL),
        (queries.run_nearest_vectors, query_sql.NEAREST_VECTORS_SQL),
        (queries.run_embedding_duplicates, query_sql.EMBEDDING_COMPONENTS_SQL),
        (queries.run_earlier_passages, query_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_token_round_trip_preserves_document_bytes(spark, small_dir):
    documents_df = sample(small_dir, "documents")
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in documents_df.text]
    report_df = queries.run_token_round_trip(spark, small_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(report_df, zip(documents_df.doc_id, digests))


def test_repeated_bytes_match_brute_force(spark, small_dir):
    documents_df = sample(small_dir, "documents")
    expected = test_suffix_dedup.brute_force(
        list(zip(documents_df.doc_id, documents_df.text)), 400
    )
    expected_with_digests = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_same_rows(
        queries.run_repeated_bytes(spark, small_dir), expected_with_digests
    )


def test_source_targets_follow_weights_and_are_capped_at_two_epochs(spark, sample_dir):
    sources_df = (
        queries.run_curriculum_mix(spark, sample_dir)
        .toPandas()
        .groupby("source")
        .agg({"size": "max", "source_size": "max", "target": "max", "taken": "sum"})
    )
    weights = ([5, 2, 1] * len(sources_df))[: len(sources_df)]
    scale = (sources_df.target / weights).max()
    expected = [
        min(scale * weight, 2 * size)
        for weight, size in zip(weights, sources_df.source_size)
    ]
    assert list(sources_df.target) == pytest.approx(expected)
    assert sources_df.target.sum() == pytest.approx(1.5 * sources_df.source_size.sum())
    assert (
        (sources_df.taken - sources_df.target).abs() <= sources_df["size"] / 2
    ).all()


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    scores_df = queries.run_quality_scores(spark, sample_dir).toPandas()
    assert list(scores_df.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores_df.doc_id
    ]
    holdout_df = scores_df[scores_df.held_out].merge(sample(sample_dir, "labels"))
    assert (holdout_df.predicted == holdout_df.quality).groupby(
        holdout_df.quality
    ).mean().min() >= 0.9


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    result_df = queries.run_languages(spark, sample_dir).toPandas()
    assert list(result_df.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result_df.doc_id
    ]
    holdout_df = result_df[result_df.held_out].merge(sample(sample_dir, "documents"))
    assert (holdout_df.lang_pred == holdout_df.lang).mean() >= 0.97
