import random
import string

import pandas as pd
import pytest

import corpus_pipeline
from countyscope.llm.queries import load_default_codec, read_corpus
from countyscope.sources.tables import table_path
from tests.llm.corpus import make_df, with_conflicting_columns, words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (n, text, None, f"s{n % 2}" if n else None, len(text or ""))
        for n, text in texts
    ]
    documents_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    documents_df.write.parquet(table_path(data_dir, "documents"))
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Generate texts: 1-40 are clean, 41-60 low quality, 61-62 duplicates; 63-64 share a passage."""
    rng = random.Random(16)
    base_texts = {
        n: (" " if n <= 40 else "#! ").join(words(rng, 150)) for n in range(1, 61)
    }
    passage = words(rng, 55)
    overlapping_texts = {
        n: " ".join(words(rng, 100) + passage + words(rng, 100)) for n in (63, 64)
    }
    return (
        base_texts
        | {61: base_texts[1], 62: f"{base_texts[2]} more"}
        | overlapping_texts
    )


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory) -> list[pd.DataFrame]:
    tmp_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [(3, texts[3]), (None, texts[4]), (70, None), (71, "")]
    labels = [(n, int(n <= 40)) for n in range(1, 61)]
    data_dir = write_corpus(spark, tmp_dir, [*texts.items(), *edge_cases], labels)
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_dir / "out"))
    outputs = [
        pd.read_parquet(tmp_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table) == read_corpus(spark, data_dir).columns for table in outputs)
    assert all((table["score"] == "theirs").all() for table in outputs)
    return [*outputs, load_default_codec(spark).decode(tokens_df).toPandas()]


def test_filters_low_quality_documents_then_deduplicates(stages):
    filtered_ids, deduplicated_ids = (
        sorted(table.doc_id[table.doc_id < 70]) for table in stages[:2]
    )
    assert filtered_ids == sorted([*range(1, 41), 3, 61, 62, 63, 64])
    assert (
        deduplicated_ids == [*range(1, 41), 63, 64] and stages[1].doc_id.notna().all()
    )


def test_removes_only_the_shared_passage(stages, texts):
    result_df = stages[2][stages[2].doc_id < 70]
    assert {
        n for n, text in zip(result_df.doc_id, result_df.text) if text != texts[n]
    } == {63, 64}
    assert all(
        195 <= len(text.split()) <= 200
        for text in result_df.text[result_df.doc_id > 60]
    )
    assert len(result_df) == 42 and list(result_df.n_chars) == list(
        result_df.text.str.len()
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    # Passages of 51 words (101 bytes) or 300 bytes without spaces are removed; 50 words are kept.
    letters = string.ascii_letters
    unspaced = "".join(map(chr, range(0x4E00, 0x4E64)))
    over_limit = " ".join(letters[:51])
    at_limit = " ".join(letters[::-1][:50])
    passages = dict(
        enumerate([over_limit, over_limit, unspaced, unspaced, at_limit, at_limit])
    )
    rows = [(n, f"{n} {passage} {n}") for n, passage in passages.items()] + [
        (6, over_limit)
    ]
    documents_df = make_df(spark, rows, "doc_id long, text string")
    result_df = corpus_pipeline.cut_repeated_passages(spark, documents_df, "unused")
    expected = {
        0: "0  0",
        1: "1  1",
        2: "22",
        3: "33",
        4: f"4 {at_limit} 4",
        5: f"5 {at_limit} 5",
    }
    assert dict(result_df.collect()) == expected


def test_mixing_upsamples_by_half_and_feeds_tokenization(stages):
    input_df, mixed_df, tokens_df = stages[2:]
    input_words, mixed_words = (
        df.text.str.count(r"\S+").sum() for df in (input_df, mixed_df)
    )
    assert mixed_words == pytest.approx(1.5 * input_words, abs=200)
    decoded = zip(tokens_df.position, map(bytes.decode, tokens_df.decoded))
    assert sorted(decoded) == list(enumerate(mixed_df.text))


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        (corpus_pipeline.drop_near_duplicates, {1: 1, 3: 1, 4: 1, None: 1}),
        (corpus_pipeline.cut_repeated_passages, {1: 1, 2: 1, 4: 1, None: 1}),
        (corpus_pipeline.mix_sources, {3: 4, 4: 1, None: 2}),
        (corpus_pipeline.tokenize, {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, texts, stage, rows_left):
    long_text = " ".join(words(random.Random(17), 100_000))
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        *[(3, texts[3], "a")] * 2,
        (4, long_text, "b"),
    ]
    rows = [
        (n, text, None, source, None)
        for n, text, source in [*rows, (None, texts[5], None)]
    ]
    result_df = stage(
        spark, with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)), "unused"
    )
    assert dict(result_df.groupBy("doc_id").count().collect()) == rows_left


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
