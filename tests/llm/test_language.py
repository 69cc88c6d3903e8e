import random

import pyarrow as pa
import pytest

from countyscope.llm.language import (
    SEGMENT_LENGTH,
    CrossParser,
    Language,
    fit_languages,
    identify_languages,
    build_suffix_automaton,
)
from tests.llm.corpus import make_documents_df, make_df, with_conflicting_columns, words
from tests.support import assert_same_rows

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Synthetic languages; two of them share an alphabet.
SYLLABLES = {"ab": "ka lo mi su ta", "ba": "ak ol im us at", "zh": "語 言 文 字 漢"}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(words(rng, num_words, SYLLABLES[language]))


def count_greedy_phrases(text: str, reference: str) -> int:
    phrase_count, phrase = 0, None
    for index, char in enumerate(text):
        if index % SEGMENT_LENGTH and phrase + char in reference:
            phrase += char
        else:
            phrase_count, phrase = phrase_count + 1, char
    return phrase_count


@pytest.fixture(scope="module")
def languages(spark) -> list[Language]:
    rng = random.Random(13)
    rows = [
        (name, generate_text(rng, name, 60))
        for name in ["ab"] * 90 + ["ba"] * 5 + ["zh"] * 5
    ]
    rows += rows[:1] * 50 + [(None, "ka lo"), ("xx", None), ("xx", "123")]
    documents_df = with_conflicting_columns(make_df(spark, rows, LABELLED_TEXT_SCHEMA))
    return fit_languages(documents_df, sample_texts=30, reference_bytes=6000)


@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_automaton_phrase_counts_match_greedy_parse(table_bytes):
    rng = random.Random(14)
    references = ["".join(rng.choices("abc", k=size)) for size in (1, 5, 80, 2000)] + [
        "ab" * 40
    ]
    texts = [
        "".join(rng.choices("aabbcx", k=size))
        for size in (0, 1, 30, SEGMENT_LENGTH, 2500)
    ]
    texts.append("ab" * 700)
    models = [
        Language(text, len(text), build_suffix_automaton(text.encode()))
        for text in references
    ]
    counts = CrossParser(models, table_bytes).phrase_counts(pa.array(texts))
    assert counts.tolist() == [
        [count_greedy_phrases(text, r) for r in references] for text in texts
    ]


def test_references_respect_size_limit(languages):
    assert [language.name for language in languages] == ["ab", "ba", "zh"]
    assert 5900 < languages[0].reference_bytes <= 6000 + 30


def test_identifies_unseen_and_edge_case_documents_from_full_text(spark, languages):
    rng = random.Random(15)
    cases = [
        (generate_text(rng, name, 12).upper(), name)
        for name in SYLLABLES
        for _ in range(10)
    ]
    cases += [
        (generate_text(rng, "ab", 2_000) + generate_text(rng, "ba", 100_000), "ba")
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 34 €", "und")]
    rows = [(n or None, *case) for n, case in enumerate(cases)] * 2
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    predictions_df = identify_languages(documents_df, languages)
    actual = predictions_df.select("doc_id", "lang_pred", "score").collect()
    assert_same_rows([row[:2] for row in actual], [(n, name) for n, _, name in rows])
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in actual
    )


def test_handles_empty_training_set_and_empty_input(spark, languages):
    no_languages = fit_languages(make_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, [(1, "ka")]), no_languages)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), languages).collect() == []
