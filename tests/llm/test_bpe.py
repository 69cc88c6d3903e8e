import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from countyscope.llm.bpe import SPLIT_PATTERN, BytePairCodec, split_at_safe_boundaries
from countyscope.llm.queries import RANK_FILE
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_repetitive_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def plain(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark, rank_file) -> BytePairCodec:
    return BytePairCodec(spark, rank_file)


def test_splitting_at_safe_boundaries_preserves_token_ids(plain):
    rng = random.Random(1)
    fragments = [
        "'s",
        "'",
        "re",
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "7",
        ".",
        "/",
        "。",
        "語",
        "é",
        "😀",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=20))
        parts = list(split_at_safe_boundaries(text, 1))
        assert "".join(parts) == text
        assert sum(map(plain.encode_ordinary, parts), []) == plain.encode_ordinary(text)


def test_edge_cases_match_tiktoken_and_round_trip(spark, codec, plain):
    rows = make_repetitive_documents(1)
    rows += [(1, "<|endoftext|>"), (2, "a" + " " * 5000 + "b" + "\n" * 5000)]
    encoded_df = codec.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), part_chars=64
    )
    expected = [
        (n, plain.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_same_rows(codec.decode(encoded_df), expected)


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark, codec):
    text = "start" + "\n" * 1_200_000 + "end"
    encoded_df = codec.encode(make_documents_df(spark, [(1, text)]))
    (row,) = codec.decode(encoded_df).select("decoded").collect()
    assert row.decoded == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_tokens(spark, codec, plain):
    partial_ids = plain.encode_ordinary("😀")[:1]
    rows = [
        (1, partial_ids),
        (2, None),
        (3, [None]),
        (4, [999_999]),
        (5, [-1]),
        (6, []),
    ]
    decoded_df = codec.decode(
        make_df(spark, rows, "n int, token_ids array<int>")
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0\x9f\x98",
        *[None] * 4,
        b"",
    ]


def test_codec_avoids_shuffle_and_handles_empty_input(spark, codec):
    result_df = codec.decode(
        codec.encode(spark.range(0).selectExpr("id AS doc_id", "'' AS text"))
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.collect() == []
