"""Test the fingerprint exchange and duplicate-row handling shared by both passage deduplicators."""

import numpy as np
import pyarrow as pa
import pytest

from countyscope.llm import exchange, substring_dedup
from countyscope.llm.queries import read_corpus
from countyscope.llm.spans import KeyedTexts
from countyscope.llm.substring_dedup import remove_duplicate_passages
from countyscope.llm.suffix_dedup import remove_repeated_bytes
from countyscope.operators import joins
from tests.llm import test_substring_dedup as by_words
from tests.llm import test_suffix_dedup as by_bytes
from tests.llm.corpus import make_documents_df, make_repetitive_documents
from tests.support import assert_same_rows, get_physical_plan


def assert_both_match_brute_force(spark, rows: list[tuple], shard_bytes: int) -> None:
    documents_df = make_documents_df(spark, rows)
    word_dedup_df = remove_duplicate_passages(documents_df, shard_bytes=shard_bytes)
    assert_same_rows(
        word_dedup_df.select(*by_words.RESULT_COLUMNS),
        by_words.brute_force_dedup(rows, 50),
    )
    byte_dedup_df = remove_repeated_bytes(documents_df, shard_bytes=shard_bytes)
    assert_same_rows(
        byte_dedup_df.selectExpr(*by_bytes.RESULT), by_bytes.brute_force(rows, 400)
    )


def test_relays_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 0)
    assert_both_match_brute_force(
        spark, make_repetitive_documents(21), shard_bytes=8_000
    )


def test_relays_limit_fan_out_and_route_responses_to_their_requests():
    def group_by(column: str, tables: list[pa.Table]) -> dict[int, pa.Table]:
        messages = pa.concat_tables(tables)
        keys = messages[column].to_numpy()
        return {key: messages.filter(keys == key) for key in np.unique(keys)}

    dtype = np.dtype("<u8")
    num_buckets = 90
    fan_out = 10
    relays = exchange._Relays(num_buckets, dtype)
    requests = np.sort(
        np.random.default_rng(0).integers(
            num_buckets * 256, size=(180, 300), dtype=dtype
        )
    )
    sent = [
        relays.send(shard, entries // 256, entries)
        for shard, entries in enumerate(requests)
    ]
    by_relay = group_by("receiver", sent)
    forwarded = list(map(relays.forward, by_relay.values()))
    assert max(map(len, sent + forwarded)) == fan_out

    inboxes = {
        n: exchange._Inbox(messages, dtype)
        for n, messages in group_by("receiver", forwarded).items()
    }
    assert all(
        (inbox.items == requests[requests // 256 == n]).all()
        for n, inbox in inboxes.items()
    )
    responses = group_by(
        "sender", [inbox.answered(inbox.items % 256) for inbox in inboxes.values()]
    )
    returned = group_by(
        "sender",
        [relays.back(messages, responses[n]) for n, messages in by_relay.items()],
    )
    assert np.array_equal(
        list(map(exchange._unpack_responses, returned.values())), requests % 256
    )


def test_relays_reuse_shuffle_exchanges(spark, small_dir, monkeypatch):
    plans = []

    def capture_plan(*args):
        (result_df := exchange.consult_corpus(*args)).collect()
        plans.append(get_physical_plan(result_df).partition("Initial Plan")[0])
        return result_df

    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 0)
    monkeypatch.setattr(substring_dedup, "consult_corpus", capture_plan)
    remove_duplicate_passages(read_corpus(spark, small_dir), shard_bytes=50_000)
    assert {
        (plan.count("- Exchange"), plan.count("ReusedExchange")) for plan in plans
    } == {(5, 2)}


@pytest.mark.parametrize("copies, searched", [(1, 1), (2, 2), (500, 2)])
def test_duplicate_rows_are_searched_at_most_twice(spark, copies, searched):
    texts = KeyedTexts(
        make_documents_df(spark, [(None, "same")] * copies + [(1, "same"), (2, None)])
    )
    assert_same_rows(texts.rows.select("text"), [("same",)] * (searched + 1) + [("",)])
    assert texts.size == 4 * (searched + 1)


def test_spans_are_joined_to_all_hot_key_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    rows = make_repetitive_documents(22)
    shared_text = next(text for doc_id, text in rows if doc_id is None)
    unique_text = " ".join(f"w{n}" for n in range(150))
    hot_key_rows = [(None, shared_text), (7, unique_text)] * len(rows)
    assert_both_match_brute_force(spark, rows + hot_key_rows, shard_bytes=60_000)
