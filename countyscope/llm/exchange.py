"""Corpus-wide lookups for fingerprints that are too numerous to shuffle as individual rows.

Texts are hash-partitioned into shards of bounded size. Each shard sends its distinct fingerprints,
packed into one array per bucket, to the buckets that own their hash ranges. A bucket receives all
shards' entries for its range and responds with one byte per entry. Positions are never shuffled:
the shard recomputes its entries and aligns the responses with them. Even a hot fingerprint that
makes up a third of the corpus costs only one entry per shard.

With very many buckets, each message would hold a single entry. Entries are then routed through
relays, each of which batches the entries from a group of shards to a range of buckets. This limits
fan-out per sender to about the square root of the bucket count (4,100 messages at 100 TB), and
each bucket still receives the same entries in the same order.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countyscope.llm.arrays import run_start_mask, flatten_to_bytes

SHARD_BYTES = 3 << 20
# Maximum bucket count for routing without relays; 48 GiB of text at the default shard size.
DIRECT_BUCKETS = 1 << 13

_SHARDS_PER_TASK = 4
# Cap tasks to limit shuffle overhead. Tasks process shards sequentially, so this costs no memory.
_MAX_TASKS = 1 << 17
_MESSAGE_SCHEMA = "sender int, receiver int, pack binary"


class ShardRequest(Protocol):
    """A shard's lookup request. The same rows must produce the same entries regardless of order."""

    hashes: np.ndarray
    """One 64-bit hash per entry, in ascending order. Equal hashes are routed to the same bucket."""
    entries: np.ndarray

    def conclude(self, responses: np.ndarray) -> pa.Table:
        """Build the shard's result from the response to each entry."""


def _packs(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the items between each pair of consecutive bounds as one binary value."""
    offsets = pa.py_buffer((bounds * items.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _pack_by_receiver(
    sender: int, receivers: np.ndarray, items: np.ndarray
) -> pa.Table:
    """Pack ``items`` into one message per receiver. ``receivers`` must be sorted ascending."""
    starts = np.flatnonzero(run_start_mask(receivers))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts].astype(np.int32),
            "pack": _packs(items, np.append(starts, len(items))),
        }
    )


class _Inbox:
    """The items sent to one receiver, ordered by sender."""

    def __init__(self, messages: pa.Table, item_type: np.dtype):
        self._packs = messages.sort_by("sender")
        data, offsets = flatten_to_bytes(self._packs["pack"])
        self.items = data.view(item_type)
        self._bounds = offsets // item_type.itemsize

    def answered(self, responses: np.ndarray) -> pa.Table:
        """Return the messages with each item replaced by its one-byte response."""
        return self._packs.set_column(
            2, "pack", _packs(responses.astype(np.uint8), self._bounds)
        )


def _unpack_responses(answered: pa.Table) -> np.ndarray:
    """Return the responses to one sender, in request order."""
    return flatten_to_bytes(answered.sort_by("receiver")["pack"])[0]


class _Relays:
    """Two-hop routing with one relay per shard group and bucket range, each sized like a bucket."""

    def __init__(self, num_buckets: int, entry_type: np.dtype):
        self._side = math.ceil(math.sqrt(num_buckets))
        self._item_type = np.dtype([("slot", "<u2"), ("entry", entry_type)])

    def send(
        self, shard_id: int, bucket_ids: np.ndarray, entries: np.ndarray
    ) -> pa.Table:
        """Pack a shard's entries by relay, tagging each with its bucket's slot in the range."""
        items = np.empty(len(entries), self._item_type)
        items["slot"], items["entry"] = bucket_ids % self._side, entries
        group_id = shard_id // (2 * self._side)
        return _pack_by_receiver(
            shard_id, group_id * self._side + bucket_ids // self._side, items
        )

    def forward(self, requests: pa.Table) -> pa.Table:
        """Repack a relay's entries into one message per destination bucket."""
        relay_id = requests["receiver"][0].as_py()
        items = _Inbox(requests, self._item_type).items
        items = items[np.argsort(items["slot"], kind="stable")]
        bucket_ids = relay_id % self._side * self._side + items["slot"].astype(np.int64)
        return _pack_by_receiver(relay_id, bucket_ids, items["entry"])

    def back(self, requests: pa.Table, answered: pa.Table) -> pa.Table:
        """Route the buckets' responses from a relay back to the requesting shards."""
        inbox = _Inbox(requests, self._item_type)
        responses = np.empty(len(inbox.items), np.uint8)
        responses[np.argsort(inbox.items["slot"], kind="stable")] = _unpack_responses(
            answered
        )
        return inbox.answered(responses)


def consult_corpus(
    texts: DataFrame,
    shards: int,
    inquire: Callable[[pa.Table], ShardRequest],
    entry_type: np.dtype,
    reply: Callable[[np.ndarray], np.ndarray],
    schema: StructType,
) -> DataFrame:
    """Run one exchange over rows of ``key``, ``start`` and ``text``, and return the shard results.

    The texts are shuffled once, and both passes over a shard reuse that shuffle. ``reply`` receives
    a bucket's entries in a deterministic order, so task retries produce the same responses.
    """
    num_buckets = math.ceil(shards / 2)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(math.ceil(shards / _SHARDS_PER_TASK), _MAX_TASKS), min(shards, parallelism)
    )
    relays = _Relays(num_buckets, entry_type) if num_buckets > DIRECT_BUCKETS else None
    route_entries = relays.send if relays else _pack_by_receiver

    def build_requests(shard: pa.Table) -> pa.Table:
        request = inquire(shard)
        bucket_ids = (
            (request.hashes >> np.uint64(32)) * np.uint64(num_buckets)
        ) >> np.uint64(32)
        return route_entries(shard["shard"][0].as_py(), bucket_ids, request.entries)

    def respond(requests: pa.Table) -> pa.Table:
        inbox = _Inbox(requests, entry_type)
        return inbox.answered(reply(inbox.items))

    def finalize(shard: pa.Table, answered: pa.Table) -> pa.Table:
        return inquire(shard).conclude(_unpack_responses(answered))

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    def group_by_shard() -> GroupedData:
        shard_id = F.pmod(F.xxhash64("key", "start"), shards).cast("int")
        return group_by_id(
            texts.select("key", "start", "text", shard_id.alias("shard")), "shard"
        )

    def shuffle_requests() -> GroupedData:
        return group_by_id(
            group_by_shard().applyInArrow(build_requests, _MESSAGE_SCHEMA), "receiver"
        )

    if relays:
        forwarded = shuffle_requests().applyInArrow(
            lambda req: relays.forward(req), _MESSAGE_SCHEMA
        )
        bucket_responses = group_by_id(forwarded, "receiver").applyInArrow(
            respond, _MESSAGE_SCHEMA
        )
        by_relay = shuffle_requests().cogroup(group_by_id(bucket_responses, "sender"))
        responses = by_relay.applyInArrow(
            lambda req, resp: relays.back(req, resp), _MESSAGE_SCHEMA
        )
    else:
        responses = shuffle_requests().applyInArrow(respond, _MESSAGE_SCHEMA)
    return (
        group_by_shard()
        .cogroup(group_by_id(responses, "sender"))
        .applyInArrow(finalize, schema)
    )


def shard_count(total_bytes: int | None, shard_bytes: int) -> int:
    return max(math.ceil((total_bytes or 0) / shard_bytes), 1)
