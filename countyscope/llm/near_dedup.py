"""Near-duplicate detection using Order MinHash (Marçais et al., 2019) and banded alignment.

Each text is a sequence of word shingles, each tagged with its occurrence index. A sketch band
hashes the few tagged shingles that rank lowest under one hash function, in text order. Texts that
share a band form candidate pairs, which are verified by aligning their shingles.

LSH buckets with the same minimum node are merged into one neighbourhood, so a text is shuffled
about once rather than once per band. Candidate pairs stay within a task, which emits at most one
edge per text. A neighbourhood too large for one task is first compared within blocks, then across
block pairs (tiles) for texts that are still in different components.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.arrays import (
    ArrowColumn,
    to_matrix,
    run_start_mask,
    distinct,
    hash_words,
    counts_to_offsets,
    rolling_hashes,
    mix64,
    split_words,
)
from countyscope.llm.classes import (
    deduplicate_by_content,
    with_component_representatives,
)
from countyscope.llm.columns import (
    block_pairs,
    fingerprint,
    packed,
    row_key,
    text_or_empty,
)
from countyscope.llm.execution import map_batches, extend_schema, settle
from countyscope.operators.components import connected_components
from countyscope.operators.joins import Lookup, join_lookup, join_groups

# Fixed overhead added to each text's shingle count, so a block's number of texts is also bounded.
_TEXT_WEIGHT = 512
_RANK_BATCH_SIZE = 1 << 20
_FIRST_BAND_WIDTH = 32


def shingle_sequences(texts: ArrowColumn, shingle_words: int) -> list[np.ndarray]:
    """Hash each text's lowercased shingles. Texts shorter than one shingle are padded to one."""
    words, offsets = split_words(pc.utf8_lower(texts))
    padding = np.maximum(shingle_words - np.diff(offsets), 0)
    padded = np.insert(hash_words(words)[0], np.repeat(offsets[1:], padding), 1)
    hashes, offsets = rolling_hashes(
        padded, shingle_words
    ), offsets + counts_to_offsets(padding)
    return [
        hashes[start : end - shingle_words + 1]
        for start, end in zip(offsets, offsets[1:])
    ]


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeats get distinct hashes."""
    if run_start_mask(np.sort(shingles)).all():
        return mix64(shingles)
    order = np.argsort(shingles, kind="stable")
    indices = np.arange(len(shingles), dtype=np.uint64)
    occurrence = np.empty_like(shingles)
    occurrence[order] = indices - np.maximum.accumulate(
        indices * run_start_mask(shingles[order])
    )
    return mix64(shingles + mix64(occurrence))


def required_band_count(
    n_shingles: int, threshold: float, bands: int, band_shingles: int
) -> int:
    """Return the band count that matches the recall of an infinitely long text with ``bands``.

    Bands sample shingles without replacement, so a shorter text is more likely to draw an unshared
    one. A pair is compared on the band count of its longer text, and the union of their shingles
    is at least as large as that text.
    """
    if threshold == 1 or n_shingles < band_shingles:
        return bands
    total = max(n_shingles, band_shingles / threshold)
    p_match = math.prod(
        (threshold * total - n) / (total - n) for n in range(band_shingles)
    )
    return math.ceil(
        bands * math.log1p(-(threshold**band_shingles)) / math.log1p(-p_match) - 1e-9
    )


def order_minhash_sketches(
    sequences: list[np.ndarray], bands: int | list[int], band_shingles: int
) -> list[np.ndarray]:
    """Compute each sequence's sketch: per band, a hash of the lowest-ranked shingles in text order.

    ``bands`` is a single count or one count per sequence. Increasing it only appends hashes.
    """
    band_counts = np.broadcast_to(bands, len(sequences)).tolist()
    max_bands = max(band_counts, default=0)
    rank_rng = np.random.default_rng(0)
    coeff_rng = np.random.default_rng(1)
    multipliers = rank_rng.integers(
        2**32, size=(max_bands, 1), dtype=np.uint32
    ) | np.uint32(1)
    position_coeffs = coeff_rng.integers(
        2**64, size=(max_bands, band_shingles), dtype=np.uint64
    ) | np.uint64(1)
    sketches = [np.empty(count, np.uint64) for count in band_counts]
    for sketch, shingles in zip(sketches, sequences):
        hashes = hash_with_occurrence_index(shingles)
        k = min(band_shingles, len(shingles))
        batch_size = max(_RANK_BATCH_SIZE // len(shingles), 1)
        for start in range(0, len(sketch), batch_size):
            batch = slice(start, min(start + batch_size, len(sketch)))
            lowest = np.argpartition(
                multipliers[batch] * hashes.astype(np.uint32), k - 1
            )
            ordered_hashes = hashes[np.sort(lowest[:, :k])]
            sketch[batch] = (ordered_hashes * position_coeffs[batch, :k]).sum(axis=1)
    return [sketch.view(np.int64) for sketch in sketches]


def _sketch_batch(
    batch: pa.RecordBatch,
    shingle_words: int,
    threshold: float,
    bands: int,
    band_shingles: int,
) -> pa.RecordBatch:
    """Replace the ``text`` column with its ``weight`` (for block sizing) and ``sketch``."""
    sequences = shingle_sequences(batch["text"], shingle_words)
    weights = pa.array([len(seq) + _TEXT_WEIGHT for seq in sequences], pa.int64())
    counts = [
        required_band_count(len(seq), threshold, bands, band_shingles)
        for seq in sequences
    ]
    sketches = pa.array(
        order_minhash_sketches(sequences, counts, band_shingles), pa.list_(pa.int64())
    )
    weighted = batch.drop_columns("text").append_column("weight", weights)
    return weighted.append_column("sketch", sketches)


def _banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, max_skips: int) -> int:
    """Return the LCS length, exact if the LCS skips at most ``max_skips`` items of ``shorter``."""
    width = len(longer) - len(shorter) + 2 * max_skips + 1
    padded = np.pad(longer, max_skips, constant_values=-1)
    dp = np.zeros(width + 1, np.int32)
    for row, item in enumerate(shorter.tolist()):
        diagonal = dp[:-1] + (padded[row : row + width] == item)
        np.maximum.accumulate(np.maximum(diagonal, dp[1:]), out=dp[:-1])
    return int(dp.max())


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Check whether two sequences of non-negative codes share a subsequence of ``min_length``.

    Items missing from the other sequence are dropped first. The band is widened only as needed.
    """
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    shorter, longer = sorted((left, right), key=len)
    max_skips = len(shorter) - min_length
    if max_skips < 0 or np.array_equal(shorter, longer[: len(shorter)]):
        return max_skips >= 0
    skips = _FIRST_BAND_WIDTH
    while _banded_lcs_length(shorter, longer, min(skips, max_skips)) < min_length:
        if skips >= max_skips:
            return False
        skips *= 8
    return True


class _OverlapCounter:
    """Computes intersection sizes between one set and the sets that precede it in a list."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(items) for items in sets])
        self._offsets = counts_to_offsets(self._sizes)
        self._items = distinct(np.concatenate(sets))[1]
        self._present = np.zeros(len(self._items), bool)

    def needed(
        self, index: int, candidates: np.ndarray | int, threshold: float
    ) -> np.ndarray:
        """Return the minimum intersection size for the Jaccard index to reach ``threshold``."""
        total = self._sizes[index] + self._sizes[candidates]
        return np.ceil(total * threshold / (1 + threshold) - 1e-9).astype(int)

    def reaching(
        self, index: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Filter ``candidates``, which must precede ``index``, by the Jaccard ``threshold``."""
        if not len(candidates):
            return candidates
        preceding, current, _ = np.split(self._items, self._offsets[index : index + 2])
        self._present[current] = True
        overlap = np.add.reduceat(
            self._present[preceding], self._offsets[:index], dtype=np.int32
        )
        self._present[current] = False
        return candidates[
            overlap[candidates] >= self.needed(index, candidates, threshold)
        ]


def _link_texts(texts: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return edges spanning a tile's clusters. Texts that share a ``root`` are already linked."""
    sequences = shingle_sequences(texts["text"], shingle_words)
    ends = np.cumsum([len(seq) for seq in sequences])
    codes = np.split(distinct(np.concatenate(sequences))[1], ends[:-1])
    occurrence_hashes = [hash_with_occurrence_index(seq) for seq in sequences]
    multiset_overlap = _OverlapCounter(occurrence_hashes)
    set_overlap = _OverlapCounter(
        [
            hashes[hashes == mix64(seq)]
            for hashes, seq in zip(occurrence_hashes, sequences)
        ]
    )
    nodes, root, side = (
        texts[name].to_numpy().copy() for name in ("node", "root", "side")
    )
    sketches = to_matrix(texts["sketch"], np.int64)
    is_cross_block = side.min() < side.max()
    bands = pc.list_value_length(texts["sketch"]).to_numpy()

    for i in range(1, len(texts)):
        is_eligible = (root[:i] != root[i]) & ((side[:i] != side[i]) == is_cross_block)
        candidates = np.flatnonzero(is_eligible)
        band_slice = slice(bands[i])
        candidates = candidates[
            (sketches[candidates, band_slice] == sketches[i, band_slice]).any(axis=1)
        ]
        # Unordered overlap is an upper bound on the alignment length, so use it as a prefilter.
        for j in multiset_overlap.reaching(
            i, set_overlap.reaching(i, candidates, threshold), threshold
        ):
            if root[j] == root[i]:
                continue
            if has_common_subsequence(
                codes[i], codes[j], multiset_overlap.needed(i, j, threshold)
            ):
                root[root == root[i]] = root[j]
    return pa.table({"node": nodes, "root": root}).filter(
        root != texts["root"].to_numpy()
    )


class OrderMinHash:
    """Clusters near-duplicate texts as the connected components of similar pairs.

    Similarity is an order-aware Jaccard index: the shingles matched in order, divided by the
    matched plus the unmatched shingles of both texts. It equals the standard index for local edits
    and drops when passages are reordered. The standard index over distinct shingles must also reach
    ``threshold``, so shared repetitive filler does not cause a match. Case and whitespace
    differences are ignored. Each task holds about two blocks of ``block_shingles``; this setting
    does not affect the result.

    Shorter texts get extra bands on top of ``bands``. With the defaults a text has up to 48, and a
    pair of any length exactly at the threshold is missed with probability at most 1 in 37,700.
    Non-identical texts must share ``band_shingles`` shingles to be found, which the defaults imply.

    A text shorter than one shingle only matches texts with the same words. Null, empty and blank
    texts form one cluster. Texts are never truncated. Null ids sort last. Only ``doc_id`` and
    ``text`` are used, and empty input produces empty output.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        bands: int = 20,
        band_shingles: int = 4,
        block_shingles: int = 1 << 18,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.bands = bands
        self.band_shingles = band_shingles
        self.block_shingles = block_shingles

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``kept``.

        ``kept`` is true for the cluster's representative row and any exact duplicates of that row.
        """
        rows = self._keyed(documents)
        return join_groups(
            rows, self._led_texts(rows).drop("key"), ["content"], "copies"
        ).select(
            F.col("key.id").alias("doc_id"),
            F.col("leader.id").alias("class_id"),
            (F.col("key") == F.col("leader")).alias("kept"),
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, choosing the smallest id and preserving all columns."""
        representatives = (
            self._led_texts(self._keyed(documents)).filter("key = leader").select("key")
        )
        rows = documents.select(
            row_key("doc_id", text_or_empty()).alias("key"), packed()
        )
        return (
            rows.join(settle(representatives), "key", "semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    @staticmethod
    def _keyed(documents: DataFrame) -> DataFrame:
        return documents.select(
            row_key("doc_id", text_or_empty()).alias("key"),
            fingerprint(text_or_empty()).alias("content"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )

    def _led_texts(self, rows: DataFrame) -> DataFrame:
        """Return ``content``, ``copies``, first row ``key`` and ``leader`` per distinct text."""
        schema = extend_schema(rows.drop("text"), "weight long, sketch array<long>")
        params = self.shingle_words, self.threshold, self.bands, self.band_shingles
        sketched = map_batches(
            rows, lambda batch: _sketch_batch(batch, *params), schema
        )
        nodes = deduplicate_by_content(sketched, ["weight", "sketch"])
        members = self._neighbourhoods(nodes, rows)
        n_blocks = F.ceil(F.sum("weight") / self.block_shingles).alias("blocks")
        oversized = settle(members.groupBy("pivot").agg(n_blocks).filter("blocks > 1"))
        oversized_lookup = Lookup(oversized, ["pivot"])
        components = connected_components(
            self._links(self._blocks(oversized_lookup.join(members)))
        )
        if not oversized.isEmpty():
            tiles = self._tiles(oversized_lookup.join(members, "inner"), components)
            components = connected_components(components.union(self._links(tiles)))
        return with_component_representatives(
            nodes.drop("weight", "sketch"), components
        ).drop("node")

    @staticmethod
    def _neighbourhoods(nodes: DataFrame, rows: DataFrame) -> DataFrame:
        """Return each candidate text once per distinct minimum node (``pivot``) of its buckets."""
        node_bands = nodes.select("node", F.explode("sketch").alias("band"))
        buckets = node_bands.groupBy("band").agg(
            F.min("node").alias("pivot"), F.count("*").alias("n")
        )
        pivots = (
            join_groups(node_bands, buckets.filter("n > 1"), ["band"], "n")
            .groupBy("node")
            .agg(F.collect_set("pivot").alias("pivots"))
        )
        candidates = settle(nodes.join(pivots, "node").drop("content", "copies"))
        texts = settle(
            rows.drop("content").join(candidates, "key").dropDuplicates(["key"])
        )
        return texts.select(
            F.explode("pivots").alias("pivot"), "node", "weight", "sketch", "text"
        )

    @staticmethod
    def _blocks(members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into one or more blocks, each including the pivot."""
        n_blocks = F.coalesce("blocks", F.lit(1))
        block_ids = F.when(
            F.col("node") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
        ).otherwise(F.array(F.pmod(F.xxhash64("pivot", "node"), n_blocks)))
        partitioned = members.withColumn("side", F.explode(block_ids))
        return partitioned.selectExpr(
            "*", "side AS low", "side AS high", "node AS root"
        )

    def _tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a neighbourhood except within its largest cluster."""
        clustered = members.join(components, "node", "left")
        clustered = settle(clustered.withColumn("root", F.coalesce("root", "node")))
        cluster_weights = clustered.groupBy("pivot", "root").agg(
            F.sum("weight").alias("weight")
        )
        layouts = cluster_weights.groupBy("pivot").agg(
            F.max(F.struct("weight", "root"))["root"].alias("main"),
            F.ceil(F.max("weight") / self.block_shingles).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / self.block_shingles).alias(
                "rest_blocks"
            ),
        )
        in_main = F.col("root") == F.col("main")
        node_hash = F.xxhash64("node")
        n_main = F.col("main_blocks")
        n_rest = F.col("rest_blocks")
        block_id = F.when(in_main, n_rest + F.pmod(node_hash, n_main)).otherwise(
            F.pmod(node_hash, n_rest)
        )
        return (
            join_lookup(clustered, layouts, ["pivot"])
            .filter(n_rest > 0)
            .withColumn("side", block_id)
            .select(
                "*",
                block_pairs(
                    F.col("side"), F.when(in_main, n_rest).otherwise(n_rest + n_main)
                ),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        params = self.shingle_words, self.threshold
        return (
            tiles.select(
                "pivot", "low", "high", "side", "node", "root", "sketch", "text"
            )
            .groupBy("pivot", "low", "high")
            .applyInArrow(
                lambda texts: _link_texts(texts, *params), "node long, root long"
            )
        )
