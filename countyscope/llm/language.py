"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modeled by the suffix automaton of a reference text. A document is greedily split
into the longest phrases that occur in the reference. Cross-entropy is estimated as phrases per
symbol times the bits needed to encode a reference position. The language with the lowest
cross-entropy is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.arrays import ArrowColumn, enumerate_runs, flatten_to_bytes
from countyscope.llm.columns import packed, unpack_columns, text_or_empty
from countyscope.llm.execution import limit_arrow_batch_size
from countyscope.llm.samples import sample_distinct_texts, text_sampling_hash
from countyscope.storage.workspace import materialize_with_metric

UNDETERMINED = "und"

# Parsing is vectorized across segments of this many symbols; phrases never span segments.
SEGMENT_LENGTH = 1024

_SPACE = ord(" ")
# Treat every ASCII byte other than a lowercase letter as a word separator.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).islower() else _SPACE for b in range(256)], np.uint8
)


def normalize_to_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 and text offsets, collapsing runs of ASCII non-letters to a space."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    drop_mask = np.append(normalized == _SPACE, False)
    drop_mask[1:] &= normalized == _SPACE
    drop_mask[offsets] = False
    return normalized[~drop_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the suffix automaton's edges as (state, symbol, next state). The start state is 0."""
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol], state = last, suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = edges[state][symbol]
        if max_length[next_state] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and edges[state].get(symbol) == next_state:
                edges[state][symbol], state = clone, suffix_link[state]
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(edge_list, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class Language:
    name: str
    reference_bytes: int
    edges: np.ndarray


class _Parser:
    """An automaton's transition table, in which a missing edge starts a new phrase.

    Each cell stores twice the next state's row offset, plus one if the transition starts a phrase.
    """

    def __init__(self, edges: np.ndarray):
        state, symbol, target = edges.T
        alphabet = np.unique(symbol)
        self.column = np.full(256, len(alphabet), np.int32)
        self.column[alphabet] = np.arange(len(alphabet))
        width = len(alphabet) + 1
        no_phrase_state = int(target.max()) + 1
        self.start = no_phrase_state * width
        restart_offsets = np.full(width, self.start, np.int32)
        restart_offsets[self.column[symbol[state == 0]]] = target[state == 0] * width
        self.table = np.tile(2 * restart_offsets + 1, no_phrase_state + 1)
        self.table[state * width + self.column[symbol]] = 2 * target * width

    def phrases(
        self, symbols_by_step: list[np.ndarray], num_segments: int
    ) -> np.ndarray:
        """Count the phrases in each segment, given the active segments' symbols at each step."""
        offsets = np.full(num_segments, self.start, np.int32)
        counts = np.zeros(num_segments, np.int32)
        for symbols in symbols_by_step:
            transitions = self.table.take(
                offsets[: len(symbols)] + self.column.take(symbols)
            )
            counts[: len(symbols)] += transitions & 1
            offsets = transitions >> 1
        return counts


class CrossParser:
    """Counts phrases for multiple languages, caching transition tables up to ``cache_bytes``."""

    def __init__(self, languages: list[Language], cache_bytes: int = 96 << 20):
        self.languages = languages
        self._room = cache_bytes
        self._kept = {}

    def _parser(self, language: Language) -> _Parser:
        parser = self._kept.get(language.name) or _Parser(language.edges)
        if language.name not in self._kept and parser.table.nbytes <= self._room:
            self._kept[language.name], self._room = (
                parser,
                self._room - parser.table.nbytes,
            )
        return parser

    def phrase_counts(self, texts: ArrowColumn) -> np.ndarray:
        """Return phrase counts, indexed by text and language."""
        symbols, offsets = normalize_to_bytes(texts)
        text_idx, segment_idx = enumerate_runs(-(-np.diff(offsets) // SEGMENT_LENGTH))
        starts = offsets[text_idx] + segment_idx * SEGMENT_LENGTH
        lengths = np.minimum(offsets[text_idx + 1] - starts, SEGMENT_LENGTH)
        order = np.argsort(-lengths)
        text_idx, starts, lengths = text_idx[order], starts[order], lengths[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        steps = [
            symbols.take(starts[:count] + step)
            for step, count in enumerate(active_counts)
        ]
        counts = [
            np.bincount(
                text_idx,
                self._parser(language).phrases(steps, len(text_idx)),
                len(texts),
            )
            for language in self.languages
        ]
        return np.stack(counts, axis=1)


def _learn_language(sample: pa.Table, reference_bytes: int) -> pa.Table:
    """Build a language's automaton from the middle of each text, splitting the budget evenly."""
    symbols, offsets = normalize_to_bytes(sample.sort_by("lot")["text"])
    lengths = np.diff(offsets)
    sorted_lengths = np.sort(lengths)
    remaining_bytes = reference_bytes - (np.cumsum(sorted_lengths) - sorted_lengths)
    max_bytes_per_text = max(
        (remaining_bytes // np.arange(len(lengths), 0, -1)).max(), 1
    )
    slice_lengths = np.minimum(lengths, max_bytes_per_text)
    starts = offsets[:-1] + (lengths - slice_lengths) // 2
    reference = b"\0".join(
        bytes(symbols[i : i + size]) for i, size in zip(starts, slice_lengths)
    )
    edges = pa.array([build_suffix_automaton(reference).tobytes()], pa.binary())
    return pa.table(
        {"name": sample["label"][:1], "size": [len(reference)], "edges": edges}
    )


def fit_languages(
    documents: DataFrame,
    sample_texts: int = 512,
    reference_bytes: int = 1 << 16,
    max_model_bytes: int = 256 << 20,
) -> list[Language]:
    """Fit an automaton for each ``lang`` from its ``text``, on the executors.

    Up to ``sample_texts`` distinct texts per language are sampled by hash from the full input and
    share a budget of ``reference_bytes``. Each automaton takes about 2 MB, and their total size
    must not exceed ``max_model_bytes``. Rows with a null language or no letters are excluded, and
    duplicate rows count once.
    """
    valid_docs = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashes = valid_docs.select(
        text_sampling_hash(), F.col("lang").cast("string").alias("label")
    )
    sample = sample_distinct_texts(valid_docs, hashes, sample_texts, per=["label"])
    automata = (
        sample.withColumn("text", F.make_valid_utf8("text"))
        .groupBy("label")
        .applyInArrow(
            lambda texts: _learn_language(texts, reference_bytes),
            "name string, size long, edges binary",
        )
    )
    automata, model_bytes = materialize_with_metric(automata, F.sum(F.length("edges")))
    if model_bytes > max_model_bytes:
        raise ValueError(
            f"The automata take {model_bytes} bytes; lower reference_bytes"
        )
    return [
        Language(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in sorted(automata.collect())
    ]


def _predict_languages(texts: pa.Array, parser: CrossParser) -> pa.StructArray:
    names = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if parser.languages and has_letters.any():
        # A phrase is encoded as either a reference position or one of 256 literal bytes.
        phrase_bits = [
            math.log2(language.reference_bytes + 256) for language in parser.languages
        ]
        bits = parser.phrase_counts(texts.filter(has_letters)) * phrase_bits
        names[has_letters] = [
            parser.languages[best].name for best in bits.argmin(axis=1)
        ]
        scores[has_letters] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
            axis=1
        )
    columns = [pa.array(names, pa.string()), scores]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_languages(documents: DataFrame, languages: list[Language]) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its normalized likelihood as ``score``.

    Texts are never truncated, and no shuffle is required. Ties resolve to the language listed
    first. Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if
    ``languages`` is empty. Existing columns with either name are replaced, and empty input
    produces empty output.
    """
    broadcast_languages = documents.sparkSession.sparkContext.broadcast(
        list(map(vars, languages))
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = CrossParser(
            [Language(**fields) for fields in broadcast_languages.value]
        )
        return (_predict_languages(texts, parser) for texts in batches)

    prediction = predict(F.make_valid_utf8(text_or_empty())).alias("verdict")
    scored = (
        limit_arrow_batch_size(documents)
        .select(packed(), prediction)
        .select("row", "verdict.*")
    )
    return unpack_columns(scored, "lang_pred", "score")
