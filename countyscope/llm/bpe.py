"""Byte-level BPE with tiktoken: encode texts to token ids and decode token ids to raw bytes.

Both operations map over Arrow batches and require no shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.arrays import counts_to_offsets
from countyscope.llm.columns import text_or_empty
from countyscope.llm.execution import map_batches, extend_schema

# Pre-tokenization pattern for the 50k byte-level rank files. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 32 << 20

# A SPLIT_PATTERN match always ends where whitespace follows non-whitespace, and where
# punctuation follows a letter or digit. Text after such a boundary cannot affect earlier matches.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|(?<=[A-Za-z0-9一-龥])[,./;。，]"
)
# A single SPLIT_PATTERN match that is long enough to overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = regex.compile(
    r"((?<!\p{White_Space})\p{White_Space}{4096,}(?!\P{White_Space}))"
)


def _build_encoding(rank_bytes: bytes, pattern: str) -> tiktoken.Encoding:
    fields = rank_bytes.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True)
    )
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_at_safe_boundaries(text: str, part_chars: int) -> Iterator[str]:
    """Split a text at the first safe token boundary after every ``part_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + part_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_text(
    text: str, encoding: tiktoken.Encoding, rank_bytes: bytes, part_chars: int
) -> np.ndarray:
    ids, no_split_encoding = [], None
    for part in split_at_safe_boundaries(text, part_chars):
        segments = (
            _LONG_WHITESPACE_PATTERN.split(part)
            if len(part) > 2 * part_chars
            else [part]
        )
        if len(segments) > 1:
            no_split_encoding = no_split_encoding or _build_encoding(
                rank_bytes, r"(?s).+"
            )
        for index, segment in enumerate(segments):
            encoder = no_split_encoding if index % 2 else encoding
            ids.append(np.array(encoder.encode_ordinary(segment), np.int32))
    return np.concatenate(ids)


class BytePairCodec:
    """A BPE tokenizer whose rank file is read on the driver and broadcast once to the executors.

    There are no special tokens: their literal strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        if Path(rank_file).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is larger than {MAX_RANK_FILE_BYTES} bytes")
        rank_bytes = Path(rank_file).read_bytes()
        vocabulary = (_build_encoding(rank_bytes, SPLIT_PATTERN), rank_bytes)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self,
        documents_df: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        part_chars: int = 1 << 15,
    ) -> DataFrame:
        """Return ``keep_cols`` and ``token_ids`` for every row, preserving duplicates.

        Null or empty ``text`` produces no ids, and invalid UTF-8 is replaced with U+FFFD. Long
        texts are encoded in parts of about ``part_chars`` characters, which does not change the
        ids. Other columns are dropped, and empty input produces an empty DataFrame.
        """
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch["token_ids"].to_pylist()
            ids = [_encode_text(text, *vocabulary.value, part_chars) for text in texts]
            id_lists = pa.ListArray.from_arrays(
                counts_to_offsets(list(map(len, ids))), np.concatenate(ids)
            )
            return batch.drop_columns("token_ids").append_column("token_ids", id_lists)

        passthrough_cols = [name for name in keep_cols if name.lower() != "token_ids"]
        texts_df = documents_df.select(
            *passthrough_cols, F.make_valid_utf8(text_or_empty()).alias("token_ids")
        )
        schema = extend_schema(texts_df.drop("token_ids"), "token_ids array<int>")
        return map_batches(texts_df, encode_batch, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` to raw bytes, adding or replacing ``decoded``.

        Ids that end partway through a character produce its leading bytes. The result is null if
        the list is null or contains a null or unknown id.
        """
        vocabulary = self._vocabulary

        def decode_ids(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid or ids.values.null_count:
                return None
            try:
                return vocabulary.value[0].decode_bytes(ids.values.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            decoded = pa.array(map(decode_ids, batch["token_ids"]), pa.binary())
            return batch.append_column("decoded", decoded)

        input_df = encoded_df.drop("decoded")
        return map_batches(
            input_df, decode_batch, extend_schema(input_df, "decoded binary")
        )
