"""Write web pages to WARC archives and read them back.

All file access goes through Spark's readers and writers, so archives can live on any storage that
Spark supports, and a failed task leaves no partial files.
"""

import io
import itertools
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countyscope.llm import warc_format
from countyscope.llm.arrays import run_start_mask, flatten_to_bytes
from countyscope.llm.columns import packed, unpack_columns, text_or_empty
from countyscope.llm.execution import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_stream,
    settle,
)
from countyscope.llm.warc_format import DamagedRecordError, record_id, parse_int64
from countyscope.operators.joins import join_groups, salted_join
from countyscope.storage.files import Folder

_HEADER_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to_record string"
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, problem string"
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, is_http boolean, number long, total_length long, block binary"
)

# Characters allowed in a URI in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

# Object stores implement a rename as a slow copy, so renames run concurrently.
_MAX_CONCURRENT_RENAMES = 32


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a unique ``name`` to each page and, for revisits, the target's name as ``original``.

    Originals are identified from digests only. Payloads are shuffled once, by page rather than by
    digest, so a payload shared by many pages does not become a hot key.
    """
    df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "page", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "page").alias("seniority")
    candidates = settle(
        df.where(F.length("payload") >= min_revisit_bytes).select("digest", sort_key)
    )
    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(F.min("seniority")["page"].alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicate_pages = join_groups(candidates, duplicate_digests, ["digest"], "pages")
    originals = duplicate_pages.select("seniority.page", "first").distinct()
    occurrence = F.row_number().over(Window.partitionBy("page").orderBy("page"))
    return (
        df.join(originals, "page", "left")
        .withColumn("name", F.concat_ws("/", "page", occurrence))
        .withColumn("original", F.nullif(F.concat("first", F.lit("/1")), "name"))
        .drop("page", "first")
    )


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 8 << 10,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder of WARC archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ``page_id`` is written as a response and the others as revisit records. Responses use
    chunked transfer encoding and are split into continuation records if longer than
    ``segment_bytes``. Each record is a separate gzip member.

    Null HTML is treated as empty, a null URL becomes ``about:blank`` and null IDs sort last. A
    duplicate row gets its own record, which is a revisit if the payload is large enough. Other
    columns are ignored. Empty input produces a folder with no records.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("segment_bytes must be positive and at most 8 MiB")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_page(page: dict) -> Iterator[bytes]:
        original = page["original"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id(page["name"]),
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Profile": original and warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": original and record_id(original),
            "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
        }
        if original:
            return iter([warc_format.format_record(fields, warc_format.HTTP_HEAD)])
        block = warc_format.format_chunked_response(page["payload"], chunk_bytes)
        return warc_format.format_segments(fields, block, segment_bytes)

    def to_gzip_members(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = itertools.chain.from_iterable(map(serialize_page, batch.to_pylist()))
        return pa.record_batch(
            {"member": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
        )

    df = _with_revisit_targets(pages, min_revisit_bytes).withColumn(
        "url", F.col("url").cast("binary")
    )
    lines = map_batches(df, to_gzip_members, "member binary").select(
        F.col("member").cast("string")
    )
    lines.write.text(location, lineSep="\0")
    folder = Folder(pages.sparkSession, location)
    parts = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda part: folder.rename(f"{part}.txt", f"{part}.warc.gz"), parts
            )
        )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as the line separator.

    It is the most significant byte of the uncompressed size, so it is zero below 16 MiB.
    """
    if len(record) >= 16 << 20:
        raise ValueError("The header of a record is larger than 8 MiB")
    return zlib.compress(record, level=1, wbits=31)[:-1]


class _ChunkStream(io.RawIOBase):
    """A readable stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterator[np.ndarray]):
        self._pieces = filter(len, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_archive_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read the bytes of each archive as consecutive rows within a single partition.

    Gzip files are not splittable, so Spark's text reader streams each one from start to end.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    compressed = spark.read.text(location, lineSep="\r", pathGlobFilter="*.warc.gz")
    uncompressed = spark.read.load(
        location, format="binaryFile", pathGlobFilter="*.warc"
    )
    lines = compressed.select(
        file_id, F.concat("value", F.lit("\r")).cast("binary").alias("content")
    )
    return lines.unionByName(uncompressed.select(file_id, "content"))


def _scan_archives(chunks: DataFrame, segmented: bool) -> DataFrame:
    """Parse the record segments if ``segmented``, otherwise all other records with payloads."""
    schema = StructType.fromDDL(_SEGMENT_SCHEMA if segmented else _RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def split_by_file(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            file_ids, (data, offsets) = batch["file"].to_numpy(), flatten_to_bytes(
                batch["content"]
            )
            file_starts = np.flatnonzero(run_start_mask(file_ids))
            yield from zip(
                file_ids[file_starts], np.split(data, offsets[file_starts[1:]])
            )

    def scan(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for _, file_chunks in itertools.groupby(
            split_by_file(batches), key=lambda chunk: chunk[0]
        ):
            stream = io.BufferedReader(
                _ChunkStream(data for _, data in file_chunks), 1 << 18
            )
            for fields, block in warc_format.parse_records(stream):
                if _is_segment(fields) != segmented:
                    continue
                row = _extract_record_columns(fields, block)
                rows.append(row if segmented else _recover_record(row, [row]))
                buffered_bytes += len(block or b"") + 256
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_stream(chunks, scan, schema)


def _get_origin_id(fields: dict[str, str]) -> str | None:
    """Return the origin record's ID for a continuation, otherwise the record's own ID."""
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _is_segment(fields: dict[str, str]) -> bool:
    """Return whether a record is a segment that can be reassembled, which requires an ID."""
    return "warc-segment-number" in fields and bool(_get_origin_id(fields))


def _extract_record_columns(fields: dict[str, str], block: bytes | None) -> dict:
    """Map a record's header fields and block to column values."""
    return {
        "record_id": _get_origin_id(fields),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "number": parse_int64(fields.get("warc-segment-number")),
        "total_length": parse_int64(fields.get("warc-segment-total-length")),
        "block": block,
    }


def _concat_segments(segments: Sequence[dict]) -> bytes:
    """Concatenate sorted segments, validating completeness and the declared total length."""
    if any(segment["block"] is None for segment in segments):
        raise DamagedRecordError("truncated")
    numbers = [segment["number"] for segment in segments]
    declared_length = segments[-1]["total_length"]
    block = b"".join(segment["block"] for segment in segments)
    if numbers == [None]:
        return block
    if len(set(numbers)) < len(numbers):
        raise DamagedRecordError("conflicting segments")
    if declared_length is None or numbers != list(range(1, len(numbers) + 1)):
        raise DamagedRecordError("missing segment")
    if len(block) != declared_length:
        raise DamagedRecordError("wrong total length")
    return block


def _recover_record(header: dict, segments: Sequence[dict]) -> dict:
    """Return the record with its ``payload``, or with an error in ``problem`` if it is corrupt."""
    try:
        block = _concat_segments(segments)
        if header["record_type"] == "revisit":
            return header
        payload = (
            warc_format.extract_response_payload(block) if header["is_http"] else block
        )
        return header | {"payload": payload}
    except DamagedRecordError as error:
        return header | {"problem": str(error)}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin ID across all archives and reassemble them into records."""
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    header = F.struct(*StructType.fromDDL(_HEADER_SCHEMA).names, "is_http")
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("number", "total_length", "block"))
    )
    grouped = segments.groupBy("record_id").agg(
        F.min_by(header, F.coalesce("number", F.lit(0))).alias("header"),
        F.array_distinct(sorted_segments).alias("segments"),
    )

    def reassemble_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            _recover_record(row["header"], row["segments"]) for row in batch.to_pylist()
        ]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(grouped, reassemble_batch, schema)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files at ``location``, one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``,
    ``payload`` and ``problem``. The payload is null for revisits and for corrupt records, where
    ``problem`` gives the reason: truncation, a missing segment, a total length mismatch or invalid
    chunked encoding. Identical copies of a segment are deduplicated.

    The archives are scanned twice so that only segments are shuffled. Gzip files of any size are
    streamed; uncompressed files are loaded fully into memory.
    """
    chunks = _read_archive_chunks(spark, location)
    return _scan_archives(chunks, segmented=False).unionByName(
        _reassemble_segments(_scan_archives(chunks, segmented=True))
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` from the response it references.

    Adds the response's page ID as ``refers_to``. These columns stay null if the response is not in
    ``records``. The input is materialized first, so reduce payloads to what is needed beforehand.
    """
    materialized = settle(records)
    responses = settle(
        materialized.where(F.col("record_type") == "response")
        .select("record_id", F.struct("page_id", *inherited_columns).alias("response"))
        .dropDuplicates(["record_id"])
    )
    keyed = materialized.select(packed(), F.col("refers_to_record").alias("record_id"))
    joined = salted_join(
        keyed.where("record_id IS NOT NULL"), responses, ["record_id"], "left"
    )
    all_records = joined.unionByName(
        keyed.where("record_id IS NULL"), allowMissingColumns=True
    )
    output_columns = {
        name: F.coalesce(F.col("response")[name], F.col("row")[name])
        for name in inherited_columns
    }
    output_columns["refers_to"] = F.col("response.page_id")
    return unpack_columns(all_records.withColumns(output_columns), *output_columns)
