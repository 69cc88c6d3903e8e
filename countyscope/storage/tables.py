"""Stored tables that change only through atomic commits.

Spark's overwrite mode clears a folder before writing, so a reader or restarted job can see a
partial table. Here every write goes to a new subfolder, and a numbered commit file in ``_commits``
then lists the subfolders that make up the table. Nothing is ever deleted: a reader keeps the
snapshot it started on, and :meth:`StoredTable.retired_folders` lists what a retention job
may expire. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from countyscope.storage.files import Folder

# Compaction merges this many subfolders that each hold the same number of appends.
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``parts`` maps each subfolder to the number of writes it holds."""

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    tag: str | None = None


class StoredTable:
    """A Parquet table with atomic overwrite and append.

    A write may carry a ``tag``, such as a batch ID, as an idempotency key. A restarted job compares
    it with :attr:`tag` to check whether the write has already been committed.
    """

    def __init__(
        self, spark: SparkSession, location: str, write_options: Mapping | None = None
    ):
        self.spark = spark
        self.location = location
        self._write_options = write_options or {}
        self._commits = Folder(spark, f"{location}/_commits")
        self._seen = Commit()

    def _write_files(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a listing."""
        version, stride = self._seen.version, 1
        while stride:
            if self._commits.has(_commit_filename(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._seen.version:
            self._seen = Commit(
                **json.loads(self._commits.read_text(_commit_filename(version)))
            )
        return self._seen

    def _commit(
        self,
        base: Commit,
        retained_parts: dict[str, int],
        df: DataFrame,
        tag: str | None,
        writes: int = 1,
    ) -> None:
        """Write ``df`` to a new subfolder and commit it with ``retained_parts`` after ``base``."""
        version = base.version + 1
        part = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        self._write_files(
            df.write.options(**self._write_options), f"{self.location}/{part}"
        )
        commit = Commit(
            version, {**retained_parts, part: writes}, df.schema.jsonValue(), tag
        )
        self._commits.publish_text(
            _commit_filename(version), json.dumps(asdict(commit))
        )
        self._seen = commit

    def _read_parts(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        folders = [f"{self.location}/{part}" for part in parts]
        return self._read_files(folders, StructType.fromJson(commit.schema))

    @property
    def tag(self) -> str | None:
        """The tag of the last write."""
        return self._latest().tag

    @property
    def writes(self) -> int:
        """The number of writes in the table: the last overwrite plus subsequent appends."""
        return sum(self._latest().parts.values())

    def exists(self) -> bool:
        return self._latest().version > 0

    def folders(self) -> list[str]:
        """Return the data folders of the latest commit; there is only one after :meth:`replace`."""
        return [f"{self.location}/{part}" for part in self._latest().parts]

    def retired_folders(self) -> list[str]:
        """Return unreferenced folders left by earlier commits and incomplete writes."""
        latest = self._latest()
        return [
            f"{self.location}/{name}"
            for name in Folder(self.spark, self.location).names()
            if name not in latest.parts and "v" < name < f"v{latest.version + 1:06d}"
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        latest = self._latest()
        if not latest.version:
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        return self._read_parts(latest, list(latest.parts))

    def read_or_create(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, creating it from ``build_df()`` if it does not exist."""
        return self.read() if self.exists() else self.replace(build_df())

    def replace_once(
        self, build_df: Callable[[], DataFrame], tag: str | None
    ) -> DataFrame:
        """Overwrite the table with ``build_df()``, unless the last write already has ``tag``."""
        return (
            self.read()
            if tag is not None and tag == self.tag
            else self.replace(build_df(), tag)
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back."""
        self._commit(self._latest(), {}, df, tag)
        return self.read()

    def append(
        self,
        df: DataFrame,
        tag: str,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``, replacing the last write if it has the same ``tag``.

        Earlier appends are compacted as needed. ``compact_fn`` transforms the rows being compacted
        and may drop those that readers would ignore anyway.
        """
        if tag == self.tag:
            retained_parts = dict(list(self._latest().parts.items())[:-1])
        else:
            self._compact(compact_fn or (lambda existing_df: existing_df))
            retained_parts = self._latest().parts
        self._commit(self._latest(), retained_parts, df, tag)

    def _compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Merge small appends into larger ones using tiered compaction.

        Only subfolders with equal write counts are merged, so a row is rewritten a logarithmic
        number of times and a long-running stream does not rewrite its whole table for every batch.
        """
        while True:
            latest = self._latest()
            min_writes = min(latest.parts.values(), default=0)
            candidates = [
                part for part, writes in latest.parts.items() if writes == min_writes
            ]
            if len(candidates) < COMPACTION_FAN_IN:
                return
            retained_parts = {
                part: writes
                for part, writes in latest.parts.items()
                if part not in candidates
            }
            compacted_df = compact_fn(self._read_parts(latest, candidates))
            self._commit(
                latest,
                retained_parts,
                compacted_df,
                tag=None,
                writes=min_writes * len(candidates),
            )


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
