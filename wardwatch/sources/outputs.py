"""Job outputs with a commit protocol that hides partial writes from readers.

Each numbered write goes to a new ``commit=<number>-<attempt>`` directory and is committed by writing a marker file, so
an interrupted job leaves the previous result intact and a replayed micro-batch is skipped. Appended batches and full
overwrites are also read by tools that ignore commit markers. They are staged in a hidden directory and renamed when
complete, which is atomic on file systems with atomic directory renames. Each output supports one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.sources.folders import HadoopFileSystem

SNAPSHOTS_KEPT = 20
CURRENT_PARTITION = "version=current"

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_notes.json"


class Sink(Protocol):
    """A destination for appending numbered batches: a directory, a database table or Kafka topics."""

    def create(self, schema: StructType) -> None: ...

    def append(self, df: DataFrame, batch_number: int) -> None: ...


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the last column, grouped by all other columns."""
    *keys, measure = counts.columns
    return counts.groupBy(*keys).agg(F.sum(measure).alias(measure))


def _parse_commit_name(commit_dir: str) -> str:
    return commit_dir.rpartition("/commit=")[2]


def _staging_path(commit_dir: str) -> str:
    return "/_attempt-".join(commit_dir.rsplit("/commit=", 1))


class CommitStore:
    """A directory of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folders = HadoopFileSystem(spark, self.path)

    def commits(self, number: int | None = None) -> dict[int, str]:
        """Map completed commit numbers to their directories in ascending order, optionally filtered to ``number``."""
        pattern = "*" if number is None else f"{number:08d}-*"
        markers = self._folders.matching(
            f"{self.path}/commit={pattern}/{_COMMIT_MARKER}"
        )
        commit_dirs = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return {
            int(_parse_commit_name(commit_dir).partition("-")[0]): commit_dir
            for commit_dir in commit_dirs
        }

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max(self.commits(), default=0)

    def folder_of(self, number: int) -> str:
        """Return the directory of a completed commit."""
        if commit_dir := self.commits(number).get(number):
            return commit_dir
        raise FileNotFoundError(f"{self.path} has no commit {number}.")

    def notes(self, number: int) -> dict:
        """Return the metadata stored with a commit."""
        return self._notes_in(self.folder_of(number))

    def commit(
        self, write_fn: Callable[[str], None], number: int | None = None, **metadata
    ) -> str | None:
        """Run ``write_fn`` on a new directory, commit it and return its path. No-op if commit ``number`` exists."""
        if number is None:
            number = self.last_number() + 1
        elif self.commits(number):
            return None
        commit_dir = self._folders.make_new(f"{self.path}/commit={number:08d}-")
        write_fn(commit_dir)
        self._folders.write_text(f"{commit_dir}/{_METADATA_FILE}", json.dumps(metadata))
        self._folders.write_text(f"{commit_dir}/{_COMMIT_MARKER}", "")
        return commit_dir

    def record(self, number: int | None = None, **metadata) -> None:
        """Create a metadata-only commit."""
        self.commit(lambda _: None, number, **metadata)

    def _notes_in(self, directory: str) -> dict:
        return json.loads(self._folders.read_text(f"{directory}/{_METADATA_FILE}"))


class OutputTable(CommitStore):
    """An output table that supports appends, full overwrites, or snapshots with incremental updates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._own_snapshots: list[list[str]] = [[]]
        self.current = f"{self.path}/{CURRENT_PARTITION}"

    def exists(self) -> bool:
        """Return whether the table has a current version or any completed commit."""
        return bool(self.current_notes() or self.commits())

    def current_notes(self) -> dict:
        """Return the metadata that :meth:`replace` stored with the current version, or ``{}`` if there is none."""
        return (
            self._notes_in(self.current)
            if self._folders.is_file(f"{self.current}/{_METADATA_FILE}")
            else {}
        )

    def create(self, schema: StructType) -> None:
        """Write an empty commit 0 so that the table is readable before any rows are appended."""
        self.record(0, mode="append", format=self._format, schema=schema.jsonValue())

    def append(self, df: DataFrame, batch_number: int, **metadata) -> None:
        """Append a batch idempotently, skipping it if ``batch_number`` has already been written."""
        if not self.has_batch(batch_number):
            staging_dir = self._attempt(
                df, f"{batch_number:08d}-", mode="append", **metadata
            )
            commit_dir = "/commit=".join(staging_dir.rsplit("/_attempt-", 1))
            self._folders.rename(staging_dir, commit_dir)
            self._folders.write_text(f"{commit_dir}/{_COMMIT_MARKER}", "")

    def append_then_note(
        self, df: DataFrame, batch_number: int, metadata_fn: Callable[[], dict]
    ) -> None:
        """Like :meth:`append`, but call ``metadata_fn`` for metadata that is only available after the write."""
        if not self.has_batch(batch_number):
            staging_dir = self._folders.make_new(
                f"{self.path}/_attempt-{batch_number:08d}-"
            )
            df.write.save(staging_dir, self._format, "append", self._partition_by)
            table_metadata = {
                "mode": "append",
                "format": self._format,
                "schema": df.schema.jsonValue(),
            }
            self._folders.write_text(
                f"{staging_dir}/{_METADATA_FILE}",
                json.dumps(metadata_fn() | table_metadata),
            )
            commit_dir = "/commit=".join(staging_dir.rsplit("/_attempt-", 1))
            self._folders.rename(staging_dir, commit_dir)
            self._folders.write_text(f"{commit_dir}/{_COMMIT_MARKER}", "")

    def has_batch(self, batch_number: int) -> bool:
        """Return whether a batch was appended, writing its missing commit marker if consumers can already see it."""
        if self.commits(batch_number):
            return True
        for commit_dir in self._folders.matching(
            f"{self.path}/commit={batch_number:08d}-*"
        ):
            if self._folders.is_file(
                f"{commit_dir}/{_METADATA_FILE}"
            ) and not self._folders.matching(_staging_path(commit_dir)):
                self._folders.write_text(f"{commit_dir}/{_COMMIT_MARKER}", "")
                return True
        return False

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the table with ``df``, stored as plain files in the ``current`` directory.

        The previous version is retained in a hidden sibling directory.
        """
        staging_dir = self._attempt(df, "", **metadata)
        if self._folders.matching(self.current):
            self._folders.rename(
                self.current, f"{self.path}/_replaced-{uuid.uuid4().hex[:12]}"
            )
        self._folders.rename(staging_dir, self.current)

    def snapshot(self, df: DataFrame, number: int | None = None) -> None:
        """Commit ``df`` as a full snapshot without moving files that concurrent readers may be using.

        A long-running job retains only the last ``SNAPSHOTS_KEPT`` snapshots it wrote, along with their count deltas.
        """
        if commit_dir := self._write(df, number, mode="replace"):
            self._own_snapshots.append([commit_dir])
        if len(self._own_snapshots) > SNAPSHOTS_KEPT:
            for commit_dir in self._own_snapshots.pop(0):
                self._folders.remove_own(commit_dir)

    def add_counts(self, counts: DataFrame, number: int) -> None:
        """Commit count deltas. On read, the last column is summed, grouped by all other columns."""
        if commit_dir := self._write(counts, number, mode="add_counts"):
            self._own_snapshots[-1].append(commit_dir)

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date], number: int | None = None
    ) -> None:
        """Overwrite the rows for the given ``event_date`` values with ``df``. Files for other dates are untouched."""
        self._write(
            df, number, mode="replace_dates", dates=[day.isoformat() for day in dates]
        )

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if metadata := self.current_notes():
            schema = StructType.fromJson(metadata["schema"])
            return self.spark.read.load(
                self.current, metadata["format"], schema
            ).select(*schema.names)
        commit_dirs = list(self.commits().values())
        if not commit_dirs:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        metadata = self._notes_in(commit_dirs[-1])
        if metadata["mode"] == "replace_dates":
            return self._read_by_date(commit_dirs)
        if metadata["mode"] == "add_counts":
            num_deltas = len(
                list(
                    takewhile(
                        lambda path: self._notes_in(path)["mode"] == "add_counts",
                        commit_dirs[::-1],
                    )
                )
            )
            return sum_counts(
                self._scan(commit_dirs[-num_deltas - 1 :], metadata).drop("commit")
            )
        return self._scan(
            commit_dirs if metadata["mode"] == "append" else commit_dirs[-1:], metadata
        ).drop("commit")

    def read_commit(self, number: int) -> DataFrame:
        """Read the rows written by a single commit."""
        commit_dir = self.folder_of(number)
        return self._scan([commit_dir], self._notes_in(commit_dir)).drop("commit")

    def read_after(self, batch_number: int, up_to: float = math.inf) -> DataFrame:
        """Read the batches in the range ``(batch_number, up_to]`` from a table initialised with :meth:`create`."""
        commit_dirs = [
            path
            for number, path in self.commits().items()
            if number == 0 or batch_number < number <= up_to
        ]
        return self._scan(commit_dirs, self._notes_in(commit_dirs[-1])).drop("commit")

    def _attempt(self, df: DataFrame, prefix: str, **metadata) -> str:
        """Write data and metadata to a new hidden staging directory and return its path."""
        staging_dir = self._folders.make_new(f"{self.path}/_attempt-{prefix}")
        df.write.save(staging_dir, self._format, "append", self._partition_by)
        metadata |= {"format": self._format, "schema": df.schema.jsonValue()}
        self._folders.write_text(
            f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
        )
        return staging_dir

    def _write(self, df: DataFrame, number: int | None, **metadata) -> str | None:
        write_fn = partial(
            df.write.save,
            format=self._format,
            mode="append",
            partitionBy=self._partition_by,
        )
        return self.commit(
            write_fn,
            number,
            format=self._format,
            schema=df.schema.jsonValue(),
            **metadata,
        )

    def _scan(self, commit_dirs: list[str], metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add("commit", "string")
        return self.spark.read.load(
            commit_dirs, metadata["format"], schema, basePath=self.path
        ).select(*schema.names)

    def _read_by_date(self, commit_dirs: list[str]) -> DataFrame:
        """Read each date from the latest commit that overwrote it, falling back to the latest full snapshot."""
        dir_by_date, base_dir = {}, None
        for commit_dir in reversed(commit_dirs):
            metadata = self._notes_in(commit_dir)
            if metadata["mode"] != "replace_dates":
                base_dir = commit_dir
                break
            dir_by_date = dict.fromkeys(metadata["dates"], commit_dir) | dir_by_date
        commit_map_json = json.dumps(
            {
                day: _parse_commit_name(commit_dir)
                for day, commit_dir in dir_by_date.items()
            }
        )
        latest_commit = F.from_json(F.lit(commit_map_json), "map<string, string>")[
            F.col("event_date").cast("string")
        ]
        df = self._scan(
            sorted({*dir_by_date.values(), base_dir or commit_dirs[-1]}), metadata
        )
        return df.filter(
            F.col("commit")
            == F.coalesce(
                latest_commit, F.lit(base_dir and _parse_commit_name(base_dir))
            )
        ).drop("commit")
