"""Atomic publishing of a job's output tables as versioned snapshots.

Each run writes Parquet tables to a new numbered snapshot directory and commits by adding a marker file.
Readers use the latest snapshot that has a marker. A rerun therefore replaces the result atomically, a failed
run leaves the previous result readable, and nothing is overwritten.

    <output_dir>/edition-00000001/<table>/part-*.parquet
    <output_dir>/edition-00000001/_READY

Two kinds of table span multiple snapshots, as recorded in the latest marker: append-only tables and keyed
tables maintained by upserts. `read_published` returns the full contents of any table.

Each output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, xxhash64
from pyspark.sql.types import StructType

from cardiosift.concurrency import run_concurrently
from cardiosift.errors import InputError
from cardiosift.functions.sql import quoted
from cardiosift.sources.bucketed import read_bucketed, write_bucketed
from cardiosift.sources.folders import HadoopDirectory

READY_MARKER = "_READY"
_EDITION_NAME = re.compile(r"edition-(\d{8})")


class Edition:
    """The output tables of one run, with job metadata saved in `notes` for the next run.

    `spans` lists the inclusive [first, last] ranges of snapshot numbers that hold the table data. `keyed` maps each
    keyed table to its storage layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: dict | None = None,
        notes: dict | None = None,
        spans: list[list[int]] | None = None,
        keyed: dict[str, dict] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.folder, self.name = posixpath.split(path)
        self.number = int(_EDITION_NAME.fullmatch(self.name)[1])
        self.notes = notes or {}
        self.spans = spans or [[self.number, self.number]]
        self.keyed = keyed or {}
        self._schemas = schemas or {}

    @property
    def tables(self) -> list[str]:
        return sorted(self._schemas)

    def address(self, name: str) -> str:
        """Return the path to pass to `read_published` to read the full table."""
        is_multi_snapshot = name in self.keyed or self.spans != [
            [self.number, self.number]
        ]
        return f"{self.folder if is_multi_snapshot else self.path}/{name}"

    def schema(self, name: str) -> StructType:
        if name not in self._schemas:
            raise InputError(
                f"{self.path} has no table {name!r}; it has {self.tables}."
            )
        return StructType.fromJson(self._schemas[name])

    def read(self, name: str) -> DataFrame:
        """Read the full table as of this snapshot."""
        if name in self.keyed:
            return _get_latest_records(
                self._versions(name, self.keyed[name]["parts"]), self.keyed[name]["key"]
            )
        return self.spark.read.schema(self.schema(name)).parquet(
            self._pattern(self.spans, name)
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return the stored copy for use by downstream steps."""
        df.write.parquet(f"{self.path}/{name}", partitionBy=partition_by)
        self._schemas[name] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        previous: Edition | None,
    ) -> None:
        """Upsert `rows` into the keyed table from the `previous` snapshot.

        `rows` must be unique by key and cheap to read twice. `merge_fn` receives their union with the matching stored
        rows and returns one row per key. Only the merged rows are written, as a new part. All parts are bucketed on
        the key hash, so neither looking up stored rows nor reading their latest versions shuffles the table.

        To limit the number of parts, recent parts up to twice the size of the new one are compacted into it.
        Compaction is transparent to readers.
        """
        if (
            previous
            and previous.schema(name).simpleString() != rows.schema.simpleString()
        ):
            raise InputError(
                f"{name} holds {previous.schema(name).simpleString()}, not {rows.schema.simpleString()}."
            )
        parts = list(previous.keyed[name]["parts"]) if previous else []
        row_count, parts_to_compact = rows.count(), []
        while parts and parts[-1]["rows"] <= 2 * row_count:
            parts_to_compact.append(parts.pop())
            row_count += parts_to_compact[-1]["rows"]

        key_hash = xxhash64(*map(quoted, key)).alias("_key_hash")
        merged_df = rows
        if previous:
            key_hashes_df = rows.select(key_hash)
            if parts_to_compact:
                key_hashes_df = key_hashes_df.union(
                    previous._versions(name, parts_to_compact).select("_key_hash")
                )
            stored_df = previous._versions(name, [*parts, *parts_to_compact])
            matched_df = (
                stored_df.join(key_hashes_df, "_key_hash", "left_semi")
                if parts
                else stored_df
            )
            merged_df = merge_fn(rows.unionByName(_get_latest_records(matched_df, key)))

        # When no older parts remain, the bucket count can change, which lets it scale with the table.
        num_buckets = (
            previous.keyed[name]["buckets"]
            if parts
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        versioned_df = merged_df.select(
            "*", key_hash, lit(self.number).alias("_version")
        )
        write_bucketed(
            versioned_df, f"{self.path}/{name}.part", "_key_hash", num_buckets
        )
        rows_written = (
            self.spark.read.schema(versioned_df.schema)
            .parquet(f"{self.path}/{name}.part")
            .count()
        )
        self._schemas[name] = merged_df.schema.jsonValue()
        parts.append({"number": self.number, "rows": rows_written})
        self.keyed[name] = {"key": list(key), "buckets": num_buckets, "parts": parts}

    def publish(self, **notes: object) -> Edition:
        """Commit the snapshot by writing its ready marker, making it visible to readers."""
        self.notes = notes
        marker = json.dumps(
            {
                "schemas": self._schemas,
                "notes": notes,
                "spans": self.spans,
                "keyed": self.keyed,
            }
        )
        HadoopDirectory(self.spark, self.path).write_text(READY_MARKER, marker)
        return self

    def _versions(self, name: str, parts: Sequence[dict]) -> DataFrame:
        schema = self.schema(name).add("_key_hash", "long").add("_version", "integer")
        pattern = self._pattern(
            ([part["number"]] * 2 for part in parts), f"{name}.part"
        )
        return read_bucketed(
            self.spark, pattern, schema, "_key_hash", self.keyed[name]["buckets"]
        )

    def _pattern(self, spans: Iterable[Sequence[int]], name: str) -> str:
        """Build one glob pattern matching the table's directory in every snapshot in `spans`."""
        globs = ",".join(pattern for span in spans for pattern in range_to_globs(*span))
        return (
            f"{self.folder}/edition-{f'{{{globs}}}' if ',' in globs else globs}/{name}"
        )


class SnapshotStore:
    """Manages the snapshots in a job's output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._drafted: list[int] = []

    def draft(self, extends: Edition | None = None) -> Edition:
        """Create an empty snapshot numbered after all existing ones, published or not.

        If `extends` is given, the new snapshot appends to that snapshot's tables.
        """
        number = 1 + (
            self._drafted[-1] if self._drafted else max(self._numbers(), default=0)
        )
        self._drafted.append(number)
        spans = list(extends.spans) if extends else []
        span_start = spans.pop()[0] if spans and spans[-1][1] == number - 1 else number
        return Edition(
            self.spark,
            f"{self._folder.path}/{_snapshot_dir_name(number)}",
            spans=[*spans, [span_start, number]],
        )

    def latest(self) -> Edition | None:
        """Return the latest published snapshot, or None if there is none."""
        for name in map(_snapshot_dir_name, reversed(self._numbers())):
            if self._folder.holds(f"{name}/{READY_MARKER}"):
                marker = json.loads(self._folder.read_text(f"{name}/{READY_MARKER}"))
                return Edition(self.spark, f"{self._folder.path}/{name}", **marker)
        return None

    def require_latest(self) -> Edition:
        snapshot = self.latest()
        if snapshot is None:
            raise InputError(f"{self._folder.path} holds no finished run.")
        return snapshot

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest published snapshot."""
        return self.require_latest().read(name)

    def remove_own_editions(self, keep: int) -> None:
        """Delete only snapshots created by this instance, retaining the latest `keep` (at least one)."""
        while len(self._drafted) > max(keep, 1):
            self._folder.remove(_snapshot_dir_name(self._drafted.pop(0)))

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for name in self._folder.names()
            if (match := _EDITION_NAME.fullmatch(name))
        ]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at `path`, resolving `<output_dir>/<table>` to its latest published version."""
    parent_dir, name = posixpath.split(path.rstrip("/"))
    if (
        parent_dir
        and not HadoopDirectory(spark, parent_dir).holds(name)
        and (latest := SnapshotStore(spark, parent_dir).latest())
    ):
        return latest.read(name)
    return spark.read.parquet(path)


def range_to_globs(first: int, last: int) -> Iterator[str]:
    """Yield a compact set of globs matching exactly the eight-digit numbers from `first` to `last`, inclusive."""
    while first <= last:
        num_wildcards = max(
            digits
            for digits in range(8)
            if first % 10**digits == 0 and first + 10**digits <= last + 1
        )
        yield f"{first:08d}"[: 8 - num_wildcards] + "?" * num_wildcards
        first += 10**num_wildcards


def _snapshot_dir_name(number: int) -> str:
    return f"edition-{number:08d}"


def _get_latest_records(versioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = [
        name for name in versioned_df.columns if name not in ("_key_hash", "_version")
    ]
    latest_values = (
        max_by(quoted(name), "_version").alias(name)
        for name in columns
        if name not in key
    )
    return (
        versioned_df.groupBy("_key_hash", *map(quoted, key))
        .agg(*latest_values)
        .select(*map(quoted, columns))
    )
