"""Single-writer Parquet tables that are updated in batches.

Each batch is written to its own folder and becomes visible only once its commit marker exists. Commits are therefore
atomic and idempotent: committing the same batch ID again, as happens after a restart, is a no-op. This module never
deletes folders; :meth:`BatchLog.superseded` lists those that the table owner can safely delete.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.lookup import Lookup, SparseLookup, build_key_lookup
from tallyhouse.schemas import COUNT, make_schema
from tallyhouse.sources.filesystem import (
    exists,
    glob_names,
    get_size_bytes,
    write_marker,
)
from tallyhouse.sources.parquet_files import read_parquet

# Compact the most recent batches once a table has more than this many, so that read performance does not degrade.
COMPACT_AFTER = 16
ROWS_PER_BUCKET = 500_000

# A batch is compacted with later batches once their total size reaches this fraction of its own.
_MERGE_SIZE_RATIO = 0.5


class Commit(NamedTuple):
    """Metadata for a committed batch that covers batch IDs ``first`` through ``number``. ``size`` is in bytes."""

    number: int
    first: int
    size: int
    buckets: int


class BatchLog:
    """Commit log for sequentially numbered batch folders under ``root``. Uncommitted batches are not visible."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits: dict[int, Commit] = {}

    def folder(self, batch_id: int) -> str:
        """Return the folder path for a batch."""
        return f"{self.root}/batch={batch_id}"

    def next_number(self) -> int:
        """Return the next batch ID, or 0 if no batch has been committed."""
        return max(self._committed(), default=-1) + 1

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active (not superseded) commits, optionally as they were prior to batch ``before``."""
        active_commits = []
        for commit in sorted(self._committed().values(), reverse=True):
            if before is None or commit.number < before:
                active_commits.append(commit)
                before = commit.first
        return active_commits[::-1]

    def current(self, before: int | None = None) -> list[int]:
        """Return the batch IDs of :meth:`commits`."""
        return [commit.number for commit in self.commits(before)]

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed to read the current snapshot or retry the last batch."""
        retained_ids = {*self.current(), *self.current(before=self.next_number() - 1)}
        return [
            self.folder(batch_id)
            for batch_id in sorted(self._committed())
            if batch_id not in retained_ids
        ]

    def commit(
        self,
        batch_id: int,
        write: Callable[[str], int | None],
        first: int | None = None,
    ) -> None:
        """Write and commit a batch, unless it is already committed.

        ``write`` receives the batch folder and may return a bucket count. The batch supersedes those from ``first`` on.
        """
        if batch_id not in self._committed():
            num_buckets = write(self.folder(batch_id)) or 1
            size = get_size_bytes(self.spark, self.folder(batch_id))
            commit = Commit(
                batch_id, batch_id if first is None else first, size, num_buckets
            )
            write_marker(
                self.spark, f"{self.root}/_commits/{'-'.join(map(str, commit))}"
            )
            self._commits[batch_id] = commit

    def _committed(self) -> dict[int, Commit]:
        """Return all commits by batch ID. Streams produce many markers, so reload them only when there are new ones."""
        commits_path = f"{self.root}/_commits"
        if not self._commits or glob_names(
            self.spark, commits_path, f"{max(self._commits) + 1}-*"
        ):
            commits = (
                Commit(*map(int, name.split("-")))
                for name in glob_names(self.spark, commits_path, "[0-9]*")
            )
            self._commits = {commit.number: commit for commit in commits}
        return self._commits


class BatchTable:
    """A table that each batch either appends to or overwrites. ``compact_after=None`` disables compaction.

    Small batches are compacted together. A large batch is rewritten only when later batches add up to half its size,
    which keeps write amplification logarithmic over the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact_after: int | None = COMPACT_AFTER,
    ):
        self.spark = spark
        self.schema = schema
        self.compact_after = compact_after
        self.batches = BatchLog(spark, folder)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_id``."""
        to_compact = self._due_for_merging(self.batches.commits(before=batch_id))

        def write(folder: str) -> int | None:
            return self._write(
                (
                    self._appended(self._view(to_compact), df.to(self.schema))
                    if to_compact
                    else df
                ),
                folder,
            )

        self.batches.commit(
            batch_id, write, to_compact[0].first if to_compact else None
        )

    def add_next(self, df: DataFrame) -> None:
        """Append ``df`` as the next batch."""
        self.add(self.batches.next_number(), df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as batch ``batch_id``."""
        self.batches.commit(batch_id, lambda folder: self._write(df, folder), first=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to batch ``before``."""
        return self._view(self.batches.commits(before))

    def _due_for_merging(self, commits: list[Commit]) -> list[Commit]:
        if self.compact_after is None or len(commits) <= self.compact_after:
            return []
        to_compact = commits[-1:]
        for commit in reversed(commits[:-1]):
            if (
                sum(later.size for later in to_compact)
                < _MERGE_SIZE_RATIO * commit.size
            ):
                break
            to_compact.insert(0, commit)
        return to_compact if len(to_compact) > 1 else []

    def _view(self, commits: list[Commit]) -> DataFrame:
        return self._scan(
            [self.batches.folder(commit.number) for commit in commits]
        ).drop("batch")

    def _appended(self, stored: DataFrame, df: DataFrame) -> DataFrame:
        return stored.unionByName(df)

    def _write(self, df: DataFrame, folder: str) -> int | None:
        df.to(self.schema).write.mode("overwrite").parquet(folder)

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType(self.schema.fields + make_schema(batch=COUNT).fields)
        return read_parquet(
            self.spark, folders, schema, basePath=self.batches.root
        ).select(*schema.names)


class BucketedLog(BatchTable):
    """A table whose batches are hash-bucketed by ``key``, so that key lookups can prune buckets."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        compact_after: int = COMPACT_AFTER,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, folder, schema, compact_after)
        self.key = key
        self.rows_per_bucket = rows_per_bucket

    def start_unbucketed(self, df: DataFrame) -> None:
        """Write ``df`` as batch 0 in a single bucket. Intended for rows that are never looked up by key.

        Input below ``rows_per_bucket`` is written as one sorted file as usual. Larger input skips the shuffle and sort.
        """

        def write(folder: str) -> int:
            if df.count() < self.rows_per_bucket:
                return self._write(df, folder)
            # Overwrite with an empty DataFrame to clear any buckets left by an interrupted attempt.
            self._write(df.limit(0), folder)
            df.to(self.schema).write.parquet(f"{folder}/bucket=0")
            return 1

        self.batches.commit(0, write)

    def read(
        self,
        before: int | None = None,
        only: Lookup | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot or the one prior to batch ``before``, optionally filtered to the keys in ``only``.

        ``where`` is pushed down to the scan: rows that fail it are treated as if they had never been written.
        """
        return self._view(self.batches.commits(before), only, where)

    def _view(
        self,
        commits: list[Commit],
        only: Lookup | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        max_buckets = max((commit.buckets for commit in commits), default=1)
        bucket_ids = None
        if only is not None and max_buckets > 1:
            bucket_ids = (
                only.rows.select(self._bucket(max_buckets))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )

        def scan(selected_commits: list[Commit]) -> DataFrame:
            df = self._scan(
                [
                    folder
                    for commit in selected_commits
                    for folder in self._folders(commit, bucket_ids)
                ]
            )
            df = df if where is None else df.filter(where)
            return df if only is None or not selected_commits else only.matching(df)

        return self._resolve(commits, scan, is_whole=only is None).select(
            *self.schema.names
        )

    def _resolve(
        self,
        commits: list[Commit],
        scan: Callable[[list[Commit]], DataFrame],
        is_whole: bool,
    ) -> DataFrame:
        return scan(commits)

    def _folders(self, commit: Commit, bucket_ids: list[int] | None) -> list[str]:
        """Return the folders to scan. Bucket counts are powers of two, so modulo maps IDs onto any smaller count."""
        folder = self.batches.folder(commit.number)
        buckets = {bucket % commit.buckets for bucket in bucket_ids or ()}
        if bucket_ids is None or len(buckets) == commit.buckets:
            return [folder]
        return [
            path
            for bucket in buckets
            if exists(self.spark, path := f"{folder}/bucket={bucket}")
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.key).cast(self.schema[self.key].dataType)),
            lit(num_buckets),
        )

    def _write(self, df: DataFrame, folder: str) -> int:
        num_buckets = 1 << (df.count() // self.rows_per_bucket).bit_length()
        bucketed = (
            df.to(self.schema)
            .withColumn("bucket", self._bucket(num_buckets))
            .hint("rebalance", "bucket")
        )
        bucketed.sortWithinPartitions("bucket", self.key).write.partitionBy(
            "bucket"
        ).mode("overwrite").parquet(folder)
        return num_buckets


class UpsertTable(BucketedLog):
    """A table with upsert semantics: new rows replace all earlier rows with the same ``key``.

    Uses merge-on-read: each batch writes only its own rows, and the large base batch is filtered at read time.
    """

    def _resolve(
        self,
        commits: list[Commit],
        scan: Callable[[list[Commit]], DataFrame],
        is_whole: bool,
    ) -> DataFrame:
        if len(commits) < 2:
            return scan(commits)
        lookup_cls = SparseLookup if is_whole else Lookup
        latest = lookup_cls(
            scan(commits[1:])
            .groupBy(self.key)
            .agg(F.max("batch").alias("latest_batch")),
            self.key,
        )
        is_latest = col("batch") == coalesce("latest_batch", lit(commits[0].number))
        return latest.attach(scan(commits)).filter(is_latest)

    def _appended(self, stored: DataFrame, df: DataFrame) -> DataFrame:
        return build_key_lookup(df, self.key).not_matching(stored).unionByName(df)
