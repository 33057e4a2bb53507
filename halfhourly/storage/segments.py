"""Parquet tables that support concurrent appends and online compaction.

In Spark's append mode, concurrent jobs share one temporary directory, which the first job to finish
deletes. Here each append writes to its own hidden staging directory (``draft``), then publishes its
files for each partition with a single rename, as a *segment*::

    endpoint=imbalance/ingest_date=2025-07-01/segment=4f1c.../part-0.parquet

Compaction also produces a segment, with a manifest of the segments it replaces. All of a partition's
metadata therefore lives inside that partition, and jobs only list or read the partitions they need.

Before publishing anything, a multi-partition append writes a manifest of its target partitions to
its staging directory. From then on, any job can complete the append.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.operators.frames import literal_table
from halfhourly.storage.folder import Folder, generate_owned_name
from halfhourly.storage.small_files import packing_small_files

SEGMENT = "segment"
TARGET_BYTES = 128 << 20

# Partition pruning: map any of the partition columns to a predicate or glob that selects its values.
PartitionFilters = Mapping[str, Callable[[str], bool]] | None
PartitionGlobs = Mapping[str, str] | None

_STAGING_PREFIX = "_draft"
_PENDING_MANIFEST = "_due.txt"
_PUBLISHED_MARKER = "_delivered"
_COMPACTED_PREFIX = "merged-"
_REPLACED_MANIFEST = "_replaced.txt"
_FILE_SYSTEM_THREADS = 8
_FOLDERS_PER_CALL = 128
# By default, a file stream ignores files more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with an explicit ``schema``, optionally partitioned by its last columns (``folders``)."""

    spark: SparkSession
    path: str
    schema: str
    folders: tuple[str, ...] = ()

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append rows by staging all of them, then publishing each partition atomically.

        An append with a ``name`` is idempotent per partition, even after compaction, so a job that
        fails at any point can safely retry it. For unnamed appends, see ``recover``.
        """

        def publish(root: Folder, draft: str, partitions: list[str]) -> None:
            segment = name or draft.removeprefix(f"{_STAGING_PREFIX}-")
            if len(partitions) > 1:
                root.publish_text(
                    f"{draft}/{_PENDING_MANIFEST}", "\n".join([segment, *partitions])
                )
            _parallel_map(
                partial(_publish_segment, root, draft, segment, is_new=not name),
                partitions,
            )

        self._write(df, publish)

    def recover(self) -> int:
        """Complete interrupted multi-partition appends and return how many were pending.

        Afterwards, every interrupted append is either fully visible or not visible at all. Recovery
        reads no rows and is safe to run alongside active writers or another recovery.
        """
        root = Folder(self.spark, self.path)
        pending = [
            draft
            for draft in _list_staging_dirs(root)
            if _is_pending_publish(root, draft)
        ]
        for draft in pending:
            try:
                segment, *partitions = root.read_text(
                    f"{draft}/{_PENDING_MANIFEST}"
                ).split("\n")
            except FileNotFoundError:
                continue
            _parallel_map(partial(_publish_segment, root, draft, segment), partitions)
            if root.has(draft) and not root.remove_if_own(draft):
                with suppress(FileExistsError):
                    root.publish_text(f"{draft}/{_PUBLISHED_MARKER}", "")
        return len(pending)

    def abandoned(self) -> list[str]:
        """Return the staging paths that ``recover`` does not need. Call only when no writer is active."""
        root = Folder(self.spark, self.path)
        return [
            f"{self.path}/{draft}"
            for draft in _list_staging_dirs(root)
            if not _is_pending_publish(root, draft)
        ]

    def read(self, filters: PartitionFilters = None) -> DataFrame:
        """Read the current rows of the matching partitions, including the ``SEGMENT`` column."""
        return self._scan(self._listings(filters))

    def stream(
        self, with_merged: bool = False, globs: PartitionGlobs = None
    ) -> DataFrame:
        """Stream all existing and future appended rows, each exactly once.

        The stream must read each append before it is expired. A job that tolerates duplicates can
        set ``with_merged`` to include compacted segments, and may then start or lag at any time.

        With ``globs``, each trigger lists only the matching partitions. Globs may change between
        restarts, and widening them backfills the partitions that were previously skipped.
        """
        Folder(self.spark, self.path).create()
        source = self.path
        if globs:
            source += "".join(
                f"/{column}={globs.get(column, '*')}" for column in self.folders
            )
        reader = self.spark.readStream.options(
            basePath=self.path, maxFileAge=_UNLIMITED_FILE_AGE
        )
        df = reader.schema(self._stored_schema).parquet(source)
        return (
            df
            if with_merged
            else df.where(~F.col(SEGMENT).startswith(_COMPACTED_PREFIX))
        )

    def compact(
        self,
        target_bytes: int = TARGET_BYTES,
        filters: PartitionFilters = None,
        size: Column | None = None,
    ) -> int:
        """Compact each matching partition to one file per ``target_bytes``, if it has more files.

        Sizes come from the files unless ``size`` gives a per-row byte count. Readers see either a
        partition's old files or its new ones, and concurrent appends are unaffected. If two
        compactions race on a partition, the later one is a no-op. Returns the number of files replaced.
        """
        if target_bytes < 1:
            raise ValueError("the target size must be positive")
        listings = self._listings(filters)
        sample_paths = chain.from_iterable(
            _parallel_map(lambda listing: listing.current[:2], listings)
        )
        files_by_segment = _list_folders(
            Folder(self.spark, self.path), ".", list(sample_paths)
        )
        candidates = {
            listing.folder: listing
            for listing in listings
            if listing.has_several_files(files_by_segment)
        }
        with packing_small_files(self.spark):
            df = self._scan(candidates.values())
            fragmented = self._scattered(df, target_bytes, size) if candidates else []
        if not fragmented:
            return 0

        def replace_segments(root: Folder, draft: str, folder: str) -> int:
            listing = candidates[folder]
            manifest = "\n".join(sorted({*listing.segments, *listing.replaced}))
            root.publish_text(f"{draft}/{folder}{_REPLACED_MANIFEST}", manifest)
            is_published = _publish(
                root, draft, folder, f"{_COMPACTED_PREFIX}{listing.n_compactions + 1}"
            )
            return is_published * file_counts[folder]

        def publish(root: Folder, draft: str, partitions: list[str]) -> int:
            return sum(
                _parallel_map(partial(replace_segments, root, draft), partitions)
            )

        file_counts = {folder: n_files for folder, _, n_files, _ in fragmented}
        if len(file_counts) < len(candidates):
            df = self._scan(candidates[folder] for folder in file_counts)
        with packing_small_files(self.spark):
            return self._write(self._gathered(df, fragmented, target_bytes), publish)

    def superseded(self, filters: PartitionFilters = None) -> list[str]:
        """Return the paths of the segments replaced by compaction."""
        listings = self._listings(filters)
        return [
            f"{self.path}/{path}" for listing in listings for path in listing.superseded
        ]

    def expire(self, filters: PartitionFilters = None) -> list[str]:
        """Delete superseded segments written by this process. Call only once no reader uses them.

        Returns the paths of the remaining superseded segments, which are left to a retention job.
        """
        paths = [
            path for listing in self._listings(filters) for path in listing.superseded
        ]
        results = _parallel_map(Folder(self.spark, self.path).remove_if_own, paths)
        return [
            f"{self.path}/{path}"
            for path, is_removed in zip(paths, results, strict=True)
            if not is_removed
        ]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {SEGMENT} string"

    def _find(
        self, root: Folder, base_dir: str, filters: PartitionFilters = None
    ) -> list[str]:
        """Find matching partitions under ``base_dir``, pruning each level before listing the next."""
        partitions = [""]
        for column in self.folders:
            predicate, prefix = (filters or {}).get(
                column, lambda _: True
            ), f"{column}="
            partitions = [
                f"{parent}{name}/"
                for parent, names in _list_folders(root, base_dir, partitions).items()
                for name in names
                if name.startswith(prefix)
                and predicate(unquote(name.removeprefix(prefix)))
            ]
        return partitions

    def _listings(self, filters: PartitionFilters) -> list["_Listing"]:
        root = Folder(self.spark, self.path)
        names_by_partition = _list_folders(root, ".", self._find(root, ".", filters))
        return [
            _Listing.of(root, folder, names)
            for folder, names in names_by_partition.items()
        ]

    def _scan(self, listings: Iterable["_Listing"]) -> DataFrame:
        paths = [
            f"{self.path}/{path}" for listing in listings for path in listing.current
        ]
        reader = self.spark.read.schema(self._stored_schema)
        if not paths:
            return reader.parquet()
        with packing_small_files(self.spark):
            return reader.option("basePath", self.path).parquet(*paths)

    def _write[T](
        self, df: DataFrame, publish: Callable[[Folder, str, list[str]], T]
    ) -> T:
        root = Folder(self.spark, self.path)
        draft = generate_owned_name(_STAGING_PREFIX)
        df.write.partitionBy(*self.folders).parquet(f"{self.path}/{draft}")
        result = publish(root, draft, self._find(root, draft))
        root.remove_if_own(draft)
        return result

    def _scattered(
        self, df: DataFrame, target_bytes: int, size: Column | None
    ) -> list[tuple[str, str, int, int]]:
        """Return (folder, URI, file count, bytes) for each partition with too many files for its size."""
        n_bytes = (
            F.max("_metadata.file_size") if size is None else F.zeroifnull(F.sum(size))
        )
        partition_pattern = rf"/((?:[^/]+/){{{len(self.folders)}}})$"
        encoded_folder = F.regexp_extract("_uri", partition_pattern, 1)
        folder = F.url_decode(F.replace(encoded_folder, F.lit("+"), F.lit("%2B")))
        return sorted(
            df.groupBy("_metadata.file_path")
            .agg(n_bytes.alias("n_bytes"))
            .groupBy(_partition_uri("file_path"))
            .agg(
                F.expr("count(*) AS n_files"),
                F.expr("greatest(sum(n_bytes), 1) AS n_bytes"),
            )
            .where(F.col("n_files") > F.ceil(F.col("n_bytes") / target_bytes))
            .select(folder, "_uri", "n_files", "n_bytes")
            .collect()
        )

    def _gathered(
        self, df: DataFrame, fragmented: list[tuple], target_bytes: int
    ) -> DataFrame:
        """Repartition so one task writes each file. Small partitions share a task; large ones get several."""
        _, uris, _, sizes = zip(*fragmented, strict=True)
        task_bytes = min(
            target_bytes, sum(sizes) // self.spark.sparkContext.defaultParallelism + 1
        )
        plan = [
            (uri, (end_offset - size) // task_bytes, -(-size // target_bytes))
            for uri, size, end_offset in zip(
                uris, sizes, accumulate(sizes), strict=True
            )
        ]
        # The plan is small enough to broadcast: one row per partition, regardless of file or row count.
        plan_df = F.broadcast(
            literal_table(self.spark, plan, "_uri string, _first int, _n int")
        )
        columns = df.drop(SEGMENT).columns
        bucket = F.when(
            F.col("_n") > 1, F.pmod(F.hash(*columns), F.col("_n"))
        ).otherwise(0)
        task_id = F.col("_first") + bucket
        joined_df = df.select(*columns, _partition_uri("_metadata.file_path")).join(
            plan_df, "_uri"
        )
        return joined_df.repartitionById(
            max(first_task + n_tasks for _, first_task, n_tasks in plan), task_id
        )[columns]


@dataclass(frozen=True)
class _Listing:
    """A snapshot of one partition's ``segments``. Paths are relative to the table root."""

    root: Folder
    folder: str
    segments: list[str]

    @classmethod
    def of(cls, root: Folder, folder: str, names: Iterable[str]) -> "_Listing":
        parts = (name.partition("=") for name in names)
        return cls(
            root, folder, [segment for column, _, segment in parts if column == SEGMENT]
        )

    @property
    def n_compactions(self) -> int:
        compacted = (
            name for name in self.segments if name.startswith(_COMPACTED_PREFIX)
        )
        return max(
            (int(name.removeprefix(_COMPACTED_PREFIX)) for name in compacted), default=0
        )

    @cached_property
    def replaced(self) -> set[str]:
        """All segments ever replaced in this partition, read from the latest compaction's manifest."""
        manifest_path = (
            f"{self._path(_COMPACTED_PREFIX)}{self.n_compactions}/{_REPLACED_MANIFEST}"
        )
        return (
            set(self.root.read_text(manifest_path).splitlines())
            if self.n_compactions
            else set()
        )

    @property
    def current(self) -> list[str]:
        return [
            self._path(name) for name in self.segments if not self._is_replaced(name)
        ]

    @property
    def superseded(self) -> list[str]:
        return [self._path(name) for name in self.segments if self._is_replaced(name)]

    def has_had(self, segment: str) -> bool:
        return segment in self.segments or segment in self.replaced

    def has_several_files(self, files_by_segment: Mapping[str, list[str]]) -> bool:
        files = (name for path in self.current[:2] for name in files_by_segment[path])
        return sum(name.endswith(".parquet") for name in files) > 1

    def _is_replaced(self, segment: str) -> bool:
        return len(self.segments) > 1 and segment in self.replaced

    def _path(self, segment: str) -> str:
        return f"{self.folder}{SEGMENT}={segment}"


def _partition_uri(file: str) -> Column:
    """Strip the segment and file name from a path. Slicing bytes keeps this cheap enough to run per row."""
    length = F.octet_length(file) - F.octet_length(F.substring_index(file, "/", -2))
    return (
        F.substring(F.col(file).cast("binary"), 1, length).cast("string").alias("_uri")
    )


def _list_staging_dirs(root: Folder) -> list[str]:
    return [name for name in root.names() if name.startswith(_STAGING_PREFIX)]


def _is_pending_publish(root: Folder, draft: str) -> bool:
    return root.has(f"{draft}/{_PENDING_MANIFEST}") and not root.has(
        f"{draft}/{_PUBLISHED_MARKER}"
    )


def _publish_segment(
    root: Folder, draft: str, segment: str, folder: str, is_new: bool = False
) -> None:
    """Idempotently publish a segment to a partition. ``is_new`` skips the initial existence check."""

    def is_published() -> bool:
        return _Listing.of(root, folder, root.names(f"./{folder}")).has_had(segment)

    if not is_new and is_published():
        return
    if not _publish(root, draft, folder, segment) and not is_published():
        raise FileNotFoundError(f"{root.uri}/{draft} has lost its rows for {folder}")


def _publish(root: Folder, draft: str, folder: str, segment: str) -> bool:
    """Publish a partition's staged files as a segment. Return False if the segment already exists."""
    if folder:
        root.create(folder)
        root.move(f"{draft}/{folder}", f"{folder}{draft}")
    return root.publish_folder(f"{folder}{draft}", f"{folder}{SEGMENT}={segment}")


def _list_folders(
    root: Folder, base_dir: str, folders: list[str]
) -> dict[str, list[str]]:
    """List the entries of each given folder under ``base_dir``. All must be at the same depth."""
    batches = batched((f"{base_dir}/{folder}" for folder in folders), _FOLDERS_PER_CALL)
    return dict(
        zip(
            folders,
            chain.from_iterable(_parallel_map(root.names_in_each, batches)),
            strict=True,
        )
    )


def _parallel_map(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a small thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
        return list(pool.map(func, items))
