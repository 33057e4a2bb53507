"""Parquet tables that support atomic full or partition overwrites with concurrent readers.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails
midway loses data. Here every write goes to a new directory and is committed by publishing a small
manifest that maps each partition to its current directory.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfhourly.session import scoped_setting
from halfhourly.storage.folder import Folder, generate_owned_name
from halfhourly.storage.small_files import packing_small_files

PARTITION_COLUMN = "part"
UNDATED_PARTITION = "undated"
_UNPARTITIONED = "whole"
_SHARE = "share"
_MAX_PART_WRITERS = 64
_MAX_OPEN_FILES = 64
_KEPT_VERSIONS = 50


def month_partition(date_col: Column | str) -> Column:
    """Return a monthly partition value such as ``2025-03``. Daily files would be too small."""
    month = F.substring_index(F.trunc(date_col, "month").cast("string"), "-", 2)
    return F.coalesce(month, F.lit(UNDATED_PARTITION))


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks keep one file open per output partition instead of sorting rows by partition.

    One JSON input split flattens to millions of rows, so the sort would spill. A task that exceeds
    the open file limit falls back to sorting its remaining rows.
    """
    return scoped_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


class Share(NamedTuple):
    """One target of a multi-table write: the table, its row filter and its columns."""

    table: "Table"
    is_own: Column
    columns: Sequence[str]


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    A long-running writer, such as a stream, deletes the directories it wrote once none of the last
    50 versions references them. ``options`` are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._options = options or {}
        self._manifests = Folder(spark, f"{path}/manifests")

    def exists(self) -> bool:
        return self._manifests.has("1.json")

    def parts(self) -> dict[str, str]:
        """Return a mapping from each partition name to its current directory."""
        return self._manifest(self._version())["parts"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of all or the given partitions, isolated from later writes."""
        manifest = self._manifest(self._version())
        schema = StructType.fromJson(manifest["schema"])
        partition_paths = [
            f"{self.path}/{folder}"
            for name, folder in manifest["parts"].items()
            if partitions is None or name in partitions
        ]
        if not partition_paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols)
        with packing_small_files(self.spark):
            return self.spark.read.schema(schema).parquet(*partition_paths)

    def replace(
        self, df: DataFrame, partition_expr: Column | None = None, gather: bool = True
    ) -> "Table":
        """Overwrite the table with ``df``, partitioned by the string ``partition_expr`` if given.

        ``gather`` repartitions to write one file per partition. Disable it when partition size
        grows with the data volume; rows are then written without a shuffle.
        """
        version = self._version()
        self._publish(version + 1, df.schema, self._write(df, partition_expr, gather))
        return self

    def replace_parts(
        self, df: DataFrame, partition_expr: Column, partitions: Collection[str]
    ) -> "Table":
        """Overwrite only the given partitions, dropping those that have no rows in ``df``."""
        return self.replace_where(
            df.where(partition_expr.isin(*partitions)),
            partition_expr,
            lambda name: name in partitions,
        )

    def replace_where(
        self,
        df: DataFrame,
        partition_expr: Column,
        should_replace: Callable[[str], bool],
        gather: bool = True,
    ) -> "Table":
        """Overwrite the partitions matching ``should_replace``, which must cover all of ``df``."""
        version = self._version()
        retained = self._untouched(version, should_replace)
        self._publish(
            version + 1, df.schema, retained | self._write(df, partition_expr, gather)
        )
        return self

    @staticmethod
    def replace_together(
        targets: Sequence["Share"],
        df: DataFrame,
        partition_expr: Column,
        should_replace: Callable[[str], bool],
    ) -> None:
        """Apply ``replace_where`` to several tables in one pass over ``df``, without a shuffle.

        Nothing is committed until all rows are written. Each table then commits separately.
        """
        first_table = targets[0].table
        temp_dir = generate_owned_name("data")
        versions = [target.table._version() for target in targets]
        target_index = F.coalesce(
            *(F.when(target.is_own, i) for i, target in enumerate(targets))
        )
        output_cols = dict.fromkeys(
            name for target in targets for name in target.columns
        )
        tagged_df = df.select(
            *output_cols,
            target_index.alias(_SHARE),
            partition_expr.alias(PARTITION_COLUMN),
        )
        writer = tagged_df.write.options(**first_table._options)
        with concurrent_output_writers(df.sparkSession):
            writer.partitionBy(_SHARE, PARTITION_COLUMN).parquet(
                f"{first_table.path}/{temp_dir}"
            )

        temp_folder = Folder(first_table.spark, f"{first_table.path}/{temp_dir}")
        for i, ((table, _, columns), version) in enumerate(
            zip(targets, versions, strict=True)
        ):
            table_folder = Folder(table.spark, table.path)
            data_dir = generate_owned_name("data")
            if temp_folder.has(f"{_SHARE}={i}"):
                table_folder.create()
                temp_folder.move(f"{_SHARE}={i}", f"{table_folder.uri}/{data_dir}")
            partitions = table._untouched(version, should_replace) | table._parts_in(
                data_dir
            )
            table._publish(
                version + 1,
                StructType([df.schema[name] for name in columns]),
                partitions,
            )
        Folder(first_table.spark, first_table.path).remove_if_own(temp_dir)

    def superseded(self) -> list[str]:
        """List unreferenced data directories, which a retention job can expire between writes."""
        return [f"{self.path}/{name}" for name in self._unused(n_versions=1)]

    def _unused(self, n_versions: int) -> list[str]:
        """List data directories that none of the last ``n_versions`` manifests references."""
        manifests = map(self._manifest, range(self._version(), 0, -1)[:n_versions])
        referenced = {
            path.partition("/")[0]
            for manifest in manifests
            for path in manifest["parts"].values()
        }
        names = Folder(self.spark, self.path).names()
        return [
            name
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    def _write(
        self, df: DataFrame, partition_expr: Column | None, gather: bool
    ) -> dict[str, str]:
        data_dir = generate_owned_name("data")
        output_path = f"{self.path}/{data_dir}"
        if partition_expr is None:
            df.write.options(**self._options).parquet(output_path)
            return {_UNPARTITIONED: data_dir}
        df = df.withColumn(PARTITION_COLUMN, partition_expr)
        if gather:
            parallelism = self.spark.sparkContext.defaultParallelism
            df = df.repartition(min(parallelism, _MAX_PART_WRITERS), PARTITION_COLUMN)
        df.write.options(**self._options).partitionBy(PARTITION_COLUMN).parquet(
            output_path
        )
        return self._parts_in(data_dir)

    def _parts_in(self, data_dir: str) -> dict[str, str]:
        names = Folder(self.spark, self.path).names(data_dir)
        partition_dirs = (name for name in names if name.startswith(PARTITION_COLUMN))
        return {name.partition("=")[2]: f"{data_dir}/{name}" for name in partition_dirs}

    def _untouched(
        self, version: int, should_replace: Callable[[str], bool]
    ) -> dict[str, str]:
        partitions = self._manifest(version)["parts"] if version else {}
        return {
            name: folder
            for name, folder in partitions.items()
            if not should_replace(name)
        }

    def _version(self) -> int:
        """Find the latest version by binary search, since streams accumulate many manifests."""

        def is_unpublished(version: int) -> bool:
            return not self._manifests.has(f"{version}.json")

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def _manifest(self, version: int) -> dict:
        if not version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return json.loads(self._manifests.read_text(f"{version}.json"))

    def _publish(
        self, version: int, schema: StructType, partitions: dict[str, str]
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "parts": partitions}
        self._manifests.publish_text(f"{version}.json", json.dumps(manifest))
        if version % _KEPT_VERSIONS == 0:
            for name in self._unused(_KEPT_VERSIONS):
                Folder(self.spark, self.path).remove_if_own(name)
