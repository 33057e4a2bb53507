"""Read and write small Parquet files on shared storage from inside a running task.

Spark's writer commits output only when a task succeeds and discards it on failure. Results that
can't be recomputed must be persisted before then, so they are written directly with Arrow.
"""

import sys
import uuid
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so it runs on executors without being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskFolder:
    """An existing directory, identified by the ``uri`` that Spark uses for it."""

    uri: str

    def is_reachable(self) -> bool:
        """Check if Arrow, which supports fewer file systems than Spark, can open the directory."""
        try:
            file_system, path = _open(self.uri)
            return file_system.get_file_info(path).type == fs.FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    def get(self, name: str) -> pa.Table | None:
        """Read a Parquet file, or return ``None`` if it does not exist."""
        file_system, path = self._opened
        try:
            with file_system.open_input_file(f"{path}/{name}") as file:
                return pq.ParquetFile(file).read()
        except FileNotFoundError:
            return None

    def put(self, name: str, table: pa.Table) -> None:
        """Write a Parquet file atomically."""
        file_system, path = self._opened
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        pq.write_table(table, temp_path, filesystem=file_system, compression="zstd")
        file_system.move(temp_path, f"{path}/{name}")

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return _open(self.uri)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")
