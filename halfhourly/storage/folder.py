"""Directory listing and small text file I/O on any file system that Spark supports."""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from posixpath import basename, normpath

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Names and published paths of the directories this process created. Only these may be deleted.
_OWN_NAMES: set[str] = set()
_OWN_PATHS: set[str] = set()

_MAX_INDIVIDUAL_LISTINGS = 8


def generate_owned_name(prefix: str) -> str:
    """Generate a unique directory name and register it as deletable by this process."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _OWN_NAMES.add(name)
    return name


class Folder:
    """A directory that may not exist yet. Entry names may be nested relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self, name: str = ".") -> None:
        self._file_system.mkdirs(self._at(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of the files and directories directly inside ``subdir``."""
        path = self._at(subdir)
        if not self._file_system.exists(path):
            return []
        return sorted(map(basename, self._listed(path)))

    def names_in_each(self, subdirs: Sequence[str]) -> list[list[str]]:
        """List several subdirectories of equal depth in a bounded number of JVM calls."""
        if len(subdirs) <= _MAX_INDIVIDUAL_LISTINGS:
            return [self.names(subdir) for subdir in subdirs]
        subdirs = [normpath(subdir) for subdir in subdirs]
        separator = getattr(self._jvm, "java.util.regex.Pattern").compile("\0")
        to_paths = getattr(self._jvm, "org.apache.hadoop.util.StringUtils").stringToPath
        paths = to_paths(
            separator.split("\0".join(f"{self.uri}/{subdir}" for subdir in subdirs))
        )
        try:
            child_paths = self._listed(paths)
        except Py4JJavaError:
            # Retry individually: a directory deleted meanwhile lists as empty; other errors recur.
            return [self.names(subdir) for subdir in subdirs]
        depth = subdirs[0].count("/") + 1
        names_by_subdir = defaultdict(set)
        for path in child_paths:
            *parents, name = path.split("/")
            names_by_subdir["/".join(parents[-depth:])].add(name)
        return [sorted(names_by_subdir[subdir]) for subdir in subdirs]

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        try:
            stream = self._file_system.open(self._at(name))
        except Py4JJavaError as error:
            if self.has(name):
                raise
            raise FileNotFoundError(f"{self.uri}/{name}") from error
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(staging_path, self._at(name)):
            raise FileExistsError(f"another writer has published {self.uri}/{name}")

    def move(self, staging_path: str, name: str) -> bool:
        """Rename an unpublished file or directory. Return False if it no longer exists."""
        cause = None
        try:
            if self._file_system.rename(self._at(staging_path), self._at(name)):
                return True
        except Py4JJavaError as error:
            cause = error
        if self.has(staging_path):
            raise OSError(f"could not move a draft to {self.uri}/{name}") from cause
        return False

    def publish_folder(self, staging_dir: str, name: str) -> bool:
        """Publish a directory by atomic rename. Return False if another writer took ``name``."""
        if self.has(name) or not self.move(staging_dir, name):
            return False
        # A rename that loses a race nests the staging directory in the target, where it is hidden.
        if self.has(f"{name}/{basename(staging_dir)}"):
            return False
        if basename(staging_dir) in _OWN_NAMES:
            _OWN_PATHS.add(f"{self.uri}/{name}")
        return True

    def remove_if_own(self, name: str) -> bool:
        """Delete a directory only if this process created it. Return whether it was deleted."""
        is_owned = name in _OWN_NAMES or f"{self.uri}/{name}" in _OWN_PATHS
        return is_owned and self._file_system.delete(self._at(name), True)

    def _listed(self, paths) -> list[str]:
        # Join the paths in the JVM, because a Py4J round trip costs more than listing an entry.
        to_paths, to_sequence = self._listing_helpers
        joined_paths = to_sequence(
            to_paths(self._file_system.listStatus(paths))
        ).mkString("\0")
        return [path for path in joined_paths.split("\0") if path]

    @cached_property
    def _listing_helpers(self) -> tuple:
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        return file_util.stat2Paths, array_seq.unsafeWrapArray

    def _at(self, name: str):
        return self._new_path(self._path, name)
