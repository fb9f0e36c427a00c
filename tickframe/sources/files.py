"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List this folder or a subfolder, sorted and excluding hidden entries (`.x`, `_x`)."""
        if not self._files.isDirectory(self._at(subfolder)):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def matching(self, subfolder: str, pattern: str) -> list[str]:
        """Expand a `*` glob pattern, level by level, into sorted paths relative to `subfolder`."""
        matches = [subfolder]
        for segment in pattern.split("/"):
            matches = [
                f"{parent}/{name}"
                for parent in matches
                for name in (
                    fnmatch.filter(self.names(parent), segment)
                    if "*" in segment
                    else [segment]
                )
            ]
        return [path.removeprefix(f"{subfolder}/") for path in matches]

    def stamp(self, name: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(self / temp_name, name)

    def move_in(self, source: str, name: str) -> None:
        """Move the file or folder at `source` into this folder. Fail if the target exists."""
        target = self._at(name)
        if self._files.exists(target):
            raise FileExistsError(self / name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"cannot move {source} to {self / name}")

    @contextmanager
    def staging(self) -> Iterator[StagingFolder]:
        """Yield a new hidden staging subfolder and delete it on exit."""
        name = f"_staged-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield StagingFolder(self._spark, self / name)
        finally:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class StagingFolder(HadoopFolder):
    """A folder where files are assembled before being moved to their final location."""

    def can_join(self) -> bool:
        """Check `join` support with a trial concat, as HDFS rejects it only in encryption zones."""
        probe_dir = f"_trial-{uuid.uuid4().hex}"
        for text in "ab":
            self.create_text(f"{probe_dir}/{text}", text)
        try:
            return (
                self.read_text(self.join([f"{probe_dir}/a", f"{probe_dir}/b"])) == "ab"
            )
        except (UnsupportedOperationException, IllegalArgumentException):
            return False

    def join(self, names: Sequence[str]) -> str:
        """Concatenate non-empty files in order with `FileSystem.concat`; return the output name."""
        if len(names) == 1:
            return names[0]
        # HDFS concat requires all files to be in the same directory.
        concat_dir = f"_joined-{uuid.uuid4().hex}"
        source_paths = self._spark.sparkContext._gateway.new_array(
            self._hadoop_path, len(names)
        )
        for index, name in enumerate(names):
            self.move_in(self / name, f"{concat_dir}/{index}")
            source_paths[index] = self._at(f"{concat_dir}/{index}")
        # On local disk, concat is implemented by the raw file system, not its checksum wrapper.
        local_fs_class = getattr(
            self._spark._jvm, "org.apache.hadoop.fs.LocalFileSystem"
        )
        is_local = local_fs_class._java_lang_class.isInstance(self._files)
        fs = self._files.getRawFileSystem() if is_local else self._files
        # Start with an empty target, since some file systems append to it and others overwrite it.
        target_name = f"{concat_dir}/whole"
        fs.create(self._at(target_name), False).close()
        fs.concat(self._at(target_name), source_paths)
        return target_name
