"""Small-file I/O and directory listing on any file system Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Append path segments to `base_dir`, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape wildcard characters in `path`, since Spark treats paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def split_root(uri: str) -> tuple[str, str]:
    """Split an absolute URI into its file system root, such as `hdfs://host`, and its path."""
    root = re.match(r"[^:/]+:(//[^/]*)?", uri).group()
    return root, uri[len(root) :]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, base_dir: str, pattern: str) -> list[str]:
        """List the paths under `base_dir` that match a glob pattern, sorted by name."""
        statuses = (
            self._system.globStatus(self._path(join(escape_glob(base_dir), pattern)))
            or []
        )
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self._write(self._system, path, text)

    def replace_text(self, path: str, text: str) -> None:
        """Replace a file with a single rename so that readers never see a partial write."""
        # Use the raw local file system: a checksum sidecar cannot be renamed atomically with its file.
        is_local = self._system.getUri().getScheme() == "file"
        fs = self._system.getRawFileSystem() if is_local else self._system
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self._write(fs, temp_path, text)
        if not (is_local and fs.rename(self._path(temp_path), self._path(path))):
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            file_context.rename(self._path(temp_path), self._path(path), options)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if `target` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was written by another job")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_private_folder(self, parent_dir: str, label: str) -> TemporaryFolder:
        """Create a uniquely named temporary directory under `parent_dir`."""
        path = join(parent_dir, f"{label}-{uuid.uuid4().hex}")
        return TemporaryFolder(self._system, self._path(path), path)

    def _write(self, fs, path: str, text: str) -> None:
        stream = fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder:
    """A temporary directory owned by this application, the only kind the library deletes.

    It is deleted when `remove` is called or, at the latest, when the application exits.
    """

    def __init__(self, fs, hadoop_path, path: str) -> None:
        self.path = path
        self._system = fs
        self._location = hadoop_path
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
