"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import batched
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's default for `spark.sql.files.openCostInBytes`. Smaller files are not split.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_CONCURRENT_MOVES = 16


class HadoopFiles:
    """Inspects, moves and writes individual files through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require_unicode_names(self, path: str) -> None:
        """Raise OSError if `path` is local and the JVM's locale does not use UTF-8 for file names."""
        if (
            self.qualify(path).startswith("file:")
            and self._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        ):
            raise OSError(
                f"cannot name all places under {path}; start Spark in a UTF-8 locale, as with LC_ALL=C.UTF-8"
            )

    def can_occupy(self, parquet_path: str, n_tasks: int) -> bool:
        """Check whether a Parquet path has enough input splits for `n_tasks` tasks, listing only as much as needed."""
        fs, hadoop_path = self._locate(parquet_path)
        entries = fs.listStatusIterator(hadoop_path)
        n_splits = 0
        while n_splits < n_tasks and entries.hasNext():
            entry = entries.next()
            n_splits += n_tasks if entry.isDirectory() else self._count_readers(entry)
        return n_splits >= n_tasks

    def _count_readers(self, file_status: JavaObject) -> int:
        """Estimate a file's read parallelism: one task per row group, capped by the splits its size allows."""
        n_splits = math.ceil(file_status.getLen() / _MIN_SPLIT_BYTES)
        if n_splits <= 1:
            return n_splits
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(self._settings, file_status.getPath())
        ) as reader:
            return min(n_splits, reader.getRowGroups().size())

    def matching(self, folder: str, prefix: str) -> list[str]:
        """List the paths in `folder` whose names start with `prefix`."""
        fs, hadoop_path = self._locate(folder)
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return [f"{folder}/{name}" for name in names if name.startswith(prefix)]

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file. The write is atomic if the file does not already exist."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))
        self.publish_file(temp_path, path)

    def publish_file(self, temp_path: str, path: str) -> None:
        """Move a completed temporary file to its final path, overwriting any existing file."""
        fs, source = self._locate(temp_path)
        target = self._path(path)
        if not fs.exists(target):
            self.move(temp_path, path)
        elif fs.getFileStatus(target).isDirectory():
            raise IsADirectoryError(path)
        else:
            self._jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, source, fs, target, True, self._settings
            )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, relative_paths: Iterable[str], source: str, target: str) -> None:
        """Move the relative paths from `source` to `target` concurrently, skipping any that do not exist."""

        def move_if_exists(relative_path: str) -> None:
            if self.exists(f"{source}/{relative_path}"):
                self.move(f"{source}/{relative_path}", f"{target}/{relative_path}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            for batch in batched(relative_paths, 64 * _MAX_CONCURRENT_MOVES):
                list(pool.map(move_if_exists, batch))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique directory path under `parent` that is ignored by scans and deleted on exit."""
        path = f"{parent}/_temporary-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)
