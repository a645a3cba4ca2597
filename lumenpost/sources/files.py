"""File listing and moves on the cluster's file system (HDFS, object stores, local).

Landed files are archived into a processed folder, the original removed only
once its copy exists.  These are metadata operations issued from the Spark
driver through Hadoop's ``FileSystem`` API (reached through the session's
JVM gateway), so they work for any scheme the session can read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import SparkSession

#: File operations that :meth:`FileSystem.each` has under way at once.
CONCURRENT = 16


@dataclass
class FileSystem:
    spark: SparkSession
    _opened: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @cached_property
    def _path(self):
        """Hadoop's ``Path`` class, looked up once: finding a class by name takes longer than moving a file."""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _fs(self, path: str):
        store = urlparse(path)[:2]
        if store not in self._opened:
            self._opened[store] = self._path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self._opened[store]

    def each(self, work: Callable, items: Iterable) -> list:
        """Results of ``work`` on every item, several at a time, for operations on many files."""
        with ThreadPoolExecutor(CONCURRENT) as pool:
            return list(pool.map(work, items))

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_files(self, root: str) -> list[str]:
        """Data files under ``root`` at any depth (names starting with _ or . skipped).

        Listed by Spark's file index in one scan of paths only (file contents
        are never read), instead of one gateway call per file.
        """
        if not self.exists(root):
            return []
        paths = (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(root).select("path")
        )
        return sorted(r.path for r in paths.collect())

    def copy(self, src: str, dst: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        src_fs, dst_fs = self._fs(src), self._fs(dst)
        dst_fs.mkdirs(self._path(dst).getParent())
        ok = jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, self._path(src), dst_fs, self._path(dst), False, conf)
        if not ok:
            raise OSError(f"copy failed: {src} -> {dst}")

    def set_modified(self, path: str, millis: int) -> None:
        """Set a file's modification time (file streams take new files in this order)."""
        self._fs(path).setTimes(self._path(path), int(millis), -1)

    def list_dirs(self, root: str) -> list[str]:
        """Immediate sub-folders of ``root``."""
        if not self.exists(root):
            return []
        return sorted(st.getPath().toString() for st in self._fs(root).listStatus(self._path(root)) if st.isDirectory())

    def list_entries(self, root: str) -> list[str]:
        """Files and folders directly under ``root`` (names starting with _ or . skipped)."""
        if not self.exists(root):
            return []
        paths = [st.getPath() for st in self._fs(root).listStatus(self._path(root))]
        return sorted(p.toString() for p in paths if p.getName()[0] not in "_.")

    def matches(self, pattern: str) -> bool:
        """Whether any file or folder fits the glob ``pattern``."""
        return bool(self._fs(pattern).globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Files and folders that fit the glob ``pattern``, listed without a Spark job."""
        found = self._fs(pattern).globStatus(self._path(pattern)) or []
        return sorted(self.each(lambda status: status.getPath().toString(), found))

    def count(self, pattern: str) -> int:
        """How many files and folders fit the glob ``pattern``."""
        return len(self._fs(pattern).globStatus(self._path(pattern)) or [])

    def has_files(self, root: str) -> bool:
        """Whether :meth:`list_files` would find a file; stops at the first."""
        if not self.exists(root):
            return False
        files = self._fs(root).listFiles(self._path(root), True)
        while files.hasNext():
            if files.next().getPath().getName()[0] not in "_.":
                return True
        return False

    def delete(self, path: str) -> None:
        """Delete a file, or a folder with its contents."""
        self._fs(path).delete(self._path(path), True)

    def move(self, src: str, dst: str) -> None:
        """Move a file or folder, never losing it: the original goes only once the copy exists.

        Within one file system this is a rename, so no bytes pass through the
        driver; across file systems it is copy, check, then delete.
        """
        src_fs, dst_fs, target = self._fs(src), self._fs(dst), self._path(dst)
        dst_fs.mkdirs(target.getParent())
        same = src_fs is dst_fs or src_fs.getUri().equals(dst_fs.getUri())
        if same and src_fs.rename(self._path(src), target):
            return
        self.copy(src, dst)
        if not self.exists(dst):
            raise OSError(f"archived copy missing: {dst}")
        self.delete(src)
