"""File access on shared storage, using Hadoop on the driver and Arrow inside tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from rollgap.runtime import iter_arrow_rows, get_parallelism

_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)


class HadoopFolder:
    """A directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def create(self, name: str = "") -> None:
        """Create this directory, or the named subdirectory, if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or the named subdirectory, or ``[]`` if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )

    def stamp(self, name: str = "") -> tuple[int, int] | None:
        """Return a path's modification time and total size for change detection, or None if it is missing."""
        if not self.exists(name):
            return None
        child = self._child(name)
        return (
            self._fs.getFileStatus(child).getModificationTime(),
            self._fs.getContentSummary(child).getLength(),
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    remote_match = re.fullmatch(r"(?!file:)([\w+.-]+://[^/]*)(/.*)", path)
    if remote_match is None:
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    filesystem, root = arrow_fs.FileSystem.from_uri(
        re.sub(r"^s3a:", "s3:", remote_match[1])
    )
    return filesystem, root.rstrip("/") + remote_match[2]


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access from within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def list_file_names(folder: str) -> list[str]:
    """List a directory's entry names from within a task, returning ``[]`` if it is missing."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return [
        info.base_name
        for info in filesystem.get_file_info(
            arrow_fs.FileSelector(fs_path, allow_not_found=True)
        )
    ]


def _entries(root: str, subdir: str, recursive: bool) -> pa.Table:
    """List the entries in ``subdir`` under ``root``. Directories have a null size."""
    filesystem, fs_path = _resolve_filesystem(root)
    infos = filesystem.get_file_info(
        arrow_fs.FileSelector(posixpath.join(fs_path, subdir), recursive=recursive)
    )
    names = [posixpath.relpath(info.path, fs_path) for info in infos]
    paths = [f"{root}/{name}" for name in names]
    return pa.table(
        [
            names,
            paths,
            [info.size for info in infos],
            [info.mtime_ns for info in infos],
        ],
        schema=_LISTING_SCHEMA,
    )


def get_file_sizes(folder: str) -> dict[str, int]:
    """Return the size of every file under an existing directory, keyed by relative path. Needs no Spark session."""
    files = _entries(folder, "", recursive=True).select(["name", "size"]).drop_null()
    return dict(zip(*files.to_pydict().values()))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``name``, full ``path``, ``size`` and ``modified`` time of all files under a directory.

    The directory must exist. Unlike Spark's own listing, this includes names that start with ``_`` or ``.``.
    Subdirectories are listed in parallel on the executors.
    """
    root = HadoopFolder(spark, folder).path
    top_level = _entries(root, "", recursive=False)
    entries_df = spark.createDataFrame(top_level)
    if not top_level["size"].null_count:
        return entries_df

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_arrow_rows(batches):
            yield from _entries(root, row["name"], recursive=True).to_batches()

    subdirs_df = entries_df.filter("size IS NULL").repartition(
        min(top_level["size"].null_count, get_parallelism(spark)), "name"
    )
    return entries_df.union(
        subdirs_df.mapInArrow(list_recursively, entries_df.schema)
    ).filter("size IS NOT NULL")


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file from within a task via a temporary file, so a failed attempt leaves no partial file at ``path``."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, fs_path)


class StagingDir:
    """A unique staging directory next to ``target``. Tasks write uncommitted output to its subdirectories."""

    def __init__(self, target: str):
        self._target = target
        self.path = posixpath.join(
            posixpath.dirname(target), f".drafts-{uuid.uuid4().hex}"
        )

    def commit(self, files: Iterable[tuple[str, str]]) -> None:
        """Commit the given ``(subdirectory, name)`` files to the target, with one atomic rename where supported."""
        filesystem, staging_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(commit_dir := f"{staging_dir}/whole")
        target = _resolve_filesystem(self._target)[1]
        can_rename_dirs = filesystem.type_name in ("local", "hdfs")
        for subdir, name in files:
            filesystem.move(
                f"{staging_dir}/{subdir}/{name}",
                f"{commit_dir if can_rename_dirs else target}/{name}",
            )
        if can_rename_dirs:
            filesystem.move(commit_dir, target)
        self.discard()

    def discard(self) -> None:
        """Delete the staging directory on a best-effort basis, since a zombie task may still be writing to it."""
        filesystem, staging_dir = _resolve_filesystem(self.path)
        with suppress(OSError):
            filesystem.delete_dir(staging_dir)
