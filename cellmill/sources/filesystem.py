"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata returned by `list_files`. `modified_at` is in milliseconds."""

    relative_path: str
    uri: str
    n_bytes: int
    modified_at: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for readers that don't know Spark's default file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _walk_files(fs, root) -> Iterator:
    if fs.getUri().getScheme() != "file":
        file_iterator = fs.listFiles(root, True)
        while file_iterator.hasNext():
            yield file_iterator.next()
        return
    # On the local file system, `listFiles` may spawn a process per file to read its permissions.
    pending_folders = [root]
    while pending_folders:
        for status in fs.listStatus(pending_folders.pop()):
            if status.isDirectory():
                pending_folders.append(status.getPath())
            else:
                yield status


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """Recursively list all files in a folder, including those that Spark's readers treat as hidden."""
    fs, root = _resolve_path(spark, folder)
    prefix_length = len(fs.makeQualified(root).toString()) + 1
    files = []
    for status in _walk_files(fs, root):
        path = status.getPath()
        size_and_mtime = (status.getLen(), status.getModificationTime())
        files.append(
            FileInfo(
                path.toString()[prefix_length:],
                path.toUri().toASCIIString(),
                *size_and_mtime,
            )
        )
    return files


def find(
    spark: SparkSession, folder: str, pattern: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, glob_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob_path) or []
    return sorted(
        match.getPath().toString()
        for match in matches
        if not only_folders or match.isDirectory()
    )


def parse_partition_value(path: str, column: str) -> str:
    """Return the decoded value of the last `column=value` segment of a path."""
    return unquote(path.rpartition(f"/{column}=")[2].partition("/")[0])


def new_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next unused `folder`/version=N path, to supersede earlier versions without overwriting them."""
    versions = [
        int(parse_partition_value(path, "version"))
        for path in find(spark, folder, "version=*")
    ]
    return f"{folder}/version={max(versions, default=0) + 1}"


def list_complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the version paths under `folder` that have a `_SUCCESS` marker, oldest first."""
    complete_paths = [
        path.removesuffix("/_SUCCESS")
        for path in find(spark, folder, "version=*/_SUCCESS")
    ]
    return sorted(
        complete_paths, key=lambda path: int(parse_partition_value(path, "version"))
    )


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return next(reversed(list_complete_versions(spark, folder)), None)


def append_in_place(spark: SparkSession, parts: list[str]) -> bool:
    """Concatenate staged files onto the first without copying. Return False if the file system does not support it."""
    (fs, target), remaining = _resolve_path(spark, parts[0]), [
        _resolve_path(spark, part)[1] for part in parts[1:]
    ]
    sources = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(remaining)
    )
    sources[:] = remaining
    try:
        fs.concat(target, sources)
    except UnsupportedOperationException:
        return False
    return True


def publish_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Publish one or more (staged, target) pairs on the same file system, with fewer calls per file than `publish`."""
    (fs, _), path_class = _resolve_path(spark, moves[0][0]), getattr(
        spark._jvm, "org.apache.hadoop.fs.Path"
    )
    for folder in {target.rpartition("/")[0] for _, target in moves}:
        fs.mkdirs(path_class(folder))
    for staged, target in moves:
        if fs.exists(destination := path_class(target)) or not fs.rename(
            path_class(staged), destination
        ):
            publish(spark, staged, target)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a staged file to its target path, overwriting any existing file."""
    fs, source = _resolve_path(spark, staged)
    _, destination = _resolve_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.exists(destination) and fs.rename(source, destination):
        return
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # Only `LocalFileSystem.rename` avoids applying the old file's checksum to a new file that has none.
        local_fs = hadoop_fs.LocalFileSystem()
        local_fs.initialize(fs.getUri(), fs.getConf())
        if local_fs.rename(source, destination):
            return
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, destination, options
    )


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the process exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the `with` block exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
