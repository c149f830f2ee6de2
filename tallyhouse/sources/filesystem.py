"""File listing and marker file utilities built on Spark's Hadoop FileSystem."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List non-hidden files at a file or folder path, non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    files = (
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return sorted(file for file in files if not file.name.startswith(("_", ".")))


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in ``folder`` that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(size))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_marker(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a temporary folder that is deleted when the application exits. It must not already exist."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a temporary folder that is deleted when the context exits. It must not already exist."""
    path = make_temporary_folder(spark, parent, name)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
