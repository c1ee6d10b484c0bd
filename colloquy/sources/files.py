"""Small file-system helpers that go through Hadoop's FileSystem, so the same code
works on a local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a file or folder, to tell when it has changed."""
    fs, p = _fs_and_path(spark, path)
    status = fs.getFileStatus(p)
    return int(status.getModificationTime()), int(status.getLen())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, which must not exist yet."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
