"""Versioned forum tables on parquet.

Parquet folders cannot be updated in place, and overwriting a folder that the same
plan reads destroys the input before the write finishes.  Every write therefore
publishes a new, complete version of a table in its own folder:

    <root>/<table>/v=<N>/part-*.parquet     (Spark writes _SUCCESS last)

Readers take the highest N whose folder holds `_SUCCESS`, so a write that fails
half-way never becomes visible and older versions stay readable.  A forum that
has never been written through the store is read from its raw export,
`<root>/<table>.parquet`, which counts as version 0.

A job that changes several tables publishes them together, under one number that is new to
all of them.  `<root>/_together/v=<N>/` names that number from the start and gets its own
`_SUCCESS` last.  Until then readers pass over every version of that number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy import schema as S
from colloquy.sources import files

TOGETHER = "_together"


class SchemaMismatch(ValueError):
    """A stored file does not have the declared column names and types."""


def table_dir(root: str, table: str) -> str:
    return files.join(root, table)


def export_path(root: str, table: str) -> str:
    return files.join(root, f"{table}.parquet")


def versions(spark: SparkSession, root: str, table: str) -> list[int]:
    """Complete versions of `table` under `root`, ascending."""
    complete = lambda folder, name: files.exists(spark, files.join(folder, name, "_SUCCESS"))
    groups, found = set(files.list_names(spark, files.join(root, TOGETHER))), []
    for name in files.list_names(spark, table_dir(root, table)):
        if name.startswith("v=") and name[2:].isdigit() and complete(table_dir(root, table), name):
            if name not in groups or complete(files.join(root, TOGETHER), name):
                found.append(int(name[2:]))
    return sorted(found)


def newest_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest complete version, the raw export, or None if neither exists."""
    vs = versions(spark, root, table)
    if vs:
        return files.join(table_dir(root, table), f"v={vs[-1]}")
    raw = export_path(root, table)
    if files.exists(spark, raw):
        return raw
    return None


def check_schema(found, declared, where: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatch(f"{where}: file columns {got} differ from the declared {want}")


# Files whose schema was already checked in this process, by path and modification stamp.
_checked: dict = {}


def read_raw(spark: SparkSession, root: str, table: str, *, check: bool = True) -> DataFrame:
    """All rows of the newest version of a forum table, copies included, with the declared schema.

    The file's own schema is compared with the declared one first (a footer read, cached per file),
    so a file with other column names or types fails instead of yielding nulls.
    """
    declared = S.ALL_SCHEMAS[table]
    path = newest_path(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"no table {table!r} under {root}")
    if check:
        key = (path, files.signature(spark, path))
        if _checked.get(key) != declared:
            check_schema(spark.read.parquet(path).schema, declared, path)
            _checked[key] = declared
    return spark.read.schema(declared).parquet(path)


def next_version(spark: SparkSession, root: str, table: str) -> int:
    """One more than the highest version folder, complete or not, so that a half-written
    version never stands in the way.

    The numbers of the table's logs count as used, too, and so do those of tables published
    together.  What a stopped run left behind can therefore never meet a version that another
    job publishes later.
    """
    names = [n for t in (table, TOGETHER, *S.logs_of(table)) for n in files.list_names(spark, table_dir(root, t))]
    return max((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), default=0) + 1


@contextmanager
def together(spark: SparkSession, root: str, tables: Iterable[str]) -> Iterator[int]:
    """A version number for several tables.  What is published under it inside the block
    becomes visible at once when the block ends, and never if it fails."""
    number = max(next_version(spark, root, t) for t in tables)
    group = files.join(root, TOGETHER, f"v={number}")
    files.make_folder(spark, group)
    yield number
    files.create_empty(spark, files.join(group, "_SUCCESS"))


def publish(df: DataFrame, root: str, table: str, version: int | None = None) -> str:
    """Write `df` as a new version of `table` and return its path.

    The version folder is new, so the write never touches data the plan may still be
    reading.  Spark's `_SUCCESS` marker, written after all parts, makes it visible.
    """
    spark = df.sparkSession
    declared = S.ALL_SCHEMAS.get(table)
    if declared is not None:
        df = df.select([F.col(f.name).cast(f.dataType) for f in declared.fields])
    n = next_version(spark, root, table) if version is None else version
    path = files.join(table_dir(root, table), f"v={n}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_side_table(df: DataFrame, root: str, name: str) -> str:
    """Write a report, quarantine or log table next to the forum, as a new version."""
    spark = df.sparkSession
    n = next_version(spark, root, name)
    path = files.join(table_dir(root, name), f"v={n}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_side(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest version of a report, quarantine or log table."""
    path = newest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no table {name!r} under {root}")
    return spark.read.parquet(path)
