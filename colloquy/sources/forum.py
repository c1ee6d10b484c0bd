"""The forum as a set of DataFrames.

`Forum` holds the stored tables as delivered (copies, nulls and dangling references
included) and offers the usual clean views of them.  Tables are read lazily, on first
use, so a job only touches the files it needs; everything stays a lazy Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colloquy import schema as S
from colloquy.sources import store


class Forum:
    """Stored forum tables plus change and import tables, read on demand."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Forum":
        """A forum whose tables are read from `root` (newest versions, else raw exports)."""
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Forum":
        """A forum over given DataFrames; tables not given are empty."""
        return cls(spark, root=None, frames=frames)

    def replace(self, **frames: DataFrame) -> "Forum":
        """A forum like this one with some tables replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Forum(self.spark, root=self.root, frames=merged)

    def raw(self, table: str) -> DataFrame:
        """Every row of `table` as delivered, with the declared schema."""
        if table not in self._frames:
            if self.root is not None:
                self._frames[table] = store.read_raw(self.spark, self.root, table)
            else:
                self._frames[table] = self.spark.createDataFrame([], S.ALL_SCHEMAS[table])
        df = self._frames[table]
        declared = S.ALL_SCHEMAS.get(table)
        if declared is not None and [f.name for f in df.schema.fields] != declared.names:
            df = df.select(*declared.names)
        return df

    def table(self, table: str) -> DataFrame:
        """A stored table reduced to one row per id.

        Rows that share an id are exact copies of one delivered row, so keeping any one
        of them is exact.  Rows with a null id are dropped here.
        """
        return one_per_id(self.raw(table))

    # Shorthands for the clean stored tables.
    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @property
    def follows(self) -> DataFrame:
        return self.table("question_follows")

    @property
    def likes(self) -> DataFrame:
        return self.table("question_likes")

    @property
    def replies(self) -> DataFrame:
        return self.table("replies")

    def ids(self, table: str) -> DataFrame:
        """The distinct non-null ids of a stored table, as a one-column DataFrame."""
        return self.raw(table).select("id").where("id IS NOT NULL").distinct()


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per non-null key.  Only valid where rows equal in key are exact copies.

    De-duplicating on the key alone lets Spark drop columns that no one asks for before the
    shuffle; a full-row DISTINCT would compare, and so read and move, every text.
    """
    return df.where(df[key].isNotNull()).dropDuplicates([key])
