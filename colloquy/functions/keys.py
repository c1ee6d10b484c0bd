"""Restricting a table to requested keys.

Every lookup and relationship operator takes `keys` in one of four forms, and all of
them compile to a plan that reads the table once:

* omitted (None): every row whose key column is non-null;
* one value: `col == value`, pushed down to the parquet scan;
* a list of values: `col IN (...)`, also pushed down.  Nulls in the list match nothing;
* a DataFrame whose first column holds the keys: a left semi join, for key sets too big
  to inline in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCALARS = (int, str)


def _check_scalar(value) -> None:
    if isinstance(value, bool) or not isinstance(value, _SCALARS):
        raise TypeError(f"key {value!r} has type {type(value).__name__}; expected int or str")


def pick(df: DataFrame, column: str, keys=None) -> DataFrame:
    """Rows of `df` whose `column` matches `keys` (see the module docstring)."""
    c = F.col(column)
    if keys is None:
        return df.where(c.isNotNull())
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        wanted = keys.select(F.col(first).alias(column)).where(F.col(column).isNotNull())
        return df.join(wanted, on=column, how="left_semi")
    if isinstance(keys, _SCALARS) and not isinstance(keys, bool):
        return df.where(c == F.lit(keys))
    if isinstance(keys, Iterable) and not isinstance(keys, (str, bytes)):
        values = [k for k in keys if k is not None]
        for v in values:
            _check_scalar(v)
        if not values:
            return df.limit(0)
        return df.where(c.isin(sorted(set(values))))
    raise TypeError(f"unsupported keys of type {type(keys).__name__}")


def key_frame(spark, keys, name: str, dtype: T.DataType = T.LongType()) -> DataFrame:
    """The distinct non-null requested keys as a one-column DataFrame named `name`.

    Used where every requested key gets a row, known or not (counts with zero).
    """
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        return keys.select(F.col(first).cast(dtype).alias(name)).where(F.col(name).isNotNull()).distinct()
    if isinstance(keys, _SCALARS) and not isinstance(keys, bool):
        keys = [keys]
    values = sorted({k for k in keys if k is not None})
    for v in values:
        _check_scalar(v)
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)
