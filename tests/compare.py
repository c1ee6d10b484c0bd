"""Comparing a Spark result with rows computed another way (DuckDB SQL, brute force)."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pandas as pd

FORUM_TABLES = (
    "users", "questions", "question_follows", "question_likes", "replies",
    "user_changes", "question_changes", "reply_changes", "question_imports", "like_imports",
    "like_times", "follow_times", "reply_times",
)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FORUM_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, date):
        return _norm(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    rows = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered_by: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, f"columns {list(expected.columns)} != {columns}"
    g, e = normalized(got, columns), normalized(expected, columns)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"row {a} != expected {b}"
