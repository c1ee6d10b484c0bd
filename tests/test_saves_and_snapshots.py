"""Batch saves, id assignment, imports and clean snapshots, checked against plain
Python statements of the same rules."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from colloquy import schema as S
from colloquy.functions.numbering import number_rows
from colloquy.sources import store
from tests.compare import duckdb_rows
from tests.conftest import data_dir

FOLDERS = [os.path.join(data_dir(), "sf0.01"), os.path.join(data_dir(), "odd")]


def _clean(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    return int(v) if isinstance(v, float) else v


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 2000).select((F.col("id") * 7 + 3).alias("seq"))
    one = {r.seq: r.n for r in number_rows(rows.coalesce(1), ["seq"], "n", 40).collect()}
    many = {r.seq: r.n for r in number_rows(rows.repartition(13), ["seq"], "n", 40, partitions=5).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(41, 2041))
    assert one[3] == 41


def brute_clean(folder):
    t = {name: pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates() for name in S.STORED_TABLES}
    t = {k: v[v.id.notna()] for k, v in t.items()}
    users = t["users"]
    users = users[users.fname.notna() & users.lname.notna()]
    uids = set(users.id)
    qs = t["questions"]
    qs = qs[qs.title.notna() & qs.body.notna()]
    qids = set(qs.id)
    kept = {"users": set(users.id), "questions": qids}
    for name in ("question_follows", "question_likes"):
        df = t[name]
        ok = df.question_id.isin(qids) & df.user_id.isin(uids)
        kept[name] = set(df[ok].id)
    r = t["replies"]
    valid = r[r.question_id.isin(qids) & r.user_id.isin(uids) & r.body.notna()]
    alive = set(valid.id)
    parent = dict(zip(valid.id, valid.parent_reply))
    changed = True
    while changed:
        changed = False
        for rid in list(alive):
            p = parent[rid]
            if p is not None and p == p and p not in alive:
                alive.discard(rid)
                changed = True
    kept["replies"] = alive
    return {(name, int(i)) for name, ids in kept.items() for i in ids}
