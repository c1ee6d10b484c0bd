"""Closing accounts, against plain Python.  The forum is made up for the test."""

from __future__ import annotations

import random

import pytest

from colloquy import schema as S
from colloquy.plans import accounts
from colloquy.sources import store
from colloquy.sources.forum import Forum


def random_rows(seed):
    rng = random.Random(seed)
    user = lambda: rng.choice([1, 2, 3, 3, 4, 5, 99, None])
    return {
        "users": [(u, "f", None) for u in range(1, 6)],
        "questions": [(q, "t", "b", user()) for q in range(1, 9)],
        "question_likes": [(i, rng.choice([1, 2, 77, None]), user()) for i in range(1, 25)],
        "question_follows": [(i, rng.choice([1, 2, 77, None]), user()) for i in range(1, 25)],
        # parents may come later, be missing, or lead back to the reply
        "replies": [(r, rng.randint(1, 9), user(), "b", rng.choice([None, 500, *range(1, 41)])) for r in range(1, 41)],
    }


def closed(tables, keys):
    """The tables after closing the accounts one row at a time, and the actions taken."""
    actions, after = set(), {}
    gone = {r[0]: r[4] for r in tables["replies"] if r[2] in keys}
    for table, rows in tables.items():
        after[table] = []
        for row in rows:
            owner = {"users": row[0], "questions": row[-1]}.get(table, row[2] if len(row) > 2 else None)
            if owner in keys and table != "questions":
                actions.add((table, row[0], "deleted", None))
                continue
            if owner in keys:
                actions.add((table, row[0], "updated", None))
                row = (*row[:-1], None)
            if table == "replies" and row[4] in gone:
                parent, passed = row[4], set()
                while parent in gone and parent not in passed:
                    passed.add(parent)
                    parent = gone[parent]
                parent = None if parent in gone or parent == row[0] else parent
                actions.add((table, row[0], "updated", parent))
                row = (*row[:4], parent)
            after[table].append(row)
    return after, actions


def stored(spark, root, table):
    return sorted(map(tuple, store.read_raw(spark, root, table).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_closing_accounts(spark, tmp_path, seed):
    tables, root, keys = random_rows(seed), str(tmp_path), [3, 1, 3, None, 99, 1234]
    forum = Forum.from_frames(spark, **{t: spark.createDataFrame(rows + rows[:3], S.ALL_SCHEMAS[t]) for t, rows in tables.items()})
    after, actions = closed(tables, set(keys) - {None})
    got = [tuple(r) for r in accounts.close_accounts(forum, root, keys).collect()]
    assert len(got) == len(set(got)) and set(got) == actions
    assert {t: stored(spark, root, t) for t in tables} == {t: sorted(rows, key=str) for t, rows in after.items()}
    assert accounts.close_accounts(forum, root, spark.createDataFrame([(k,) for k in keys], "id long")).isEmpty()
    assert store.versions(spark, root, "users") == [1]


def test_a_stop_between_tables_shows_none_of_them(spark, tmp_path, monkeypatch):
    tables, root = random_rows(3), str(tmp_path)
    forum = Forum.from_frames(spark, **{t: spark.createDataFrame(rows, S.ALL_SCHEMAS[t]) for t, rows in tables.items()})
    real = store.publish

    def stop_at_users(df, root, table, version=None):
        if table == "users":
            raise RuntimeError("stopped")
        return real(df, root, table, version)

    monkeypatch.setattr(store, "publish", stop_at_users)
    with pytest.raises(RuntimeError, match="stopped"):
        accounts.close_accounts(forum, root, 3)
    assert all(store.versions(spark, root, t) == [] for t in tables)
    monkeypatch.setattr(store, "publish", real)
    assert {tuple(r) for r in accounts.close_accounts(forum, root, 3).collect()} == closed(tables, {3})[1]
    assert all(store.versions(spark, root, t) == [2] for t in tables)
