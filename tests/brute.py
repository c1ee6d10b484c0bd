"""Plain-Python statements of the batch-save rules, applied one batch at a time, used to
check the Spark plans on small inputs."""

from __future__ import annotations

import pandas as pd

COLUMNS = {
    "user_changes": ("fname", "lname"),
    "question_changes": ("title", "body", "user_id"),
    "reply_changes": ("question_id", "user_id", "body", "parent_reply"),
}


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA


def apply_batches(kind: str, stored: pd.DataFrame, saves: pd.DataFrame,
                  user_ids: set, question_ids: set):
    """Return (final rows by id, {batch_id: (first_bad_seq, bad_rows)} of rejected batches)."""
    cols = COLUMNS[kind]
    table = {int(r["id"]): tuple(None if _null(r[c]) else r[c] for c in cols)
             for _, r in stored.drop_duplicates().iterrows() if not _null(r["id"])}
    saves = saves.drop_duplicates(subset=["seq"])
    rejected = {}
    for batch_id, batch in sorted(saves.groupby("batch_id"), key=lambda kv: kv[0]):
        batch = batch.sort_values("seq")
        top = max(table) if table else 0
        n_new = int(batch["id"].isna().sum())
        after_ids = set(table) | set(range(top + 1, top + n_new + 1))
        bad = []
        for _, r in batch.iterrows():
            v = {c: (None if _null(r[c]) else r[c]) for c in cols}
            if kind == "user_changes":
                broken = v["fname"] is None or v["lname"] is None
            elif kind == "question_changes":
                broken = (v["title"] is None or v["body"] is None
                          or (v["user_id"] is not None and int(v["user_id"]) not in user_ids))
            else:
                broken = (v["question_id"] is None or v["user_id"] is None or v["body"] is None
                          or int(v["question_id"]) not in question_ids or int(v["user_id"]) not in user_ids
                          or (v["parent_reply"] is not None and int(v["parent_reply"]) not in after_ids))
            if broken:
                bad.append(int(r["seq"]))
        if bad:
            rejected[int(batch_id)] = (min(bad), len(bad))
            continue
        before = set(table)
        next_id = top
        for _, r in batch.iterrows():
            values = tuple(None if _null(r[c]) else r[c] for c in cols)
            if _null(r["id"]):
                next_id += 1
                table[next_id] = values
        last = {}
        for _, r in batch.iterrows():
            if not _null(r["id"]) and int(r["id"]) in before:
                last[int(r["id"])] = tuple(None if _null(r[c]) else r[c] for c in cols)
        table.update(last)
    return table, rejected
