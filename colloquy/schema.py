"""Declared schemas of the forum tables, their required columns and references.

Every table is declared once here; reads, checks and writes are driven from these
declarations.  The forum's database declared `id` as each table's primary key,
some text columns as required, and eight references between tables.  Nothing of
that is enforced by the stored files, so the integrity jobs check it explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", L), ("fname", S), ("lname", S))
QUESTIONS = _schema(("id", L), ("title", S), ("body", S), ("user_id", L))
QUESTION_FOLLOWS = _schema(("id", L), ("question_id", L), ("user_id", L))
QUESTION_LIKES = _schema(("id", L), ("question_id", L), ("user_id", L))
REPLIES = _schema(("id", L), ("question_id", L), ("user_id", L), ("body", S), ("parent_reply", L))

STORED_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
    "replies": REPLIES,
}

# Stored tables in load order: parents before children.
STORED_TABLES = ("users", "questions", "question_follows", "question_likes", "replies")

_CHANGE_HEAD = (("seq", L), ("batch_id", L), ("changed_at", TS))
USER_CHANGES = _schema(*_CHANGE_HEAD, ("id", L), ("fname", S), ("lname", S))
QUESTION_CHANGES = _schema(*_CHANGE_HEAD, ("id", L), ("title", S), ("body", S), ("user_id", L))
REPLY_CHANGES = _schema(
    *_CHANGE_HEAD, ("id", L), ("question_id", L), ("user_id", L), ("body", S), ("parent_reply", L)
)

CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "user_changes": USER_CHANGES,
    "question_changes": QUESTION_CHANGES,
    "reply_changes": REPLY_CHANGES,
}

# Which stored table each change table saves into.
CHANGE_TARGET = {"user_changes": "users", "question_changes": "questions", "reply_changes": "replies"}

# Which stored table each import table is loaded into.
IMPORT_TARGET = {"question_imports": "questions", "like_imports": "question_likes"}

QUESTION_IMPORTS = _schema(("title", S), ("body", S), ("author_fname", S))
LIKE_IMPORTS = _schema(("question_title", S), ("user_fname", S))

IMPORT_SCHEMAS: dict[str, T.StructType] = {
    "question_imports": QUESTION_IMPORTS,
    "like_imports": LIKE_IMPORTS,
}

# When each like, follow and reply was made.
TIME_SCHEMAS: dict[str, T.StructType] = {
    name: _schema(("id", L), ("created_at", TS)) for name in ("like_times", "follow_times", "reply_times")
}

ALL_SCHEMAS: dict[str, T.StructType] = {**STORED_SCHEMAS, **CHANGE_SCHEMAS, **IMPORT_SCHEMAS, **TIME_SCHEMAS}

# Columns the forum's schema declares NOT NULL, apart from the primary key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("fname", "lname"),
    "questions": ("title", "body"),
    "question_follows": ("question_id", "user_id"),
    "question_likes": ("question_id", "user_id"),
    "replies": ("question_id", "user_id", "body"),
}

# The eight references: (child table, child column, parent table).  Parents are keyed by id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("questions", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("question_follows", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
    ("question_likes", "user_id", "users"),
    ("replies", "question_id", "questions"),
    ("replies", "user_id", "users"),
    ("replies", "parent_reply", "replies"),
)

# Text columns whose declared width (VARCHAR(255)) was never enforced.
DECLARED_TEXT_WIDTH = 255
TEXT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("users", "fname"),
    ("users", "lname"),
    ("questions", "title"),
    ("questions", "body"),
    ("replies", "body"),
)


def logs_of(table: str) -> list[str]:
    """The logs of saves and imports that went into a stored table, which share its version numbers."""
    saves = [f"{t}_batches" for t, target in CHANGE_TARGET.items() if target == table]
    return saves + [f"{t}_files" for t, target in IMPORT_TARGET.items() if target == table]


def column_names(table: str) -> list[str]:
    return [f.name for f in ALL_SCHEMAS[table].fields]
