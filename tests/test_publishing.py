"""Saves and imports reach the stored tables once, whatever is run again or stopped midway."""

import pytest
from colloquy.sources import store
from colloquy.sources.forum import Forum
from colloquy.streaming import saves

SAVES = "seq long, batch_id long, changed_at timestamp, id long, fname string, lname string"


def write(spark, root, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{table}.parquet")


def save(seq, batch, user, fname):
    return (seq, batch, None, user, fname, "L")


@pytest.fixture()
def forum(spark, tmp_path):
    root = str(tmp_path / "in")
    write(spark, root, "users", [(1, "Ann", "L"), (1, "Ann", "L"), (2, "Bo", "L")], "id long, fname string, lname string")
    write(spark, root, "questions", [(7, "T", "B", 1)], "id long, title string, body string, user_id long")
    write(spark, root, "question_imports", [("New", "B", "Bo"), ("New", "B", "Bo"), (None, "B", "Bo")],
          "title string, body string, author_fname string")
    return Forum.load(spark, root)


def with_saves(spark, forum, rows):
    return forum.replace(user_changes=spark.createDataFrame(rows, SAVES))


def names(df):
    return sorted((r.id, r.fname) for r in df.collect())


QUESTION_SAVES = "seq long, batch_id long, changed_at timestamp, id long, title string, body string, user_id long"


def test_saves_in_small_files_are_staged_together(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/user_changes.parquet").repartition(6).write.parquet(str(tmp_path / "in" / "user_changes.parquet"))
    saves.run_user_saves(spark, sf0001, str(tmp_path / "in"), str(tmp_path / "work"))
    staged = tmp_path / "work" / "forum" / "_staged_user_changes"
    assert [p.name for p in staged.iterdir() if p.name.startswith("epoch=")] == ["epoch=0"]
