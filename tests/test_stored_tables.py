"""Tables that are missing, half-written, stored in several files or published as versions."""

import pytest

from colloquy.operators import communities
from colloquy.sources import store
from colloquy.sources.forum import Forum
from colloquy.streaming import counts

LIKES = [(1, 5, 7), (1, 5, 7), (2, 5, 8), (3, 6, None), (4, None, 7)]


@pytest.mark.parametrize("kind", ["one file", "several files", "version"])
def test_streams_read_every_form_of_a_table(spark, tmp_path, kind):
    likes = spark.createDataFrame(LIKES, "id long, question_id long, user_id long")
    root = tmp_path / "forum"
    if kind == "version":
        store.publish(likes, str(root), "question_likes")
    elif kind == "several files":
        likes.repartition(3).write.parquet(str(root / "question_likes.parquet"))
    else:
        root.mkdir()
        likes.toPandas().astype("Int64").to_parquet(root / "question_likes.parquet")
    found = counts.run_link_counts(spark, str(root), "question_likes", str(tmp_path / "work")).collect()
    assert sorted(map(tuple, found)) == [(5, 2, 2), (6, 0, 0)]


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Forum.load(spark, str(tmp_path)).users


def test_publishing_passes_a_half_written_version(spark, tmp_path):
    users = spark.createDataFrame([(1, "A", "B")], "id long, fname string, lname string")
    (tmp_path / "users" / "v=1").mkdir(parents=True)
    assert store.publish(users, str(tmp_path), "users").endswith("v=2")
    assert store.read_raw(spark, str(tmp_path), "users").count() == 1


def test_components_of_large_ids(spark):
    a, b, q = 2**60 + 1, 2**60 + 3, 2**60 + 5
    forum = Forum.from_frames(
        spark,
        users=spark.createDataFrame([(a, "x", "y"), (b, "x", "y")], "id long, fname string, lname string"),
        questions=spark.createDataFrame([(q, "t", "b", a)], "id long, title string, body string, user_id long"),
        question_likes=spark.createDataFrame([(1, q, b)], "id long, question_id long, user_id long"),
    )
    assert {tuple(r) for r in communities.engagement_components(forum).collect()} == {(a, a, 2), (b, a, 2)}


def test_unused_text_is_not_read(spark, sf0001):
    replies = Forum.load(spark, sf0001).replies.groupBy("question_id").count()
    scan = replies._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]
    assert "question_id" in scan and "body" not in scan
