"""Entry points: one function per job, each taking a SparkSession and the folder that
holds the forum's tables (`<root>/<table>.parquet` exports and/or versioned tables
written by this package), and returning the job's result as a DataFrame.

Parameters take their documented defaults: keyed lookups run for every key, and
leaderboards for the top ten.  Call the operators in `colloquy.operators` directly
for other keys or sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colloquy.operators import (
    activity, communities, engagement, forecast, influence, integrity, lookups, names, pages, recommend, relations, rings,
    search, similarity, sketches, threads, trends, visits,
)
from colloquy.plans import accounts, changes, publish, refresh, snapshot
from colloquy.session import scratch_path
from colloquy.streaming import activity as hourly
from colloquy.streaming import counts, leaderboard, saves
from colloquy.sources.forum import Forum


def _forum(spark: SparkSession, root: str) -> Forum:
    return Forum.load(spark, root)


# --- engagement ---

def num_likes(spark: SparkSession, root: str) -> DataFrame:
    return engagement.num_likes(_forum(spark, root))


def num_follows(spark: SparkSession, root: str) -> DataFrame:
    return engagement.num_follows(_forum(spark, root))


def num_replies(spark: SparkSession, root: str) -> DataFrame:
    return engagement.num_replies(_forum(spark, root))


def average_karma(spark: SparkSession, root: str) -> DataFrame:
    return engagement.average_karma(_forum(spark, root))


def most_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.most_liked_questions(_forum(spark, root), 10)


def most_followed_questions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.most_followed_questions(_forum(spark, root), 10)


def most_replied_questions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.most_replied_questions(_forum(spark, root), 10)


def karma_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return engagement.karma_leaderboard(_forum(spark, root), 10)


def top_repliers(spark: SparkSession, root: str) -> DataFrame:
    return engagement.top_repliers(_forum(spark, root), 10)


def question_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return engagement.question_engagement_summary(_forum(spark, root))


def user_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_engagement_summary(_forum(spark, root))


def like_follow_overlap(spark: SparkSession, root: str) -> DataFrame:
    return engagement.like_follow_overlap(_forum(spark, root))


# --- lookups (every key) ---

def users_by_id(spark: SparkSession, root: str) -> DataFrame:
    return lookups.users_by_id(_forum(spark, root))


def users_by_name(spark: SparkSession, root: str) -> DataFrame:
    return lookups.users_by_name(_forum(spark, root))


def questions_by_id(spark: SparkSession, root: str) -> DataFrame:
    return lookups.questions_by_id(_forum(spark, root))


def questions_by_author(spark: SparkSession, root: str) -> DataFrame:
    return lookups.questions_by_author(_forum(spark, root))


def replies_by_user(spark: SparkSession, root: str) -> DataFrame:
    return lookups.replies_by_user(_forum(spark, root))


def replies_by_question(spark: SparkSession, root: str) -> DataFrame:
    return lookups.replies_by_question(_forum(spark, root))


def replies_by_id(spark: SparkSession, root: str) -> DataFrame:
    return lookups.replies_by_id(_forum(spark, root))


def child_replies(spark: SparkSession, root: str) -> DataFrame:
    return lookups.child_replies(_forum(spark, root))


def follows_by_id(spark: SparkSession, root: str) -> DataFrame:
    return lookups.follows_by_id(_forum(spark, root))


def likes_by_id(spark: SparkSession, root: str) -> DataFrame:
    return lookups.likes_by_id(_forum(spark, root))


# --- relationship joins (every key) ---

def followers(spark: SparkSession, root: str) -> DataFrame:
    return relations.followers(_forum(spark, root))


def followed_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.followed_questions(_forum(spark, root))


def likers(spark: SparkSession, root: str) -> DataFrame:
    return relations.likers(_forum(spark, root))


def liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.liked_questions(_forum(spark, root))


def question_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_author(_forum(spark, root))


def reply_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_author(_forum(spark, root))


def reply_question(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_question(_forum(spark, root))


def parent_reply(spark: SparkSession, root: str) -> DataFrame:
    return relations.parent_reply(_forum(spark, root))


# --- integrity and data quality ---

def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.primary_key_violations(_forum(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.not_null_violations(_forum(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.foreign_key_violations(_forum(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return publish.write_integrity_report(_forum(spark, root), scratch_path(spark, "integrity_report"))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return integrity.repeated_deliveries(_forum(spark, root))


def long_text_values(spark: SparkSession, root: str) -> DataFrame:
    return integrity.long_text_values(_forum(spark, root))


def repeated_links(spark: SparkSession, root: str) -> DataFrame:
    return integrity.repeated_links(_forum(spark, root))


# --- natural keys ---

def shared_names(spark: SparkSession, root: str) -> DataFrame:
    return names.shared_names(_forum(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return names.name_variants(_forum(spark, root))


def repeated_titles(spark: SparkSession, root: str) -> DataFrame:
    return names.repeated_titles(_forum(spark, root))


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    return names.resolve_keys(_forum(spark, root))


# --- activity ---

def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.inactive_users(_forum(spark, root))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    return activity.unanswered_questions(_forum(spark, root))


def questions_without_engagement(spark: SparkSession, root: str) -> DataFrame:
    return activity.questions_without_engagement(_forum(spark, root))


def user_activity_rank(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity_rank(_forum(spark, root))


def self_likes(spark: SparkSession, root: str) -> DataFrame:
    return activity.self_likes(_forum(spark, root))


def followed_reply_feed(spark: SparkSession, root: str) -> DataFrame:
    return activity.followed_reply_feed(_forum(spark, root))


def cross_question_replies(spark: SparkSession, root: str) -> DataFrame:
    return activity.cross_question_replies(_forum(spark, root))


def reply_interactions(spark: SparkSession, root: str) -> DataFrame:
    return activity.reply_interactions(_forum(spark, root))


def author_reach(spark: SparkSession, root: str) -> DataFrame:
    return activity.author_reach(_forum(spark, root))


# --- reply threads and communities ---

def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_thread_roots(_forum(spark, root))


def reply_cycles(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_cycles(_forum(spark, root))


def reply_descendants(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_descendants(_forum(spark, root))


def thread_depth_stats(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_depth_stats(_forum(spark, root))


def engagement_components(spark: SparkSession, root: str) -> DataFrame:
    return communities.engagement_components(_forum(spark, root))


# --- change tables ---

def latest_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.latest_changes(_forum(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_changes(_forum(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return changes.assign_ids(_forum(spark, root))


def insert_rows(spark: SparkSession, root: str) -> DataFrame:
    return changes.insert_rows(_forum(spark, root))


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    return changes.update_rows(_forum(spark, root))


def apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    return publish.apply_saves(_forum(spark, root), scratch_path(spark, "apply_user_changes"), "user_changes")


def apply_question_changes(spark: SparkSession, root: str) -> DataFrame:
    return publish.apply_saves(_forum(spark, root), scratch_path(spark, "apply_question_changes"), "question_changes")


def apply_reply_changes(spark: SparkSession, root: str) -> DataFrame:
    return publish.apply_saves(_forum(spark, root), scratch_path(spark, "apply_reply_changes"), "reply_changes")


def rejected_change_batches(spark: SparkSession, root: str) -> DataFrame:
    return changes.rejected_change_batches(_forum(spark, root))


# --- imports, snapshots and exports ---
# Jobs that publish tables write under a fresh folder in the session's shared
# checkpoint folder and return what they read back; the operators in
# colloquy.plans take the output folder as an argument.

def import_questions(spark: SparkSession, root: str) -> DataFrame:
    return publish.load_import(_forum(spark, root), scratch_path(spark, "import_questions"), "question_imports")


def import_likes(spark: SparkSession, root: str) -> DataFrame:
    return publish.load_import(_forum(spark, root), scratch_path(spark, "import_likes"), "like_imports")


def close_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.close_accounts(_forum(spark, root), scratch_path(spark, "close_accounts"), [1, 2, 3])


def clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.publish_clean_snapshot(_forum(spark, root), scratch_path(spark, "clean_snapshot"))


def reply_feed_export(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.publish_reply_feed(_forum(spark, root), scratch_path(spark, "reply_feed"))


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.reset_tables(spark, root, scratch_path(spark, "reset_tables"))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.read_table(spark, root, "users")


# --- approximate answers ---

def approx_distinct_likers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_likers(_forum(spark, root))


def approx_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_engaged_users(_forum(spark, root))


def approx_like_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_like_quantiles(_forum(spark, root))


def approx_most_liked(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_most_liked(_forum(spark, root), 10)


# --- streams (run over everything available, then report the final state) ---

def stream_like_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts.run_link_counts(spark, root, "question_likes", scratch_path(spark, "stream_like_counts"))


def stream_follow_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts.run_link_counts(spark, root, "question_follows", scratch_path(spark, "stream_follow_counts"))


def stream_most_liked(spark: SparkSession, root: str) -> DataFrame:
    questions = _forum(spark, root).questions
    return leaderboard.run_most_liked(spark, root, questions, scratch_path(spark, "stream_most_liked"))


def stream_apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    return saves.run_user_saves(spark, root, root, scratch_path(spark, "stream_apply_user_changes"))


# --- activity over time ---

def question_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    return trends.question_activity_by_day(_forum(spark, root))


def trending_questions(spark: SparkSession, root: str) -> DataFrame:
    return trends.trending_questions(_forum(spark, root), 10)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return trends.user_retention(_forum(spark, root))


def weekly_digest(spark: SparkSession, root: str) -> DataFrame:
    return visits.weekly_digest(_forum(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.user_sessions(_forum(spark, root))


def return_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.return_forecast(_forum(spark, root))


def stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return hourly.run_hourly_activity(spark, root, scratch_path(spark, "stream_hourly_activity"))


# --- experts, circles and cores ---

def expert_rank(spark: SparkSession, root: str) -> DataFrame:
    return influence.expert_rank(_forum(spark, root))


def reply_triangles(spark: SparkSession, root: str) -> DataFrame:
    return influence.reply_triangles(_forum(spark, root))


def engagement_cores(spark: SparkSession, root: str) -> DataFrame:
    return influence.engagement_cores(_forum(spark, root))


# --- reading and searching ---

def thread_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.thread_pages(_forum(spark, root))


def search_index(spark: SparkSession, root: str) -> DataFrame:
    return search.publish_search_index(_forum(spark, root), scratch_path(spark, "search_index"))


def search_questions(spark: SparkSession, root: str) -> DataFrame:
    return search.search_imported_titles(_forum(spark, root), scratch_path(spark, "search_questions"))


def question_history(spark: SparkSession, root: str) -> DataFrame:
    return changes.question_history(_forum(spark, root))


# --- overlap between liked sets ---

def co_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return similarity.co_liked_questions(_forum(spark, root), 5)


def similar_users(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_users(_forum(spark, root), 5)


def voting_rings(spark: SparkSession, root: str) -> DataFrame:
    return rings.voting_rings(_forum(spark, root))


# --- recommendations and the scheduled refresh ---

def question_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.question_recommendations(_forum(spark, root), 10)


def forum_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.forum_refresh(spark, root, scratch_path(spark, "forum_refresh"))
