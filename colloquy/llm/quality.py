"""Quality rules for training text, applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the rules
changes the cost of a run and never its result.  The order is chosen by measurement: each
rule runs on a bounded sample, and rules that reject most per second come first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of the windows in which repetition is counted.
WINDOW = 8
#: Rows on which the cost and the selectivity of rules are estimated.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A name and a condition under which a document is rejected."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules over the text and the columns of `text_statistics`."""
    text = F.col("_text")
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return [
        Rule("more than one symbol in ten words", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("words too short or too long", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("half of the lines repeat", F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n"))),
        Rule("fewer than half of the characters are letters", letters * 2 < F.col("word_chars")),
        Rule("more capitals than other letters", capitals * 2 > letters),
        Rule("more exclamation marks than half the words", F.length(F.regexp_replace(text, "[^!]+", "")) * 2 > F.col("n_words")),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to (doc_id, text).

    Words end at ASCII white space.  n_dup_lines counts lines with a word that equal an
    earlier line of the text; n_repeat_words counts the words inside windows of WINDOW
    words that stand in the text twice or more.  The text, null read as empty, stays in
    `_text` for the rules, and the whole row in `_row`.
    """
    words, grams, places = F.col("_words"), F.col("_grams"), F.col("_places")
    long = lambda c: c.cast("long")
    trimmed = F.btrim("_text", F.lit(WHITE))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    hashed = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    ordered = F.array_sort(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    twice = F.filter(places, lambda p, i: (F.get(places, i - 1)["gram"] == p["gram"]) | F.coalesce(F.get(places, i + 1)["gram"] == p["gram"], F.lit(False)))
    covered = F.aggregate(
        F.array_sort(F.transform("_twice", lambda p: p["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, at: F.struct((at + WINDOW).alias("end"), (seen["n"] + F.least(F.lit(WINDOW), at + WINDOW - seen["end"])).alias("n")),
        lambda seen: seen["n"],
    )
    return (
        docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
        .withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": long(F.size(words)),
            "word_chars": long(F.length(F.array_join(words, ""))),
            "n_symbols": long(F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))),
            "n_dup_lines": long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
            "_grams": F.when(F.size(words) > WINDOW, hashed),
        })
        # Few texts repeat a window; only those are sorted.
        .withColumn("_places", F.when(F.size(F.array_distinct(grams)) < F.size(grams), ordered))
        .withColumn("_twice", F.when(places.isNotNull(), twice))
        .withColumn("n_repeat_words", long(F.coalesce(covered, F.lit(0))))
        .drop("_words", "_lines", "_grams", "_places", "_twice")
    )


def order_rules(measured: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on the first `rows` rows of `measured`."""
    sample = measured.limit(rows).persist()
    try:
        sample.count()

        def worth(rule: Rule) -> float:
            share, took = 0.0, float("inf")
            for _ in range(2):  # the first run also compiles the rule
                began = time.perf_counter()
                share = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
                took = min(took, time.perf_counter() - began)
            return share / took

        return sorted(rules, key=worth, reverse=True)
    finally:
        sample.unpersist()


def _judged(docs: DataFrame, rules: list[Rule] | None, min_words: int, max_repeated: int) -> DataFrame:
    measured = text_statistics(docs)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    ordered = order_rules(measured, default_rules() if rules is None else rules)
    rejected = reduce(lambda cascade, rule: cascade | F.coalesce(rule.rejects, F.lit(False)), ordered, failed)
    return measured.withColumns({"base_failed": failed, "kept": ~rejected})


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Statistics of every document and whether it is kept.

    `base_failed`: fewer than `min_words` words, or more than `max_repeated` percent of them
    in repeated windows.  The other documents are kept unless a rule rejects them; a rule
    that is null for a document does not reject it.

    Returns doc_id, the columns of `text_statistics`, base_failed and kept, one row per
    input row.  Null and empty texts have no words and fail; repeated rows and null ids
    stay; other columns are ignored; an empty table gives an empty result.
    """
    return _judged(docs, rules, min_words, max_repeated).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """The rows of `docs`, with all their columns, that `judge_quality` keeps."""
    judged = _judged(docs, rules, min_words, max_repeated)
    # A filter would be pushed below the statistics and repeat them all in its condition.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("_row"))))
