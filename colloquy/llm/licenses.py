"""Finding licences and rights notices in texts by ordered signatures.

Hundreds of regular expressions are too many to try on every text.  Each needs a certain
word, so a text is first reduced to the signature keywords that it holds, and only those
signatures run.  Where matches overlap, one that lies within another is dropped, and of
equal ones the signature listed first stays: "GNU Lesser General Public License version
2.1" is that licence, and not also version 2 or the general LGPL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.llm.license_signatures import BASE, signatures

#: Characters between words, once A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(line: Column, signature: Column) -> Column:
    """First and last word of every match of a signature in ` word word ... word `."""
    pattern = F.concat(F.lit("(?<= )(?:"), signature["pattern"], F.lit(")(?= )"))
    between = F.transform(F.split(line, pattern, -1), _spaces)
    inside = F.transform(F.regexp_extract_all(line, pattern, F.lit(0)), _spaces)
    found = lambda first, last: F.struct(
        first.cast("int").alias("first"), (-last).cast("int").alias("minus_last"), signature["priority"].alias("priority"),
        signature["label"].alias("label"), signature["certainty"].alias("certainty"),
    )
    nothing = F.filter(F.array(found(F.lit(0), F.lit(0))), lambda m: F.lit(False))
    return F.aggregate(
        F.arrays_zip(between.alias("gap"), inside.alias("match")),
        F.struct(F.lit(-1).alias("at"), nothing.alias("found")),
        lambda seen, part: F.struct(
            (seen["at"] + part["gap"] + F.coalesce(part["match"], F.lit(0))).alias("at"),
            F.when(part["match"].isNull(), seen["found"]).otherwise(F.concat(
                seen["found"], F.array(found(seen["at"] + part["gap"], seen["at"] + part["gap"] + part["match"])),
            )).alias("found"),
        ),
        lambda seen: seen["found"],
    )


def _resolved(matches: Column) -> Column:
    """Labels and best certainty of the matches that lie within no other.

    In order of first word, then longest, then priority, a match lies within an earlier one
    exactly if it does not reach beyond the farthest end so far.
    """
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(F.array_sort(matches), start, lambda seen, m: F.when(-m["minus_last"] <= seen["end"], seen).otherwise(F.struct(
        (-m["minus_last"]).alias("end"), F.array_union(seen["labels"], F.array(m["label"])).alias("labels"),
        F.greatest(seen["score"], m["certainty"]).alias("score"),
    )))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences and rights notices of every text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, lower-cased.
    Returns one row per input row: doc_id, n_words; n_base, first_word and last_word, the
    number of places of the base phrases and where the first and last of them start (words
    from 0, null without any); base_labels; labels, those of the base phrases and of all
    signatures that are left; and score, the certainty of the surest of these, from 0 for no
    match to 1 for a licence identifier.  Labels are distinct, sorted and comma-joined.

    Null and empty texts have no words and no labels; repeated rows and null ids stay; other
    columns are ignored; an empty table gives an empty result.
    """
    known = signatures()
    table = F.array(*[
        F.struct(*[F.lit(getattr(s, name)).alias(name) for name in ("label", "pattern", "keyword", "priority", "certainty")]) for s in known
    ])
    keywords = F.array(*[F.lit(k) for k in sorted({s.keyword for s in known})])
    first_base = len(known) - len(BASE)
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    base = F.filter("_matches", lambda m: m["priority"] >= first_base)
    return (
        docs.select(F.col("doc_id").cast("long"), F.regexp_extract_all(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(WORD), F.lit(0)).alias("_words"))
        .withColumn("_keys", F.array_intersect(keywords, "_words"))
        .withColumn("_line", F.when(F.size("_keys") > 0, F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))))
        .withColumn("_tried", F.when(F.size("_keys") > 0, F.filter(table, lambda s: F.array_contains("_keys", s["keyword"]))))
        .withColumn("_matches", F.flatten(F.transform("_tried", lambda s: _matches(F.col("_line"), s))))
        .withColumns({"_base": base, "_left": _resolved(F.col("_matches"))})
        .select(
            "doc_id", F.size("_words").cast("long").alias("n_words"), F.coalesce(F.size("_base"), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(F.transform("_base", lambda m: m["first"])).cast("long").alias("first_word"),
            F.array_max(F.transform("_base", lambda m: m["first"])).cast("long").alias("last_word"),
            joined(F.transform("_base", lambda m: m["label"])).alias("base_labels"),
            joined(F.concat(F.transform("_base", lambda m: m["label"]), F.col("_left")["labels"])).alias("labels"),
            F.coalesce(F.col("_left")["score"], F.lit(0.0)).alias("score"),
        )
    )
