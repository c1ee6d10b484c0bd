"""Quality rules, licence signatures and sharding over small tables, and the pipeline."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from colloquy.llm import license_signatures, licenses, quality, sharding


def test_text_statistics(docs, rows, empty):
    want = []
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(grams)
        repeated = len({k for i, g in enumerate(grams) if seen[g] > 1 for k in range(i, i + 8)})
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        want.append((doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    found = quality.judge_quality(docs).collect()
    assert sorted(map(repr, (tuple(r)[:7] for r in found))) == sorted(map(repr, want))
    assert not any(r.kept and r.base_failed for r in found)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found)
    assert quality.judge_quality(empty).count() == 0


def test_order_of_rules_does_not_change_the_verdict(docs):
    rules = quality.default_rules()
    kept = lambda order: sorted((str(r.doc_id), r.kept) for r in quality.judge_quality(docs, order).collect())
    assert kept(rules) == kept(rules[::-1])
    measured = quality.text_statistics(docs)
    never, always = quality.Rule("never", F.lit(False)), quality.Rule("always", F.lit(True))
    assert quality.order_rules(measured, [never, always])[0] is always


def test_license_signatures(spark, docs, rows, empty):
    known = license_signatures.signatures()
    assert len(known) > 300 and all(s.keyword in s.pattern for s in known)
    texts = {
        "Under the GNU Lesser General Public License, version 2.1": ("gpl", "LGPL-2.1,gpl"),
        "SPDX-License-Identifier: Apache-2.0": ("", "Apache-2.0"),
        "MIT License, or Apache License, Version 2.0": ("", "Apache-2.0,MIT"),
        "CC BY cc by CC-BY-SA 4.0": ("cc-by", "CC-BY-SA,cc-by"),
        "a licence to fish": ("", ""),
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.base_labels, r.labels) for r in found] == list(texts.values())
    assert (found[3].n_base, found[3].first_word, found[3].last_word) == (3, 0, 4)
    assert all(0 <= r.score <= 1 for r in found) and found[1].score == 1
    assert licenses.scan_licenses(docs).count() == len(rows)
    assert licenses.scan_licenses(empty).count() == 0


def test_places_of_base_phrases(spark):
    rng, phrases = random.Random(8), {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    pieces = [*phrases, "cc", "BY", "General public", "license", "All Rights", "reserved", "é", "x"]
    texts = [rng.choice([" ", "-", ".\n", " _ "]).join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(150)] + ["x " * 300_000 + "CC BY"]
    want = []
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        want.append((doc, len(words), len(places), first, last, ",".join(sorted({label for _, label in places}))))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r)[:6] for r in found.collect()) == want


def test_lookup_table():
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 997)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_table(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 997 / 5
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_documents_are_placed(docs, rows, empty):
    found = sharding.place_documents(docs, ["a", "b", "c"], 31).collect()
    assert len(found) == len(rows) and {r["shard"] for r in found} == {"a", "b", "c"}
    assert len({(r.doc_id, r["shard"]) for r in found if r.doc_id is not None}) == len({i for i, _ in rows if i is not None})
    assert sharding.place_documents(empty, ["a"]).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    # Sentences made up for the test; documents 1 and 2 are copies, 3 holds a benchmark item.
    sentence = lambda name: " ".join(f"{name}{i}" for i in range(40))
    leak = sentence("exam")
    texts = [sentence("red"), sentence("green"), sentence("green"), sentence("blue") + "\n" + leak, "too short", None]
    table = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {0: texts[0], 1: texts[1]}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table.limit(0), str(tmp_path)).columns == table.columns
