"""Importance weights against sums over single words."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from colloquy.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, max_words):
    words = WORD.findall((text or "").encode().lower())
    runs = [b" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r) % 10_000 for r in runs]


@pytest.mark.parametrize("max_words, percent", [(1, 10), (2, 50)])
def test_weights_scores_and_ranks(spark, docs, rows, max_words, percent):
    target = ["w1 w2 w3 w1 cc by", None, "漢字 One W7"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    corpus, wanted = np.zeros(10_000), np.zeros(10_000)
    for count, texts in ((corpus, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            np.add.at(count, buckets(text, max_words)[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in zip(corpus, wanted)]
    want, eligible = [], []
    for doc_id, text in rows:
        n, found = buckets(text, max_words)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, n, len(found), weight, score))
        if n >= 20:
            eligible.append((-score, -1 if doc_id is None else doc_id))
    got = resampling.resample(docs, frame, max_words=max_words, percent=percent).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    drawn = sorted((r.rank, -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r.rank)
    assert [r for r, _, _ in drawn] == list(range(1, len(eligible) * percent // 100 + 1))
    assert [(s, d) for _, s, d in drawn] == sorted(eligible)[: len(drawn)]


def test_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 3000, (20, 700)), rng.integers(-9000, 9000, 700)
    assert (resampling.GainPlanes(gains).weigh(counts) == counts @ gains).all()


def test_empty_tables(spark, docs, empty):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(empty, target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == docs.count()
