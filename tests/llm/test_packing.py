"""Packed sequences hold every token once, within their limits and without gaps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from colloquy.llm import packing, word_tokens


def places(plan):
    """(length, sequence, offset) of every piece of a plan."""
    return [(n, s + (i - low) // each, at + (i - low) % each * n) for n, low, high, s, each, at in plan for i in range(low, high)]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("documents, attention", [(2048, 2048**2), (5, 2048**2), (40, 2048**2 + 1000)])
def test_plans_keep_all_limits(rule, documents, attention):
    rng = random.Random(4)
    lengths = Counter(min(int(rng.lognormvariate(5.5, 1.2)) + 1, 2048) for _ in range(5000))
    limits = packing.Limits(2048, documents, attention, (1.0, 0.2, 0.2), rule)
    found = places(packing.plan_sequences(lengths, limits))
    assert Counter(n for n, _, _ in found) == lengths
    sequences = defaultdict(list)
    for length, sequence, offset in found:
        sequences[sequence].append((offset, length))
    assert sorted(sequences) == list(range(len(sequences)))
    for held in sequences.values():
        offset = 0
        for at, length in sorted(held):
            assert at == offset
            offset += length
        assert offset <= 2048 and len(held) <= documents and sum(n * n for _, n in held) <= attention


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plans_equal_placing_one_piece_at_a_time(rule):
    """Best fit with every piece placed by itself opens as many sequences."""
    rng = random.Random(5)
    for _ in range(20):
        lengths = Counter(rng.randint(1, 60) for _ in range(200))
        limits = packing.Limits(64, 6, 64 * 64, (1.0, 0.3, 0.1), rule)
        sequences = []
        for n in sorted(lengths.elements(), reverse=True):
            need = np.array([n, 1, n * n])
            capacity = np.array([64, 6, 64 * 64])
            weights = np.array(limits.weights)
            fits = [i for i, left in enumerate(sequences) if (left >= need).all()]
            if rule == "norm":
                score = lambda i: round(float((weights * ((sequences[i] - need) / capacity) ** 2).sum()), 12)
            else:
                score = lambda i: -round(float((weights * sequences[i] * need / capacity**2).sum()), 12)
            if fits:
                best = min(fits, key=score)
                sequences[best] = sequences[best] - need
            else:
                sequences.append(capacity - need)
        found = places(packing.plan_sequences(lengths, limits))
        assert abs(len({s for _, s, _ in found}) - len(sequences)) <= 1  # ties may fall differently


def test_few_sequences_are_nearly_full():
    rng = random.Random(6)
    lengths = Counter(min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(20_000))
    used = {s for _, s, _ in places(packing.plan_sequences(lengths))}
    assert len(used) <= 1.002 * sum(n * c for n, c in lengths.items()) / 2048 + 1


def test_documents_are_cut_only_when_too_long(spark, docs, rows, empty):
    spec = packing.read_tokenizer()
    library = Tokenizer.from_str(spec)
    found = packing.pack(docs, spec, packing.Limits(tokens=64, documents=64, attention=64 * 64)).collect()
    want = []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, i, i * 64, zlib.crc32(ids[i * 64 : i * 64 + 64].tobytes())) for i in range(-(-len(ids) // 64))]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.piece, r.start, r.ids_crc32)) for r in found)
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.token_ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        assert [at for at, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))])[:-1].tolist()
        assert sum(n for _, n in held) <= 64
    assert packing.pack(empty, spec).count() == 0


def test_words_encode_like_the_library(monkeypatch):
    spec, rng = packing.read_tokenizer(), random.Random(7)
    library, by = Tokenizer.from_str(spec), word_tokens.WordEncoder(spec)
    pieces = ["a", "It's", "'s", "'re", "É", "é", "e\u0301", "\u0301", " ", "  ", "\n", "ΟΣ", "İ", "ß", "<|endoftext|>", "<|ENDOFTEXT|>",
              "12", "²", "漢", "!?", "...", "_", "\x1c", "\x85", "\x00", "\u3000", "\U0001f600", "hello", "World"]
    ids = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    monkeypatch.setattr(word_tokens, "FRAGMENT", 9)
    for i in range(20_000):
        text = "".join(rng.choices(pieces + ["\x01"] * (i % 50 == 0), k=rng.randint(0, 15)))
        assert by.encode(text) == ids(text), repr(text)


@pytest.mark.parametrize("text", ["a" * 300_000, " " * 2_000_000 + "x", "\n\t" * 500_000, "!?" * 100_000])
def test_long_runs_are_encoded(text):
    spec = packing.read_tokenizer()
    library = Tokenizer.from_str(spec)
    assert word_tokens.word_encoder(spec).encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
