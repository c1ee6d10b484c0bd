"""Token ids against the tokenizers library, and exact round trips of the file format."""

import random
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from colloquy.llm import bpe, token_files

PIECES = ["a", "qx", "'s", "'re", "'", "!", " ", "  ", "\n", "\n\n", "\t", "é", "漢", " ", "　", "́", "19", "²",
          "<|endoftext|>", "<|", "|>", "\x00", "\x1c", "\x85", "Zz", "\U0001f600", ".", "-", "’"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def ids(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_fragments_encode_like_the_whole_text(monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "FRAGMENT_BYTES", 1)
    rng, by, several = random.Random(1), bpe.codec(vocabulary), 0
    for _ in range(20_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        several += len(list(bpe.fragments(text.encode(), by.cuts))) > 1
        assert bpe.encode_text(text.encode(), by) == ids(library, text), repr(text)
    assert several > 5_000


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n", "\u3000"])
@pytest.mark.parametrize("around", [("", ""), ("", "x"), ("word", " x's")])
def test_long_white_space(vocabulary, library, space, around):
    text = around[0] + space * (2_000_000 // len(space)) + around[1]
    assert bpe.encode_text(text.encode(), bpe.codec(vocabulary)) == ids(library, text)


def test_white_space_of_any_length(monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "LONG_SPACE", 3)
    monkeypatch.setattr(bpe, "_LONG_SPACES", regex.compile(r"\p{White_Space}{3,}"))
    rng, by = random.Random(2), bpe.codec(vocabulary)
    for _ in range(20_000):
        text = "".join(rng.choices([*PIECES, " ", "\n", " ", "\t"], k=rng.randint(0, 14)))
        assert bpe.encode_text(text.encode(), by) == ids(library, text), repr(text)


def test_most_documents_are_split(spark, sf001, vocabulary):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    assert sum(len(bpe.fragments(t.encode(), bpe.codec(vocabulary).cuts)) > 1 for t in texts) > len(texts) / 2


def test_encode_and_decode_equal_the_library(docs, rows, empty, vocabulary, library):
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    want = [(i, ids(library, t), t or "") for i, t in rows]
    assert sorted(map(str, ((r.doc_id, bytes(r.token_ids), r.decoded) for r in found))) == sorted(map(str, want))
    assert bpe.round_trip_digests(empty, vocabulary).count() == 0


def test_packed_values_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    for n in range(len(values) + 1):
        control, data = token_files.pack(values[:n])
        assert len(control) == -(-n // 4)
        assert (token_files.unpack(control, data, n) == values[:n]).all()


def test_token_file_holds_documents_in_order(spark, docs, rows, empty, vocabulary, library, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_file(docs, path, vocabulary)
    found = sorted(token_files.read_token_file(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    want = [(i, len(x) // 4, zlib.crc32(x)) for i, x in ((i, ids(library, t) + bytes(4)) for i, t in rows)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_tokens, zlib.crc32(r.token_ids))) for r in found)
    ranks = [r.n for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]
    assert ranks == sorted(ranks, reverse=True)
    assert token_files.token_file_digests(empty, vocabulary).count() == 0
