"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across.

Most pairs of neighbouring bytes occur inside no token of the vocabulary.  Between such
two bytes every encoding has a boundary, so the text may be cut there and the fragments
encoded on their own and their ids concatenated.  Fragments of a bounded size keep the
work on very long texts in proportion to their length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.llm.columns import portions

#: How a byte-level tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes after which a fragment ends at the next forced cut.
FRAGMENT_BYTES = 1 << 10
#: Characters from which on a run of white space is encoded apart from the text around it.
LONG_SPACE = 10_000
_LONG_SPACES = regex.compile(r"\p{White_Space}{%d,}" % LONG_SPACE)

ENCODED = "doc_id long, n_tokens long, token_ids binary"
DECODED = "doc_id long, n_tokens long, token_ids binary, decoded string"


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a byte-level tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache
def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others, in
    order, as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_table(vocabulary: str) -> list[bytes]:
    """The bytes of every token, by id."""
    spec, of = json.loads(vocabulary), byte_of_char()
    table = {i: bytes(of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(maxsize=2)
def _spelling(vocabulary: str) -> list[bytes]:
    return token_table(vocabulary)


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (256 * left + right), whether a text may be cut between them.

    The pair must occur inside no token.  The words into which a tokenizer first splits a
    text also depend on what follows white space and on apostrophes, so there is no cut
    after white space, after a byte beyond ASCII or before an apostrophe.
    """
    cut = np.zeros((256, 256), bool)
    cut[0x21:0x7F] = True
    cut[:, ord("'")] = False
    for token in tokens:
        for left, right in zip(token, token[1:]):
            cut[left, right] = False
    return cut.ravel()


class Codec:
    """What a Python worker derives from a vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        first = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or first.get("type") != "ByteLevel" or first["add_prefix_space"] or not first["use_regex"]:
            raise ValueError("a byte-level tokenizer without normalizer and prefix space is needed")
        tokens = _spelling(vocabulary)
        self.cuts = forced_cuts(tokens)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = tuple(special)
        ranks = {tokens[i]: i for i in spec["model"]["vocab"].values() if i not in special.values()}
        made = [ranks[self._pair(m)] for m in spec["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        self._merge = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._ranks = ranks

    @staticmethod
    def _pair(merge) -> bytes:
        of = byte_of_char()
        return bytes(of[c] for part in (merge.split(" ") if isinstance(merge, str) else merge) for c in part)

    def ids(self, fragment: bytes) -> bytes:
        return self._merge.encode_to_numpy(fragment.decode(), allowed_special="all").tobytes()

    def space_ids(self, run: str) -> bytes:
        """Token ids of a run that is one word.  It is rare, so its encoder is not kept."""
        whole = tiktoken.Encoding("one word", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={})
        return whole.encode_to_numpy(run).tobytes()


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def fragments(text: bytes, cuts: np.ndarray) -> list[bytes]:
    """A text in pieces of about FRAGMENT_BYTES that end at forced cuts."""
    run = np.frombuffer(text, np.uint8)
    if len(run) <= FRAGMENT_BYTES:
        return [text]
    allowed = np.flatnonzero(cuts[run[:-1].astype(np.uint16) << 8 | run[1:]]) + 1
    wanted = np.searchsorted(allowed, np.arange(FRAGMENT_BYTES, len(run), FRAGMENT_BYTES))
    at = [0, *allowed[np.unique(wanted[wanted < len(allowed)])].tolist(), len(run)]
    return [text[i:j] for i, j in zip(at, at[1:])]


def encode_text(text: bytes, by: Codec) -> bytes:
    """Token ids of a UTF-8 text, as little-endian unsigned 32-bit integers.

    A long run of white space would exhaust the stack of the word pattern.  All of it but the
    last character is one word, and all of it is if the text ends or a special token follows.
    """
    if len(text) < LONG_SPACE or not (runs := list(_LONG_SPACES.finditer(whole := text.decode()))):
        return b"".join(map(by.ids, fragments(text, by.cuts)))
    out, first = [], 0
    for run in runs:
        last = run.end()
        if last < len(whole) and not whole.startswith(by.special, last):
            last -= 1
        out += [*map(by.ids, fragments(whole[first : run.start()].encode(), by.cuts)), by.space_ids(whole[run.start() : last])]
        first = last
    return b"".join([*out, *map(by.ids, fragments(whole[first:].encode(), by.cuts))])


def encode_texts(texts: pa.Array, vocabulary: str) -> list[bytes]:
    """Token ids of each text of a column."""
    by = codec(vocabulary)
    return [encode_text(text or b"", by) for text in texts.cast(pa.binary()).to_pylist()]


def _encoded(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for part in portions(batches, "text"):
        ids = encode_texts(part["text"], vocabulary)
        yield pa.record_batch([
            part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
        ], names=["doc_id", "n_tokens", "token_ids"])


def _decoded(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    spelled = _spelling(vocabulary).__getitem__
    for part in portions(batches, "token_ids"):
        texts = [
            b"".join(map(spelled, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
            for ids in part["token_ids"].to_pylist()
        ]
        yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "token_ids", "decoded"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: (doc_id, n_tokens, token_ids), one row per input row.

    The ids equal those of the tokenizers library for the same vocabulary file without
    added special tokens, and are stored as little-endian unsigned 32-bit integers.  A
    null or empty text has no tokens; repeated rows and null ids stay; other columns are
    ignored; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, sent.value), ENCODED)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the text that the token ids spell, as `decoded`.

    Bytes that form no valid UTF-8 become U+FFFD, which happens only for ids that do not
    come from encoding a text.  Null ids decode to an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(lambda batches: _decoded(batches, sent.value), DECODED)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The same as decoding what `encode` returns, with one Python worker a task instead of two."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _texts(docs).mapInArrow(lambda batches: _decoded(_encoded(batches, sent.value), sent.value), DECODED)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of the ids and of the text
    decoded from them, to compare encodings without moving them."""
    return round_trip(docs, vocabulary).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
