"""Fast exact encoding with a tokenizer whose tokens mark the ends of words.

Such a tokenizer normalizes a text, takes it apart into words, and merges the bytes of each
word, the last of them carrying a mark.  Here the mark is a byte of its own, which merges
with the byte before it ahead of everything else, so a byte-pair encoder without marks gives
the same ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from colloquy.llm.bpe import byte_of_char

#: Stands for the end of a word.
MARK = "\x01"
#: Finds what common words are not made of: other scripts, rare signs and apostrophes.  Without
#: these, a pattern of plain ranges splits as the tokenizer's own does, in half the time.
_UNCOMMON = re.compile("[^\\t\\n -&(-~à-öø-ÿ]")
_COMMON_WORDS = re.compile(r"[a-zà-öø-ÿ]+|[0-9]|[^\s0-9a-zà-öø-ÿ]+")
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Characters after which a text is cut at the next space before it is encoded.
FRAGMENT = 1 << 20


def fragments(text: str) -> Iterator[str]:
    """A text in pieces that end before a space.  No word or special token reaches across."""
    first = 0
    while len(text) - first > FRAGMENT:
        cut = text.find(" ", first + FRAGMENT)
        if cut < 0:
            break
        yield text[first:cut]
        first = cut
    yield text[first:]


class WordEncoder:
    """What a Python worker derives from a tokenizer file."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"] or not suffix:
            raise ValueError("a lower-casing tokenizer that marks the ends of words is needed")
        if spec["truncation"] or spec["padding"]:
            raise ValueError("truncation and padding are not supported")
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        if split["pattern"]["Regex"] != WORDS:
            raise ValueError("the tokenizer splits words in another way")
        self._words = regex.compile(WORDS.replace(r"\s", r"\p{White_Space}"))
        of, ranks = byte_of_char(), {}
        for token, i in vocab.items():
            if token not in special:
                word = token.removesuffix(suffix)
                ranks[bytes(of[c] for c in word) + (MARK.encode() if word != token else b"")] = i
        self._library = Tokenizer.from_str(file)
        self._merge = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if MARK in text:
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = (p for piece in fragments(text) for p in (self._cut.split(piece) if self._cut else [piece]) if p)
        return b"".join(self._special.get(p) or self._plain(p) for p in parts)

    def _plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter, so a sigma at the end of a word stays a plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = (self._words if _UNCOMMON.search(text) else _COMMON_WORDS).findall(text)
        if not words:
            return b""
        return self._merge.encode_to_numpy(MARK.join(words) + MARK).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    return WordEncoder(file)
