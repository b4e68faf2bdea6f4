"""Token ids of many texts with a word-level tokenizer file."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Callable

import regex

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000

# The tokenizer's own rule for cutting normalised text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")

# The same rule spelled out for Latin letters and common punctuation, which is several times as fast.
LETTERS, NUMBERS, SPACES = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
BEYOND_LATIN = re.compile("[^\0-\u024f\u2010-\u2027\u2030-\u205e]")


class RecentValues(dict):
    """A function's latest results in two generations of bounded size."""

    def __init__(self, compute: Callable[[str], bytes], size: int = CACHED_WORDS):
        super().__init__()
        self._compute, self._size = compute, size
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, word by word.

    Words are found in the lower-cased text by the tokenizer's own rule, and it
    never merges across them. They repeat a lot, so the ids of the latest ones
    are kept and the merges run only for new ones. A text that needs more than
    lower-casing (control tokens, decomposed letters, a final sigma) goes
    through the whole tokenizer.
    """

    BYTES = _byte_characters()

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._words = RecentValues(self._word)

    def encode(self, text: str) -> bytes:
        if "<|" in text or "\u03a3" in text or not unicodedata.is_normalized("NFC", text):
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        text = text.lower()
        rule = WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS
        return b"".join(map(self._words.__getitem__, rule.findall(text)))

    def _word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(self.BYTES)
        return _packed([token.id for token in self._merge(word)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for the file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
