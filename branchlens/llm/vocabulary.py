"""Byte-level vocabularies and the word splitting that belongs to them."""

from __future__ import annotations

import json
import os
import re

import regex

# Contractions, letters, numbers, other signs (each with one leading space), and white space.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for Latin text, where Python's faster engine has equal classes; other signs need WORD.
LATIN_WORD = r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_LATIN = "[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]"


def default_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_signs() -> dict[str, int]:
    """The printable sign that vocabulary files write for each byte.

    Printable Latin-1 signs stand for themselves, the other bytes for the signs
    from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of each token of a tokenizer file, special tokens included."""
    signs, names = byte_signs(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(signs[c] for c in name) for name, i in names.items() if name not in special}
    return tokens | {i: name.encode() for name, i in special.items()}


class Vocabulary:
    """Tokens as bytes, merges by token id, and special tokens, from a tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        names = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = token_bytes(spec)
        self.ids = {token: i for i, token in self.tokens.items() if i not in self.special.values()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = [(names[a], names[b], names[a + b]) for a, b in pairs]
        self._word, self._latin_word = regex.compile(WORD), re.compile(LATIN_WORD)
        self._not_latin = re.compile(NOT_LATIN)
        by_length = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None

    def words(self, text: str) -> list[str | tuple[str]]:
        """Words of a text in order; a special token in it is a tuple holding its name."""
        find = (self._word if self._not_latin.search(text) else self._latin_word).findall
        if not any(name in text for name in self.special):
            return find(text)
        found: list[str | tuple[str]] = []
        for part in self._special.split(text):
            found += [(part,)] if part in self.special else find(part)
        return found
