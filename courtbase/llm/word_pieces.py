"""Token ids of whole texts, encoded word by word with a cache.

The vocabulary files of this kind drop white space and never join tokens
across it, so a text's ids are those of its words one after the other. Words
repeat, so most of them are found in the cache.
"""

from __future__ import annotations

import struct

import regex
from tokenizers import Tokenizer

#: Words kept in a worker's cache; later new words are encoded each time.
CACHED_WORDS = 1_000_000
#: Characters at which Python splits words and the vocabulary's normaliser does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: The letters, digits and signs that the pre-tokeniser keeps together, in Latin script.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LATIN_END = "ɐ"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[:-1].lower().isalpha():  # "İ" becomes a letter and a sign that joins what follows
            return self[word[:-1]] + self[word[-1]]
        ids = self._latin(word) if self._plain(word) else self.tokenizer.encode(word, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def _plain(self, word: str) -> bool:
        """Whether the tokeniser's normaliser only lower-cases this word and nothing in it is a special token."""
        return word.isascii() and word.isalpha() or (
            max(word) < LATIN_END and word.isprintable() and not any(t in word for t in self.special)
        )

    def _latin(self, word: str) -> list[int]:
        word = word.lower()
        if word.isascii() and word.isalpha():
            return [x.id for x in self.pieces(word)]
        letters = self.letters
        return [
            x.id for part in PARTS.findall(word) for x in self.pieces("".join(letters[b] for b in part.encode("utf-8")))
        ]

    def encode(self, text: str) -> bytes:
        if text.isascii() and "<" not in text:
            text = text.lower()
        words = text.split(" ") if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, filter(None, words)))
