"""Token ids of whole texts for tokenizers that drop white space and encode word by word.

Such a tokenizer gives a text the ids of its parts between white space, one
after the other. Parts recur, so their ids are kept. A new part made of Latin
letters, digits and signs is split into words here, and the tokenizer's model
sees only words that are new; any other part goes through the whole tokenizer.
"""

from __future__ import annotations

import re
import sys
from array import array
from unicodedata import category

from tokenizers import Tokenizer

#: Characters that are their own normal form and whose lower case doesn't depend on their neighbours.
LATIN = [chr(code) for code in range(0x21, 0x180) if category(chr(code))[0] != "C" and chr(code) not in "\xa0İ"]
KEPT_PARTS = 300_000
KEPT_BYTES = 60


def _kind(letter: str) -> str:
    return "".join(re.escape(c) for c in LATIN if category(c)[0] == letter)


#: How the tokenizer's file splits a part: English endings, runs of letters, single digits, runs of other signs.
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_kind('L')}]+|[{_kind('N')}]|[^{_kind('L')}{_kind('N')}]+")
PLAIN = re.compile(f"[{''.join(map(re.escape, LATIN))}]*")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class _Words(dict):
    """Ids of single words in lower case, by their UTF-8 bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # The model reads each byte as a printable character: itself if it is one, else the next from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in plain]
        self.characters = {byte: byte for byte in plain} | {byte: 256 + i for i, byte in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        written = word.decode("latin-1").translate(self.characters)
        return _keep(self, word, packed([token.id for token in self.tokenizer.model.tokenize(written)]))


class WordEncoder(dict):
    """Ids of the parts of texts, by their UTF-8 bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def __missing__(self, part: bytes) -> bytes:
        # Of bytes, only ASCII letters count as letters.
        if part.isalpha():
            return _keep(self, part, self.words[part.lower()])
        text = part.decode()
        if PLAIN.fullmatch(text) and not self.special.search(text):
            ids = b"".join([self.words[word.encode()] for word in WORDS.findall(text.lower())])
        else:
            ids = packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return _keep(self, part, ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8, four bytes each."""
        return b"".join(map(self.__getitem__, text.split()))


def _keep(ids_of: dict, key: bytes, ids: bytes) -> bytes:
    """Stores the ids of a short key while there is room, and returns them; frequent keys come early."""
    if len(key) <= KEPT_BYTES and len(ids_of) < KEPT_PARTS:
        ids_of[key] = ids
    return ids
