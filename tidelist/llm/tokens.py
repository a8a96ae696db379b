"""Token ids of whole texts, with a memory of words that were encoded before.

A byte-level tokenizer with the usual split pattern never joins letters across a space that is followed by
something else, so a text can be encoded word by word. Most words of a corpus are repeats; each is encoded once or
twice and then looked up. The long tail of words that appear only once is not kept, which leaves the memory to words
in use. Texts with characters on which two regular-expression engines might disagree are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 1_398_000  # some 230 MB of a worker when full
PLACES = 1 << 22
MARKS = frozenset(string.punctuation)
PART = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+""")
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7EÀ-ɏ]")
GAPS = ("  ", " \n", " \t", " \r")


class Memory(dict):
    """Remembers what ``find`` gives for a text that is looked up again; starts afresh when full, so its size is bounded.

    Texts looked up before are known by a mark at their hash. If two share one, the second is kept a little early.
    """

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find
        self.seen = bytearray(PLACES)

    def __missing__(self, text: str) -> bytes:
        found = self.find(text)
        place = hash(text) % PLACES
        if not self.seen[place]:
            self.seen[place] = 1
            return found
        if len(self) >= REMEMBERED:
            self.clear()
            self.seen = bytearray(PLACES)
        self[text] = found
        return found


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Special tokens written in a text are ordinary text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.shown = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}
        self.space = chr(self.shown[ord(" ")])
        self.packed = [i.to_bytes(4, "little") for i in range(self.whole.get_vocab_size())]
        self.tokenize = self.whole.model.tokenize
        self.part = Memory(self._part).__getitem__
        self.word = Memory(self._word).__getitem__

    def _part(self, part: str) -> bytes:
        """Ids of one match of the split pattern."""
        if part.isascii() and part.isprintable():
            shown = part.replace(" ", self.space)
        else:
            shown = part.encode().decode("latin-1").translate(self.shown)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.tokenize(shown)])

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word.isalpha():
            return self._part(" " + word)
        if word[:-1].isalpha() and word[-1] in MARKS:
            return self.word(word[:-1]) + self.part(word[-1])
        first, *rest = PART.findall(" " + word)
        if rest:
            return self.word(first[1:]) + b"".join(map(self.part, rest))
        return self._part(first)

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, without an end id."""
        if UNUSUAL.search(text) or any(gap in text for gap in GAPS):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return b"".join(map(self.part, PART.findall(first))) + b"".join(map(self.word, rest))


@cache
def token_encoder(path: str) -> TokenEncoder:
    """One encoder per Python worker and file."""
    return TokenEncoder(path)


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
