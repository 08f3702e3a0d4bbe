"""Token ids of whole texts, with a memo of words that were seen before.

Byte-pair tokenizers split a text into pieces before they merge anything, and no piece of the
vocabularies used here spans the gap between a word and the blank after it. So the ids of a
text are those of its words one after another, and a word that was seen before need not be
encoded again. Texts with runs of blanks or with the string of an added token such as
<|endoftext|>, where that doesn't hold, are encoded whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

from tokenizers import Tokenizer

#: Words kept by each Python worker; later new ones are encoded each time they occur.
MEMO_WORDS = 600_000
#: Places within a word that no piece spans: between a Latin letter and a punctuation mark, and
#: on either side of a single line feed. Other scripts have letters that normalise to a letter
#: and a combining sign, which then shares a piece with the mark after it.
LATIN = re.compile(r"[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+")
CUTS = re.compile(r"(?<=[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF])(?=[,.;:!?])|(?<=\S)(?=\n)|(?<=\S\n)(?=\S)")


class BlankRun(Exception):
    """A blank is followed by another, so the text can't be encoded word by word."""


class _Memo(dict):
    """Word to the bytes of its ids, as it follows `before`."""

    def __init__(self, tokenizer: Tokenizer, before: str, bare: _Memo | None = None):
        super().__init__()
        self.tokenizer, self.before, self.bare = tokenizer, before, self if bare is None else bare
        self.model = tokenizer.model
        # a word of Latin letters is one piece, in which each letter has a form of its own
        self.letters = {c: self.piece(chr(c)) for c in range(0x100) if LATIN.match(chr(c))}
        self.lead = self.piece(before + "a")[:-1]

    def piece(self, text: str) -> str:
        """How the library hands a text to its merges."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)[-1][0]

    def __missing__(self, word: str) -> bytes:
        if self.before and (not word or word[0].isspace()):
            raise BlankRun
        first, *rest = CUTS.split(word)
        if rest:
            ids = self[first] + b"".join(map(self.bare.__getitem__, rest))
        elif LATIN.fullmatch(word):
            tokens = self.model.tokenize(self.lead + word.translate(self.letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = whole(self.tokenizer, self.before + word)
        if len(self) < MEMO_WORDS:
            self[word] = ids
        return ids


def whole(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, as the library does with add_special_tokens=False."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bare = _Memo(self.tokenizer, "")
        self.spaced = _Memo(self.tokenizer, " ", self.bare)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return whole(self.tokenizer, text)
        first, *rest = text.split(" ")
        try:
            return self.bare[first] + b"".join(map(self.spaced.__getitem__, rest))
        except BlankRun:
            return whole(self.tokenizer, text)


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; its memo lasts over tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def tokenizer_definition(path: str) -> str:
    """The JSON definition in a tokenizer file, which travels to the executors with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
