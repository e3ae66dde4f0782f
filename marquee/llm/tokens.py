"""Fast exact encoding of texts with a byte-level BPE tokenizer file.

Natural text repeats its words, while a tokenizer call pays for every one of
them.  The split pattern of byte-level BPE never joins text across a single
space or newline, so a text can be cut there, each distinct word encoded once
per worker, and the ids joined: the result equals encoding the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import struct

from marquee.llm.word_table import WordTable

END_MARKS = frozenset(".,;:!?")
#: Longer runs of white space, or two at the end, form tokens across a cut.
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves and the others as letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, as the tokenizer file does without special tokens.

    With ``plain``, the strings of special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.tokenizer.encode_special_tokens = plain
        # A word that starts with a newline has no space before it.
        self.words = WordTable(self._word, 96 << 20)
        self.added = [] if plain else [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline, self.marks = self._whole("\n"), {c: self._whole(c) for c in END_MARKS}

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters_only(self, word: str, space: str) -> bytes:
        mapped = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return pack_ids([t.id for t in self.model.tokenize(self.letters[32] + mapped if space else mapped)])

    def _word(self, word: str) -> bytes:
        before, space = b"", " "
        if word[:1] == "\n":
            before, space, word = self.newline, "", word[1:]
        if word.isalpha():
            return before + self._letters_only(word, space)
        if word[-1:] in END_MARKS and word[:-1].isalpha():
            stem = self.words[word[:-1]] if space else self._letters_only(word[:-1], "")
            return before + stem + self.marks[word[-1]]
        return before + self._whole(space + word)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if LONG_SPACE.search(text) or any(x in text for x in self.added):
            return self._whole(text)
        words = text.replace("\n", " \n").split(" ")
        first = words[0]
        words[0] = ""
        return self._whole(first) + b"".join(map(self.words.__getitem__, words[1:]))


@functools.cache
def encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file; its word table serves all of the worker's tasks."""
    return TextEncoder(path, plain)


def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    tokenizer, of_letter = encoder(path, True).tokenizer, {c: b for b, c in _byte_letters().items()}
    added = tokenizer.get_added_tokens_decoder()
    return [added[k].content.encode() if k in added else bytes(of_letter[c] for c in tokenizer.id_to_token(k) or "")
            for k in range(tokenizer.get_vocab_size())]
