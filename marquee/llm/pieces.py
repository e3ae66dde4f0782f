"""Exact encoding of texts with a piece tokenizer file, part by part.

Pieces hold spaces only in front of a word and no newline, so no piece joins
two words, nor ASCII letters or digits with ASCII marks.  Every distinct part is
encoded once per worker, and the joined results equal encoding the whole text.
"""

from __future__ import annotations

import functools
import re

from marquee.llm.tokens import pack_ids
from marquee.llm.word_table import WordTable

SPACE = "▁"
LETTERS, MARKS, OTHERS = "[A-Za-z0-9]+", r"[!-/:-@\[-`{-~]+", r"[^ \n!-~]+"
#: A newline, or spaces and what follows up to where ASCII letters or digits meet ASCII marks.
PARTS = re.compile(f"\n| *(?:{LETTERS}|{MARKS}|(?={OTHERS}))(?:{OTHERS}(?:{LETTERS}|{MARKS})?)*| +")


@functools.cache
def processor(path: str):
    """The tokenizer of a file whose pieces allow encoding by words; other files raise ``ValueError``."""
    from sentencepiece import SentencePieceProcessor

    found = SentencePieceProcessor(model_file=path)
    for k in range(found.vocab_size()):
        piece = found.id_to_piece(k)
        special = found.is_byte(k) or found.is_control(k) or found.is_unknown(k)
        if not special and PARTS.fullmatch(piece.replace(SPACE, " ")) is None:
            raise ValueError(f"{path}: piece {piece!r} joins parts that are encoded apart")
    return found


def parts_of(text: str) -> list[str]:
    """The parts of a text that are encoded apart; the tokenizer puts one space before the text."""
    return PARTS.findall(" " + text.replace(SPACE, " ")) if text else []


def encode_part(path: str, part: str, kind: type = int) -> list:
    """Ids (or pieces, with ``kind=str``) of a part as it stands inside a text."""
    if part[:1] == " ":
        return processor(path).encode(part[1:], out_type=kind) or processor(path).encode("\n", out_type=kind)[:1]
    return processor(path).encode("\n" + part, out_type=kind)[2:]


class PieceEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, without begin or end marks."""

    def __init__(self, path: str):
        self.parts = WordTable(lambda part: pack_ids(encode_part(path, part)))

    def __call__(self, text: str | None) -> bytes:
        return b"".join(map(self.parts.__getitem__, parts_of(text or "")))


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def piece_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a piece tokenizer file stands for."""
    model = processor(path)
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace(SPACE, " ").encode()
            for k, piece in enumerate(pieces)]
