"""Token ids of texts, encoded piece by piece so that common pieces are encoded once."""

from __future__ import annotations

import re
import sys
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

#: A piece that ends in marks behind a letter.
_ENDING = re.compile(rb"(.*[a-z])([!-&(-/:-@\[-`{-~]+)", re.S)
#: Pieces remembered by one worker process; beyond them it starts to collect afresh.
REMEMBERED = 800_000


class TextEncoder(dict):
    """Ids of a public tokenizer's file, equal to encoding each text as a whole.

    For tokenizers that ignore case and white space and never join a letter with
    the punctuation behind it.  White space therefore always ends a piece, and so
    does the boundary between a word and the marks that close it.  The dictionary
    maps the pieces met so far to their ids, as little-endian 32-bit numbers.

    Tokens added to the vocabulary, such as ``<|endoftext|>``, are found before a
    text is cut into words, so texts that may hold one are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> bytes:
        if parts := _ENDING.fullmatch(piece):
            self[piece] = self[parts[1]] + self[parts[2]]
            return self[piece]
        if piece.isalpha():  # ASCII letters reach the vocabulary as they are
            ids = [token.id for token in self.tokenizer.model.tokenize(piece.decode())]
            self[piece] = np.array(ids, "<u4").tobytes()
        else:
            self[piece] = self._whole(piece).tobytes()
        return self[piece]

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of one UTF-8 text; none for NULL."""
        if len(self) > REMEMBERED:
            self.clear()
        lower = text.lower() if text else b""
        if any(token in lower for token in self.added):
            return self._whole(text)
        pieces = lower.split()
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), "<u4")


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for as long as the worker process lives.

    A task's own modules are rebuilt for every task, so the encoder is held by the
    interpreter instead: what one task has encoded, the next need not encode again.
    """
    held = sys.modules.setdefault("folio_text_encoders", ModuleType("folio_text_encoders")).__dict__
    if path not in held:
        held[path] = TextEncoder(path)
    return held[path]
