"""Token ids of whole texts from a tokenizer file, as fast as repeated words allow."""

from __future__ import annotations

import os
import re
import sys
import types
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Ids are stored as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Pieces remembered by a process unless it is told otherwise, about 50 MB.
MEMO = 250_000


class _UnevenSpace(Exception):
    """A text cannot be cut at every space."""


class TokenEncoder(dict):
    """Encodes texts piece by piece and remembers the ids of each piece.

    A text is cut before every single space between other characters, where no token can span, so the
    pieces' ids joined are those of the whole text. A text in which an added token is written out, such as an
    end mark, is encoded as a whole, since cuts and remembered words could break that token.
    Most pieces are one word of Latin letters. Those go straight to the tokenizer's model, in the characters
    that its normaliser and pre-tokenizer make of the letters one by one.

    When the newer half of the memory is full, only the older half is forgotten. A piece met again moves to the newer
    one, so recurring words stay.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")
    _LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
    _WORD = re.compile(rf" ?[{_LETTERS}]+")
    _TAIL = re.compile(rf"(?<=[{_LETTERS}])[!-&(-/:-@\[-^`{{-~]+\Z")

    def __init__(self, definition: str, memory: int = MEMO):
        super().__init__()
        self.half = memory // 2
        self.older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = {ord(c): self._prepared(c) for c in map(chr, range(32, 256)) if re.match(rf"[ {self._LETTERS}]", c)}

    def _prepared(self, letter: str) -> str:
        """What the model sees of a letter."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    def _whole(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece in self.older:
            ids = self.older[piece]
        elif piece[-1:].isspace() or piece[1:2].isspace():
            raise _UnevenSpace
        elif self._WORD.fullmatch(piece):
            ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.letters))]).tobytes()
        elif tail := self._TAIL.search(piece):
            ids = self[piece[:tail.start()]] + self[tail.group()]
        else:
            ids = self._whole(piece)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a text; NULL counts as empty."""
        text = text or ""
        if any(token in text for token in self.added):
            return self._whole(text)
        if "\0" not in text:
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
            except _UnevenSpace:
                pass
        starts = [0, *(m.start() for m in self._CUT.finditer(text)), len(text)]
        return b"".join([self._uneven(text[a:b]) for a, b in zip(starts, starts[1:])])

    def _uneven(self, piece: str) -> bytes:
        """Ids of a piece that may begin or end with several white-space characters."""
        try:
            return self[piece]
        except _UnevenSpace:
            return self._whole(piece)


def worker_encoder(definition: str, memory: int = MEMO) -> TokenEncoder:
    """The encoder of this Python process. It outlives a task, so the next one starts with its words."""
    kept = vars(sys.modules.setdefault("token_encoders", types.ModuleType("token_encoders")))
    if kept.get("made_for") != (definition, memory):
        kept.update(made_for=(definition, memory), encoder=TokenEncoder(definition, memory))
    return kept["encoder"]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
