"""Token ids of whole texts, by a public tokenizer file and a memory of words.

Texts repeat their words, and a byte-level tokenizer never merges across a space.
So each worker cuts a text at its spaces, asks the tokenizer once for each new
piece and joins the stored ids.  Texts in which a space touches other white space
go to the tokenizer whole, since white-space runs are tokens of their own, and so do
texts that hold a special token.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False).ids``.
"""

from __future__ import annotations

import functools
import json
import os
import re

from tokenizers import Tokenizer

#: Pieces that one worker remembers, about 200 bytes each.  A full memory starts anew.
PIECES_KEPT = 600_000
#: A word of Latin letters that are one code point each, perhaps on a new line and with marks
#: behind it: three parts that the tokenizer never joins.
PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|%$&*#]*)")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others,
    in order, as the code points from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder(dict):
    """Maps a piece to its ids as little-endian bytes; None where it can't stand alone."""

    def __init__(self, path: str, id_bytes: int = 4):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            #: Such vocabularies drop white space and case, so that a piece has no leading space.
            self.drops_space = bool(json.load(f).get("normalizer"))
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        #: Each id as little-endian bytes.
        self.packed = [n.to_bytes(id_bytes, "little") for n in range(self.tokenizer.get_vocab_size())]
        #: Tokens such as an end mark are found in a text before it is cut into words.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.part = functools.lru_cache(1000)(self._part)

    def pack(self, *ids: int) -> bytes:
        """Ids as little-endian bytes."""
        return b"".join([self.packed[n] for n in ids])

    def _ids(self, text: str) -> bytes:
        return self.pack(*self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        if part.isascii():  # only the space and the line end are written otherwise
            written = part.replace(" ", self.letters[32]).replace("\n", self.letters[10])
        else:
            written = part.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.tokenize(written)])

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= PIECES_KEPT:
            self.clear()
        plain = PLAIN.fullmatch(piece)
        if plain:
            line, word, marks = plain.groups()
            if self.drops_space:
                word, line = word.lower(), ""
            elif not line:
                word = f" {word}"
            found = self._part(word)
            if line or marks:
                found = (self.part(line) if line else b"") + found + (self.part(marks) if marks else b"")
        elif self.drops_space:
            found = self._ids(piece)
        elif not piece or piece[-1].isspace():
            found = None
        else:
            found = self._ids(piece if piece[0] == "\n" else f" {piece}")
        if len(piece) < 100:
            self[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, none for null."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return self._ids(text)
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if first and not first[-1].isspace():
                return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a None among the pieces
            pass
        return self._ids(text)


@functools.lru_cache(maxsize=1)
def encoder(path: str, id_bytes: int = 4) -> Encoder:
    """This worker's encoder for a tokenizer file; two bytes hold the ids of up to 65,536 pieces."""
    return Encoder(path, id_bytes)
