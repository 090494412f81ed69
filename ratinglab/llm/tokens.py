"""Token ids of text pieces that the tokenizer treats apart from their neighbours, each encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable

from tokenizers import Tokenizer

#: Pieces whose encoding a worker remembers.
REMEMBERED = 1_000_000
#: Marks whose run at the end of a piece the tokenizers split from a letter or digit before it.
MARKS = ".,;:!?#$%&*"
#: Letters below this one stay single letters when they are normalised or put in lower case.
LATIN_END = "\u0130"

# White space as the tokenizers see it: Python's also has the four separators x1c to x1f.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_SEPARATOR = re.compile(r"[\x1c-\x1f]")
_WORD = re.compile(f"{_OTHER}+")
_PIECE = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")

# The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = dict(zip([b for b in range(256) if b not in _SEEN], range(256, 512)))


def byte_letters(text: str) -> str:
    """``text`` as a byte-level tokenizer's model reads it."""
    return text.encode().decode("latin-1").translate(_BYTE_LETTERS)


def words(text: str) -> list[str]:
    """The stretches of ``text`` between white space."""
    return _WORD.findall(text) if _SEPARATOR.search(text) else text.split()


def pieces(text: str) -> list[str]:
    """``text`` cut before each white space that follows something else."""
    return _PIECE.findall(text)


class Encodings(dict):
    """Piece to ``value(tokenizer, ids)``; of ``REMEMBERED`` pieces, those not used for long are forgotten first.

    Marks that end a word are tokens of their own, so the word is looked up
    without them and ``join`` puts the values of the two together. A word of
    letters below ``plain_end`` (ASCII by default) goes straight to the
    tokenizer's model, as ``prepared``.
    """

    def __init__(self, path: str, value: Callable[[Tokenizer, list[int]], object], join: Callable[[list], object],
                 prepared: Callable[[str], str], plain_end: str = "\x80"):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.value, self.join, self.prepared, self.plain_end = value, join, prepared, plain_end
        self.older: dict[str, object] = {}

    def ids(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha() and (piece.isascii() or max(piece) < self.plain_end):
            return [token.id for token in self.model.tokenize(self.prepared(piece))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def splits_before_mark(self, letter: str) -> bool:
        """Whether ``letter`` still ends in a letter or digit once the tokenizer has normalised it."""
        if letter.isascii() or not self.tokenizer.normalizer:
            return letter.isalnum()
        return letter.isalnum() and self.tokenizer.normalizer.normalize_str(letter)[-1:].isalnum()

    def __missing__(self, piece: str) -> object:
        found = self.older.get(piece)
        if found is None:
            word = piece.rstrip(MARKS)
            if len(word) < len(piece) and self.splits_before_mark(word[-1:]):
                found = self.join([self[word], self[piece[len(word):]]])
            else:
                found = self.value(self.tokenizer, self.ids(piece))
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = found
        return found
