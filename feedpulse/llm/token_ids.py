"""Token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable

from tokenizers import Tokenizer

from feedpulse.llm.worker_memory import remembered

#: Most words and most other pieces whose ids are remembered (about 200 MB), and the longest of them.
_REMEMBERED, _PIECES, _LONGEST = 1_000_000, 100_000, 64
#: Parts made of Latin letters, plain punctuation and single line feeds only, for which the
#: byte-level split is the same as this pattern's; all others are split by the library.
_LETTERS, _MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r"!\"#$%&()*+,./:;<=>?@\[\]^_`{|}~-"
_ENDS = frozenset(".,;:!?")
_PIECE = re.compile(f" ?[{_LETTERS}]+| ?[{_MARKS}]+|\n")
_PLAIN = re.compile(f" [{_LETTERS}{_MARKS}](?:[{_LETTERS}{_MARKS}]|\n(?!\n|$))*")


def _byte_spelling() -> str:
    """The byte-level alphabet: visible Latin-1 characters stand for their own byte, the
    other bytes get the characters from U+0100 on, in order."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


_SPELLING = _byte_spelling()


def default_tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _NoWord(Exception):
    """What follows a space is white space or nothing, so that space begins no word."""


class _Words(dict):
    """Word -> ids of a space and the word.

    Words that were not looked up for long are forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            if not word or word[0].isspace():
                raise _NoWord
            ids = self._encode(word)
        if len(word) <= _LONGEST:
            self[word] = ids
        return ids

    def age(self) -> None:
        """Begin anew if half of the remembered words are new."""
        if len(self) > _REMEMBERED // 2:
            self._earlier = dict(self)
            self.clear()


class TokenEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, adding no special tokens.

    Ids come as little-endian unsigned 32-bit integers.  A space before a visible character
    always begins a new word of the byte-level split, so the parts between such spaces are
    encoded independently, and the ids of recently seen parts are reused.  A text that
    spells out one of the file's special tokens is encoded as a whole.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known = _Words(self._encode_word)
        self._pieces: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        """Ids of one piece of the byte-level split."""
        spelt = charmap_decode(piece.encode(), "strict", _SPELLING)[0]
        return array("I", [token.id for token in self._merge(spelt)]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        # Letters alone are one piece of the byte-level split, and a mark behind them another.
        if word.isalpha():
            return self._merged(" " + word)
        if word[-1] in _ENDS and word[:-1].isalpha():
            return self._known[word[:-1]] + self._piece(word[-1])
        return self._encode(" " + word)

    def _encode(self, part: str) -> bytes:
        if not _PLAIN.fullmatch(part):
            found = [token for piece, _ in self._split(part) for token in self._merge(piece)]
            return array("I", [token.id for token in found]).tobytes()
        return b"".join(map(self._piece, _PIECE.findall(part)))

    def _piece(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():
            return self._known[piece[1:]]
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._merged(piece)
            if len(piece) <= _LONGEST:
                self._pieces[piece] = ids
        return ids

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(special in text for special in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self._known.age()
        if len(self._pieces) > _PIECES:
            self._pieces.clear()
        first, *words = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self._known.__getitem__, words))
        except _NoWord:
            first, *words = re.split(r" (?=\S)", text)
            return self._encode(first) + b"".join(map(self._known.__getitem__, words))


def shared_encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this Python worker, kept between tasks with the words it knows."""
    return remembered(TokenEncoder, tokenizer_file)
