"""Token ids of whole texts, as packed bytes, from a public tokenizer file."""

from __future__ import annotations

import os
import re
from struct import pack

DEFAULT_FILE = "word_bpe_49k.json"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"[!-&(-/:-@\[-`{-~]"  # ASCII marks but the apostrophe, which can join letters
_PROBES = ("Word", "word,", "Éa.", "straße!!", "über", "Ñ", "end...", "I", "Zq;", "a$$$")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Encoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    For tokenizers that drop white space, a text's ids are those of its
    space-separated parts, one after the other. Parts are remembered, up to a
    bound; plain words skip the normaliser and go straight to the library's
    merge model. Both short cuts are compared with the full tokenizer when the
    file is loaded and switched off if it works differently.
    """

    def __init__(self, path: str, remember: int = 500_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]
        self.as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        self.plain = re.compile(f"([{_LETTERS}]+)({_MARKS}*)").fullmatch
        self.parts = _Remembered(self._encode_part, remember)
        self.pieces = _Remembered(self._encode_piece, remember)
        self.by_parts = self._direct(" ".join(_PROBES) + "\n \nA b") == b"".join(map(self._direct, (*_PROBES, "A", "b")))
        if any(self._encode_part(p) != self._direct(p) for p in _PROBES):
            self.plain = lambda part: None

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_parts:
            return self._direct(text)
        return b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" ")))

    def _direct(self, text: str) -> bytes:
        return _packed(self.full.encode(text, add_special_tokens=False).ids)

    def _encode_part(self, part: str) -> bytes:
        if not (found := self.plain(part)):
            return self._direct(part)
        word, marks = found.groups()
        ids = self.pieces[word.lower()]
        return ids + self.pieces[marks] if marks else ids

    def _encode_piece(self, piece: str) -> bytes:
        """One run of lower-case letters or of marks."""
        piece = piece if piece.isascii() else piece.translate(self.as_bytes)
        return _packed([t.id for t in self.model.tokenize(piece)])


class _Remembered(dict):
    """Remembers at most ``size`` results; those not used lately go first."""

    def __init__(self, compute, size: int):
        self.compute, self.size, self.older = compute, size // 2, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


_loaded: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]
