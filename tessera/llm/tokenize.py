"""Token ids of whole texts by a tokenizer file, one word at a time.

Words repeat, and byte-pair merges never cross the white space between them, so
each worker keeps the ids of the words that it has seen. Words of Latin letters,
digits and ASCII signs are split here and go straight to the library's merges,
which takes half as long as the library's whole way from text to ids.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

#: Unicode white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it; other white space in the runs that byte-level tokenizers make of it.
_WITH_SPACE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORDS = re.compile(f"[^{_SPACE}]+")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f" ?[!-~{_LETTERS}]+")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Pieces of a plain word that byte-level tokenizers merge by themselves.
_BYTE_LEVEL_PIECES = re.compile(f"{_ENDINGS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^ 0-9{_LETTERS}]+")
#: The same for tokenizers that split by ``_WORD_RULE``, after lower-casing.
_WORD_PIECES = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")
_WORD_RULE = _ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words whose ids a worker keeps; then it starts anew.
CACHED_WORDS = 400_000
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, to be sent to the tasks. ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def plain_pieces(definition: dict) -> Callable[[str], list[str]] | None:
    """How the tokenizer splits a plain word before merging, or None where that isn't known."""
    if definition["model"]["type"] != "BPE" or not all(token["special"] for token in definition["added_tokens"]):
        return None
    match definition["normalizer"], definition["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PIECES.findall
        case ({"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}}, {"type": "Lowercase"}]},
              {"type": "Sequence", "pretokenizers": [
                  {"type": "Split", "pattern": {"Regex": rule}, "behavior": "Removed", "invert": True},
                  {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}) if rule == _WORD_RULE:
            return lambda word: _WORD_PIECES.findall(word.lower())
    return None


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, found when first asked for."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.pieces = plain_pieces(json.loads(definition))
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_signs = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(256) if _PLAIN.fullmatch(chr(c)) or c == 32}
        self.space = self.byte_signs[32]

    def __missing__(self, word: str) -> bytes:
        if self.pieces is None or not _PLAIN.fullmatch(word):
            found = self.tokenizer.encode([word], is_pretokenized=True, add_special_tokens=False).ids
            return self.keep(word, struct.pack(f"<{len(found)}I", *found))
        pieces = self.pieces(word)
        ids = b"".join([self.get(piece) or self.merged(piece) for piece in pieces])
        return ids if pieces == [word] else self.keep(word, ids)

    def merged(self, piece: str) -> bytes:
        signs = piece.replace(" ", self.space) if piece.isascii() else piece.translate(self.byte_signs)
        found = [token.id for token in self.merge(signs)]
        return self.keep(piece, struct.pack(f"<{len(found)}I", *found))

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts as the tokenizer of ``definition`` does without special
    tokens; strings that look like special tokens are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        steps = json.loads(definition)["pre_tokenizer"]
        keeps_space = steps["type"] == "ByteLevel" and steps["use_regex"]
        self.pattern = _WITH_SPACE if keeps_space else _WORDS
        self.known = WordIds(definition)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, the end id last."""
        end = struct.pack("<I", END_ID)
        return [b"".join(map(self.known.__getitem__, self.pattern.findall(text or ""))) + end for text in texts]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, kept between tasks."""
    return WordTokenizer(definition)
