"""Vocabularies of text pieces: loading, cutting texts into independent words, and decoding."""

from __future__ import annotations

import os
import re
from functools import cached_property

from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces

# A word with the spaces before it, one line end, or spaces that no word follows.
_WORDS = re.compile(" *[^ \n]+|\n| +")


def model_path(path: str | None = None) -> str:
    """The given model file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceVocabulary:
    """Pieces with ids and scores; characters outside the vocabulary become bytes.

    Raises ValueError for a vocabulary whose pieces reach from one word into
    the next, since words could then not be encoded one by one.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.texts: list[str | int] = []  # by id: the piece's text, or the byte it stands for
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            if model.is_byte(i):
                self.texts.append(int(piece[1:-1], 16))
            elif special:
                self.texts.append("" if model.is_control(i) else " ⁇ ")
            else:
                self.texts.append(piece.replace(SPACE, " "))
                self.ids[self.texts[-1]] = i
                self.scores[self.texts[-1]] = model.get_score(i)
        if any("\n" in piece or " " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError(f"{path} has pieces that reach beyond one word")

    @cached_property
    def byte_ids(self) -> dict[int, int]:
        return {byte: i for i, byte in enumerate(self.texts) if isinstance(byte, int)}

    @cached_property
    def first_text(self) -> int:
        """The first id after all ids of bytes."""
        return max(self.byte_ids.values(), default=-1) + 1

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text, which are encoded independently; an empty text has none."""
        return _WORDS.findall(" " + text.replace(SPACE, " ")) if text else []

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character outside the vocabulary gives an id for each of its bytes."""
        found = []
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend(map(self.byte_ids.__getitem__, piece.encode("utf-8")))
        return found

    def text_of(self, ids: list[int]) -> str:
        """The text of ids as it stands inside a longer text."""
        parts = [self.texts[i] for i in ids]
        if self.first_text <= min(ids, default=0):
            return "".join(parts)
        found, data = [], bytearray()
        for part in parts:
            if isinstance(part, int):
                data.append(part)
                continue
            if data:
                found.append(data.decode("utf-8", "replace"))
                data = bytearray()
            found.append(part)
        return "".join(found) + data.decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text of a whole document's ids, without the space that encoding put before it."""
        return self.text_of(ids).removeprefix(" ")
