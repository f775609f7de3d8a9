"""Encoding and decoding with a merge-type vocabulary of pieces.

Merging always joins the best-scored adjacent pair of pieces first. The same
result comes from one pass over the prefixes of a word. The encoding of every
prefix ends in exactly one piece, and that piece is the one that (a) matches
the end of the prefix, found by an automaton over all pieces, and (b) is
compatible with the last piece of the prefix before it: merging the two pieces'
joined text gives the two pieces back. A table keeps that last piece for every
prefix, and the ids are read off it from the end.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.memo import WordTable
from quarry.llm.pieces import PieceVocabulary, model_path
from quarry.llm.staging import documents_of, map_columns

# Words of which the ids and the decoded text are kept.
KEPT = 1_000_000


class PieceTokenizer:
    """Encodes and decodes texts; words are encoded once and remembered."""

    def __init__(self, path: str):
        self.vocabulary = PieceVocabulary(path)
        self._automaton = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            self._automaton.add_word(piece, len(piece))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in self.vocabulary.ids if len(piece) == 1)
        self._compatible = WordTable(self._stay_apart)
        self._encoded = WordTable(self._encode_word, KEPT)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by repeated merging: best score first, leftmost of equals."""
        scores, pieces = self.vocabulary.scores, list(text)
        while True:
            joined = [(-scores[pair], i) for i in range(len(pieces) - 1) if (pair := pieces[i] + pieces[i + 1]) in scores]
            if not joined:
                return pieces
            i = min(joined)[1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return self.merge("".join(pair)) == [piece for piece in pair if piece]

    def pieces(self, word: str) -> list[str]:
        """Pieces of one word from the table of its prefixes' last pieces."""
        compatible = self._compatible
        last: list[str | None] = [None] * (len(word) + 1)
        last[0] = ""
        if not self._characters.issuperset(word):
            last[1:] = [None if c in self._characters else c for c in word]
        for end, size in self._automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is not None and compatible[before, word[end - size : end]]:
                    last[end] = word[end - size : end]
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _encode_word(self, word: str) -> tuple[str, str]:
        ids = self.vocabulary.ids_of(self.pieces(word))
        return ",".join(map(str, ids)), self.vocabulary.text_of(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [i for word in self.vocabulary.words(text) for i in self.vocabulary.ids_of(self.pieces(word))]

    def round_trip(self, text: str) -> tuple[str, str]:
        """Decimal ids joined by commas, and the text that they decode to."""
        found = list(map(self._encoded.__getitem__, self.vocabulary.words(text)))
        return ",".join([ids for ids, _ in found]), "".join([part for _, part in found]).removeprefix(" ")


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a model file, loaded once by each Python worker."""
    return PieceTokenizer(path)


def add_token_ids(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and token_ids (array of int) of every document; a null text has none."""
    path = model_path(model)

    def encode(ids: list, texts: list[str | None]) -> dict[str, list]:
        return {"doc_id": ids, "token_ids": [piece_tokenizer(path).encode(text or "") for text in texts]}

    return map_columns(documents, ["doc_id", "text"], encode, "doc_id long, token_ids array<int>")


def token_digests(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document.

    The digests are those of the ids in decimal, joined by commas, and of the
    text that they decode to. A null text counts as empty and has no tokens.
    """
    path = model_path(model)

    def digest(doc_ids: list, texts: list[str | None]) -> dict[str, list]:
        tokenizer = piece_tokenizer(path)
        counts, id_digests, text_digests = [], [], []
        for text in texts:
            ids, decoded = tokenizer.round_trip(text or "")
            counts.append(ids.count(",") + bool(ids))
            id_digests.append(sha256(ids.encode()).hexdigest())
            text_digests.append(sha256(decoded.encode()).hexdigest())
        return {"doc_id": doc_ids, "n_tokens": counts, "ids_sha256": id_digests, "decoded_sha256": text_digests}

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_columns(documents, ["doc_id", "text"], digest, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests for the documents of a data folder."""
    return token_digests(documents_of(spark, data_dir))
