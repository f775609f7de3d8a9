"""Token counts under a unigram reading of a vocabulary of pieces.

Of all ways to cut a word into pieces, the one with the highest sum of scores
counts. The best score of a prefix depends on the prefix alone, so words that
begin alike share the work: the distinct words of a slice of documents form a
trie, which is walked depth first, and each node's forward score and token
count are worked out once. The count at a word's last node is the word's.
"""

from __future__ import annotations

from functools import cache
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.memo import KEPT_WORDS
from quarry.llm.pieces import PieceVocabulary, model_path
from quarry.llm.staging import documents_of, map_columns

# How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


class TokenCounter:
    """Counts the pieces of texts and remembers the counts of words."""

    def __init__(self, path: str):
        self.vocabulary = PieceVocabulary(path)
        self._unknown = min(self.vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def _walk(self, words: list[str]) -> dict[str, int]:
        """Counts of sorted words; sorted order is the depth-first order of their trie."""
        scores, longest, unknown = self.vocabulary.scores, self.vocabulary.longest, self._unknown
        counts, previous = {}, ""
        best, tokens = [0.0], [0]  # along the path from the root to the current node
        for word in words:
            shared = len(commonprefix((previous, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = None, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and (top is None or best[start] + score > top):
                        top, count = best[start] + score, tokens[start] + 1
                if word[end - 1] not in scores and (top is None or best[end - 1] + unknown > top):
                    top, count = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode("utf-8"))
                best.append(top)
                tokens.append(count)
            counts[word] = tokens[-1]
            previous = word
        return counts

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [self.vocabulary.words(text) for text in texts]
        needed = set().union(*split)
        if len(self._counts) + len(needed) > KEPT_WORDS:
            self._counts = {}
        self._counts.update(self._walk(sorted(needed.difference(self._counts))))
        return [(len(words), sum(map(self._counts.__getitem__, words))) for words in split]


@cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a model file, loaded once by each Python worker."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of every document; a null text has none of either."""
    path = model_path(model)

    def count(doc_ids: list, texts: list[str | None]) -> dict[str, list]:
        found = token_counter(path).count([text or "" for text in texts])
        return {"doc_id": doc_ids, "n_pretokens": [w for w, _ in found], "n_tokens": [t for _, t in found]}

    return map_columns(documents, ["doc_id", "text"], count, "doc_id long, n_pretokens long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document of a data folder."""
    return count_tokens(documents_of(spark, data_dir))
