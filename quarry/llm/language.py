"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with the counts
of the bytes that followed them. A byte is coded in its longest known context;
if it never followed that context, an escape is coded and the next shorter
context is tried, without the bytes already ruled out. The number of escapes
seen is the number of different bytes that followed. The language with the
shortest code for the whole text is predicted.

Contexts begin at the space before a word, so a word has one code length per
language wherever it stands, and it is worked out once.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import WordTable
from quarry.llm.staging import documents_of, map_columns

CONTEXT_BYTES = 4
# Labelled documents that each language's tree is grown from, drawn by a hash of the row.
TRAINING_DOCUMENTS = 1000
UNDETERMINED = "und"
# Memory of a worker's table of words: about a million words of four languages.
WORD_TABLE_BYTES = 160_000_000
# Memory of its table of contexts: about 600,000 contexts of four languages.
GRAM_TABLE_BYTES = 200_000_000
# Words of a text, and bytes of a word, that are worked out at a time.
WORDS_AT_ONCE = 100_000
GRAMS_AT_ONCE = 10_000


def grams(word: str) -> Iterator[bytes]:
    """Every byte of a word with the context before it, the context first."""
    data = b" " + word.lower().encode("utf-8") + b" "
    return (data[max(0, i - CONTEXT_BYTES) : i + 1] for i in range(1, len(data)))


class LanguageModel:
    """Code lengths of texts under frozen counts per language."""

    def __init__(self, counts: dict[str, dict[bytes, int]]):
        self.languages = sorted(counts)
        self._trees = [self._tree(counts[language]) for language in self.languages]
        self._start()

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "_trees": self._trees}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _start(self) -> None:
        kept = GRAM_TABLE_BYTES // (200 + 32 * len(self.languages))
        self._byte_bits = WordTable(lambda gram: [self._code_length(tree, gram) for tree in self._trees], kept)
        self._forget_words()

    def _forget_words(self) -> None:
        self._rows: dict[str, int] = {}
        self._bits = array("d")
        self._bytes = 0

    @staticmethod
    def _tree(counts: dict[bytes, int]) -> dict[bytes, dict[int, int]]:
        tree: dict[bytes, dict[int, int]] = defaultdict(dict)
        for gram, count in counts.items():
            for start in range(len(gram)):
                after = tree[gram[start:-1]]
                after[gram[-1]] = after.get(gram[-1], 0) + count
        return dict(tree)

    @staticmethod
    def _code_length(tree: dict[bytes, dict[int, int]], gram: bytes) -> float:
        """Bits for the last byte of a gram after the bytes before it."""
        byte, bits, ruled_out = gram[-1], 0.0, set()
        for start in range(len(gram)):
            after = tree.get(gram[start:-1])
            if not after:
                continue
            left = {b: n for b, n in after.items() if b not in ruled_out}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if byte in left:
                return bits - log2(left[byte] / total)
            bits -= log2(len(left) / total)
            ruled_out.update(left)
        return bits + log2(max(1, 256 - len(ruled_out)))

    def _add(self, word: str) -> None:
        self._rows[word] = len(self._rows)
        self._bytes += 120 + 2 * len(word) + 8 * len(self.languages)
        total = [0.0] * len(self.languages)
        found = grams(word)
        while some := list(islice(found, GRAMS_AT_ONCE)):
            total = list(map(sum, zip(total, *map(self._byte_bits.__getitem__, some), strict=True)))
        self._bits.extend(total)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits for a whole text, one number per language."""
        total, every = np.zeros(len(self.languages)), text.split()
        for start in range(0, len(every), WORDS_AT_ONCE):
            words = every[start : start + WORDS_AT_ONCE]
            if self._bytes > WORD_TABLE_BYTES:
                self._forget_words()
            for word in set(words).difference(self._rows):
                self._add(word)
            rows = np.fromiter(map(self._rows.__getitem__, words), dtype=np.int64, count=len(words))
            total += np.frombuffer(self._bits).reshape(-1, len(self.languages))[rows].sum(axis=0)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its share of the probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Grow the trees from a table with the columns doc_id, text and lang.

    About so many rows of each language are drawn, or all if it has no more.
    """
    rows = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 50)) / float(1 << 50)
    drawn = rows.join(F.broadcast(sizes), "lang").filter(place * F.col("rows") < documents)

    def count(texts: list[str], languages: list[str]) -> dict[str, list]:
        found: Counter = Counter()
        for language, words in ((lang, Counter(text.split())) for lang, text in zip(languages, texts, strict=True)):
            for word, times in words.items():
                for gram in grams(word):
                    found[language, gram] += times
        return {"lang": [k[0] for k in found], "gram": [k[1] for k in found], "times": list(found.values())}

    counts: dict[str, dict[bytes, int]] = defaultdict(dict)
    found = map_columns(drawn, ["text", "lang"], count, "lang string, gram binary, times long", text="text")
    for row in found.groupBy("lang", "gram").agg(F.sum("times").alias("times")).collect():
        counts[row.lang][bytes(row.gram)] = row.times
    return LanguageModel(counts)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    The model learns from the text and lang of documents that are not held out.
    A text without letters, or null, is undetermined, and so is every text when
    no row has a label.
    """
    model = fit_languages(documents.filter(~held_out(F.col("doc_id"))))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(ids: list, held: list, texts: list[str | None]) -> dict[str, list]:
        found = [shared.value.predict(text) for text in texts]
        return {"doc_id": ids, "held_out": held, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    schema = "doc_id long, held_out boolean, lang_pred string, score double"
    return map_columns(rows, rows.columns, predict, schema, text="text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of the documents of a data folder."""
    return identify_languages(documents_of(spark, data_dir))
