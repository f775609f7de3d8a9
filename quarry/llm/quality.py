"""Quality rules over whole texts, applied as a short-circuit cascade.

Every document gets its base measures and a verdict. The base rules ask for at
least 20 words and for at most 30 % of the words inside repeated eight-word
runs. Further rules look for symbols, repeated lines, words said over and over, capitals, odd word
lengths and a lack of letters. A document is kept when no rule rejects it, so
the order of the rules changes only the cost: each rule's cost and share of
rejections are estimated on a sample, and the rules run in the order of
rejections per second, stopping at the first that rejects.
"""

from __future__ import annotations

import time
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache, cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import begin_step
from quarry.llm.staging import documents_of, map_columns
from quarry.llm.words import SEPARATORS, run_hashes, word_hashes

MIN_WORDS = 20
REPEAT_RUN_WORDS = 8
MAX_REPEAT_PERCENT = 30
# Characters of markup and tables that prose rarely has.
SYMBOLS = "#*$%&|<>"
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.5
MAX_STUTTER_SHARE = 0.3
MAX_CAPITAL_SHARE = 0.4
MIN_WORD_LETTERS, MAX_WORD_LETTERS = 2.5, 15.0
MIN_LETTER_SHARE = 0.6
# The order of the rules is estimated from so many partitions, and so many rows of each.
SAMPLE_PARTS, SAMPLE_ROWS = 8, 250

_KINDS = np.zeros(256, dtype=np.uint8)  # 1: starts a character of a word, 2: that character is a symbol
_KINDS[[b for b in range(256) if b & 0xC0 != 0x80 and b not in SEPARATORS]] = 1
_KINDS[list(SYMBOLS.encode())] = 2

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


@cache
def _letter_kinds() -> np.ndarray:
    """For every code point: 0 for no letter, 1 for a letter, 2 for a capital letter.

    Marks that combine with letters, such as vowel signs, count as letters.
    """
    every = map(chr, range(0x110000))
    kinds = (c.isalpha() + c.isupper() + (unicodedata.category(c) in ("Mn", "Mc")) for c in every)
    return np.fromiter(kinds, dtype=np.uint8, count=0x110000)


class Measures:
    """Measures of one text, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> np.ndarray:
        return word_hashes(self.data)

    @cached_property
    def kinds(self) -> np.ndarray:
        return np.bincount(_KINDS[np.frombuffer(self.data, dtype=np.uint8)], minlength=3)

    @cached_property
    def letters(self) -> np.ndarray:
        """Counts of other characters, small letters and capital letters."""
        codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return np.bincount(_letter_kinds()[codes], minlength=3)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def word_chars(self) -> int:
        return int(self.kinds[1] + self.kinds[2])

    @property
    def n_symbols(self) -> int:
        return int(self.kinds[2])

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip(SEPARATORS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of eight words that the text has twice or more."""
        runs = run_hashes(self.words, REPEAT_RUN_WORDS)
        _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1) if len(runs) else which
        if not len(starts):
            return 0
        steps = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + REPEAT_RUN_WORDS, -1)
        return int(np.count_nonzero(np.cumsum(steps)))


def too_short(m: Measures) -> bool:
    return m.n_words < MIN_WORDS


def repeats_itself(m: Measures) -> bool:
    return 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words


def has_symbols(m: Measures) -> bool:
    return m.n_symbols > MAX_SYMBOLS_PER_WORD * m.n_words


def repeats_lines(m: Measures) -> bool:
    return m.n_dup_lines > MAX_DUPLICATE_LINE_SHARE * len(m.lines)


def stutters(m: Measures) -> bool:
    return np.count_nonzero(m.words[1:] == m.words[:-1]) > MAX_STUTTER_SHARE * m.n_words


def shouts(m: Measures) -> bool:
    return m.letters[2] > MAX_CAPITAL_SHARE * m.word_chars


def has_odd_words(m: Measures) -> bool:
    return not MIN_WORD_LETTERS * m.n_words <= m.word_chars <= MAX_WORD_LETTERS * m.n_words


def lacks_letters(m: Measures) -> bool:
    return m.letters[1] + m.letters[2] < MIN_LETTER_SHARE * m.word_chars


Rule = Callable[[Measures], bool]
BASE_RULES: tuple[Rule, ...] = (too_short, repeats_itself)
FURTHER_RULES: tuple[Rule, ...] = (has_symbols, repeats_lines, stutters, shouts, has_odd_words, lacks_letters)


def rejected(measures: Measures, rules: Iterable[Rule]) -> bool:
    """True when a rule rejects the text; later rules are not evaluated."""
    return any(rule(measures) for rule in rules)


def order_rules(documents: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """The rules by rejections per second on a sample of documents, highest first.

    The sample is the first SAMPLE_ROWS rows of SAMPLE_PARTS partitions that lie
    evenly over the table; no other partition is read. It decides how fast the
    rules run, not what they find.
    """
    rules = list(rules)

    def trial(texts: list[str | None]) -> dict[str, list]:
        seconds, hits = [0.0] * len(rules), [0] * len(rules)
        for text in texts:
            for i, rule in enumerate(rules):
                measures = Measures(text)
                began = time.perf_counter()
                hits[i] += rule(measures)
                seconds[i] += time.perf_counter() - began
        return {"rule": list(range(len(rules))), "hits": hits, "seconds": seconds}

    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # of a row in its partition
    first = documents.select("text", place.alias("place")).filter(F.col("place") < SAMPLE_ROWS)
    trials = map_columns(first, ["text"], trial, "rule int, hits long, seconds double").rdd
    size = trials.getNumPartitions()
    drawn = sorted({i * size // SAMPLE_PARTS for i in range(SAMPLE_PARTS)}) if size else []
    hits, seconds = Counter(), Counter()
    for row in documents.sparkSession.sparkContext.runJob(trials, list, drawn):
        hits[row.rule] += row.hits
        seconds[row.rule] += row.seconds
    gain = {i: hits[i] / max(seconds[i], 1e-9) for i in seconds}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def measure_quality(documents: DataFrame) -> DataFrame:
    """doc_id, the base measures, base_failed and kept for every row of documents.

    A null text counts as a text without words and is rejected, like an empty
    one. Repeated rows are judged one by one. Other columns are ignored.
    """
    rules = order_rules(documents, FURTHER_RULES)

    def judge(ids: list, texts: list[str | None]) -> dict[str, list]:
        rows = []
        for text in texts:
            m = Measures(text)
            failed = rejected(m, BASE_RULES)
            rows.append(
                (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed,
                 not failed and not rejected(m, rules))
            )
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return {"doc_id": ids, **{name: [row[i] for row in rows] for i, name in enumerate(names)}}

    return map_columns(documents, ["doc_id", "text"], judge, f"doc_id long, {MEASURES}")


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of documents that no rule rejects, with all their columns."""
    rules = order_rules(documents, BASE_RULES + FURTHER_RULES)

    def is_good(texts):
        begin_step("keep_good")
        return texts.map(lambda text: not rejected(Measures(text), rules))

    return documents.filter(F.pandas_udf(is_good, "boolean")("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures and verdict for every document of a data folder."""
    return measure_quality(documents_of(spark, data_dir))
