"""Groups of spellings: words that differ by one letter, and the common word behind a rare one.

All words of a corpus are counted. Two words are near when one inserted,
deleted or replaced letter turns one into the other. A rare word's form is the
most frequent of its near words, if that is many times as frequent; following
forms leads to the root of a group.

Near words are searched in blocks of the vocabulary. A block has one set of
words, kept as the bits of an integer, for every letter at every position. One
pass over a word's letters combines these sets with the sets of the positions
beside them, and so finds all words of the block with no error and with one.

Blocks are made so that no near pair is missed and none is found twice. Of the
longer word of a pair, everything before and after the error is the same in
both. So words are dealt out by what they have outside a window, first outside
either half. A block with too many words is dealt out again by the halves of its
window. Outside a window of one letter at most one word per letter remains.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_columns, stage, text_slices

MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
# Words in a block; one whose window has a single letter is never larger than the alphabet.
BLOCK_WORDS = 1024
# Different words that a task counts before it hands their counts on.
COUNTED_WORDS = 200_000

# Letters of the Latin-1 range; capitals from A to Z count as small letters.
LETTERS = r"a-zÀ-ÿ"
_SMALL = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

WINDOW = ["frame", "start", "end"]
KEY = [*WINDOW, "before", "after"]


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n, the number of its occurrences in all texts, for words of enough letters.

    A word is a run of letters that is as long as possible. A null text has none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )

        for part in text_slices(batches, "text"):
            for text in part["text"].cast(pa.binary()).to_pylist():
                counts.update(pattern.findall((text or b"").translate(_SMALL).decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Block:
    """Words of one frame, with the set of words for every position and letter.

    Positions count from the end. Words have as many letters as the frame or one
    less. `start` is where the window of the block begins in the frame.
    """

    def __init__(self, words: list[str], frame: int, start: int):
        self._shared_end = frame - start
        self._frame = frame
        self._all = (1 << len(words)) - 1
        self._full = 0
        self._having: defaultdict[int, defaultdict[str, int]] = defaultdict(lambda: defaultdict(int))
        for i, word in enumerate(words):
            for place, letter in enumerate(reversed(word)):
                self._having[place][letter] |= 1 << i
            if len(word) == frame:
                self._full |= 1 << i

    def near(self, word: str) -> int:
        """The set of near words, without those that an earlier window of the frame finds.

        An earlier window finds the words that end like this one from `start` on.
        Two words shorter than the frame meet in the frame of their own length.
        """
        exact, replaced, longer, shorter, earlier = self._all, 0, self._all, 0, 0
        behind, here = {}, self._having[0]
        for place, letter in enumerate(reversed(word), 1):
            ahead = self._having[place]
            matched = exact & here.get(letter, 0)
            replaced = replaced & here.get(letter, 0) | exact ^ matched
            shorter = shorter & behind.get(letter, 0) | exact
            longer = longer & ahead.get(letter, 0) | matched
            exact = matched
            behind, here = here, ahead
            if place == self._shared_end:
                earlier = exact
        if len(word) == self._frame:
            found = replaced & self._full | shorter & ~self._full
        else:
            found = longer & self._full
        return found & ~earlier


def _outside_windows(rows: DataFrame) -> DataFrame:
    """Rows with the letters before and after their window, which all words of a block share."""
    return rows.withColumns(
        {"before": F.left("word", F.col("start")), "after": F.right("word", F.col("frame") - F.col("end"))}
    )


def _halve_windows(rows: DataFrame) -> DataFrame:
    """Every row twice, with the first and the second half of its window."""
    half = F.expr("(start + end) div 2").cast("int")
    halves = F.array(F.struct("start", half.alias("end")), F.struct(half.alias("start"), "end"))
    return _outside_windows(rows.select("word", "n", "frame", F.inline(halves)))


def blocks(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of at most so many words, most frequent first: the columns of KEY, words and counts.

    Each pair of near words shares a block. Blocks of a single word are left out.
    """
    length = F.char_length("word")
    frames = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("frame"))
    current = stage(_halve_windows(frames.withColumns({"start": F.lit(0), "end": F.col("frame")})), "spelling-windows")
    settled = []
    while True:
        can_split = F.col("end") - F.col("start") > 1
        sizes = current.filter(can_split).groupBy(*KEY).count()
        crowded = stage(sizes.filter(F.col("count") > block_words).select(*KEY), "crowded-blocks")
        if crowded.isEmpty():
            settled.append(current)
            break
        settled.append(current.join(crowded, KEY, "left_anti"))
        current = stage(_halve_windows(current.join(crowded, KEY, "left_semi")), "spelling-windows")
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("minus"), "word")))
    return (
        every.groupBy(*KEY).agg(ranked.alias("ranked")).filter(F.size("ranked") > 1)
        .select(*WINDOW, F.col("ranked.word").alias("words"), F.transform("ranked.minus", lambda m: -m).alias("counts"))
    )


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, n_near and best (count and word) of every word that has near words."""

    def search(frames: list[int], starts: list[int], groups: list[list[str]], counts: list[list[int]]) -> dict[str, list]:
        rows = []
        for frame, start, group, sizes in zip(frames, starts, groups, counts, strict=True):
            block = Block(group, frame, start)
            for word in group:
                if near := block.near(word):
                    best = (near & -near).bit_length() - 1  # the lowest bit is the most frequent word
                    rows.append((word, near.bit_count(), sizes[best], group[best]))
        return {name: [row[i] for row in rows] for i, name in enumerate(("word", "n_near", "n", "near"))}

    found = map_columns(
        blocks(words, block_words), ["frame", "start", "words", "counts"], search, "word string, n_near long, n long, near string"
    )
    best = F.min(F.struct((-F.col("n")).alias("minus"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for every row of word and form: the end of the chain of forms.

    Every round doubles the steps taken. A form is more frequent than its
    variant, so chains end, after as many steps as the largest count has digits.
    """
    current = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = current.join(onward, "root", "left")
        moved = stage(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        current = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return current


def group_spellings(
    documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word that is long and frequent enough.

    n counts occurrences in all texts and n_near the near words. form is the most
    frequent near word, the smallest in code-point order among equals, if it is
    `form_ratio` times as frequent, else null, as is its count form_n. root is the
    last form in the chain from this word, or the word itself. A null text has no
    words, repeated rows count each, and other columns are ignored.
    """
    words = stage(count_words(documents, min_letters).filter(F.col("n") >= min_count), "vocabulary")
    near = near_words(words, block_words)
    is_form = -F.col("best.minus") >= form_ratio * F.col("n")
    judged = stage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
