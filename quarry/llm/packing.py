"""Packing of tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths decides how pieces combine, and it has as
many bins as a sequence has tokens, however large the corpus. Patterns of up
to three lengths that fill a sequence exactly are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded
down, and what is left over is packed best-fit, longest first. The plan says,
for runs of equally long pieces, which sequences they go to; every piece finds
its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.memo import WordTable, keep
from quarry.llm.staging import documents_of, map_columns, stage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are ranked in this many groups, so no task ranks them all.
RANK_GROUPS = 256
# The fit has converged when a sweep lowers the squared error by less than this share of the error at first.
FIT_GAIN = 0.002
# Lengths with more than this share of the pieces also combine where they leave room, in patterns of so many.
FREQUENT_SHARE = 0.04
FREQUENT_DOCUMENTS = 6
TOKENIZER_FILE = "word_bpe_49k.json"
# Words in each table of the tokenizer, about 80 MB.
KEPT = 300_000


# From this character on, letters and their small forms depend on the version of Unicode,
# so the tokenizer itself splits such words.
BEYOND_LATIN = "\u0250"
# How the tokenizer splits lower-case text; white space ends a part and is dropped.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def _printable_bytes() -> dict[int, int]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class TextTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, the same as the tokenizer's own.

    The vocabulary's merges never cross white space, so each distinct word is
    worked out once.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._hidden = _printable_bytes()
        self._parts = regex.compile(PARTS)
        self._merged = WordTable(self._merge, KEPT)
        self._words = WordTable(self._join, KEPT)

    def _merge(self, part: str) -> bytes:
        if not (part.isascii() and part.isalpha()):
            part = part.encode().decode("latin-1").translate(self._hidden)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(part)]).tobytes()

    def _join(self, word: str) -> bytes:
        if word and max(word) >= BEYOND_LATIN:
            return self._whole(word)
        small = word.lower()
        if small.isalpha():
            return self._merge(small)
        return b"".join(map(self._merged.__getitem__, self._parts.findall(small)))

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return self._whole(text)
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, loaded once by each Python worker while it cuts documents."""
    return keep(("text tokenizer", path), lambda: TextTokenizer(path))


def token_pieces(documents: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every document.

    A document is its token ids and an end id. Only documents longer than a
    sequence are cut. A null text is an empty one, so it has one token.
    """
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def cut(ids: list, texts: list[str | None]) -> dict[str, list]:
        tokenizer, rows = text_tokenizer(tokenizer_path), []
        for doc_id, text in zip(ids, texts, strict=True):
            data = tokenizer.encode(text or "") + end
            for piece, at in enumerate(range(0, len(data), 4 * longest)):
                part = data[at : at + 4 * longest]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_columns(documents, ["doc_id", "text"], cut, schema)


def exact_patterns(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Two or three of the lengths that occur, wherever they fill a sequence exactly."""
    full = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:full])
    present = set(lengths.tolist())
    patterns = [(int(a), full - int(a)) for a in lengths if 2 * a <= full and full - int(a) in present]
    for a in lengths.tolist():
        for b in lengths[(lengths >= a) & (2 * lengths <= full - a)].tolist():
            if full - a - b in present:
                patterns.append((a, b, full - a - b))
    return patterns


def close_patterns(histogram: np.ndarray) -> list[list[tuple[int, ...]]]:
    """Patterns of the most frequent lengths that leave too little room for another, by room left.

    Where few lengths dominate, often none of them add up to a full sequence.
    """
    full = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:full] > FREQUENT_SHARE * histogram.sum()).tolist()
    by_total: dict[int, list[tuple[int, ...]]] = {}

    def extend(pattern: tuple[int, ...], total: int, first: int) -> None:
        if pattern and total + lengths[0] > full:
            by_total.setdefault(total, []).append(pattern)
        elif len(pattern) < FREQUENT_DOCUMENTS:
            for i in range(first, len(lengths)):
                if total + lengths[i] <= full:
                    extend((*pattern, lengths[i]), total + lengths[i], i)

    if lengths:
        extend((), 0, 0)
    return [by_total[total] for total in sorted(by_total, reverse=True)]


def fit_patterns(histogram: np.ndarray, patterns: list[tuple[int, ...]]) -> list[tuple[tuple[int, ...], int]]:
    """Whole repeat counts for the patterns that come closest to the histogram, and never exceed it.

    histogram[n] counts the pieces of length n. Each sweep of the least-squares
    fit sets one pattern's count after another to its best value, not below 0,
    until a sweep gains next to nothing.
    """
    rest = histogram.astype(float).tolist()
    counts = [0.0] * len(patterns)
    squares = [sum(map(pattern.count, pattern)) for pattern in patterns]
    error = float(np.square(rest).sum())
    least_gain, before = FIT_GAIN * error, float("inf")
    while patterns and before - error > least_gain:
        before = error
        for i, pattern in enumerate(patterns):
            old = counts[i]
            new = max(0.0, old + sum([rest[n] for n in pattern]) / squares[i])
            if new != old:
                counts[i] = new
                for n in pattern:
                    rest[n] -= new - old
        error = float(np.square(rest).sum())
    left = histogram.astype(int).tolist()
    chosen = []
    for i in sorted((i for i in range(len(patterns)) if counts[i] > 0.5), key=lambda i: -counts[i]):
        repeats = min(round(counts[i]), *(left[n] // patterns[i].count(n) for n in patterns[i]))
        if repeats > 0:
            chosen.append((patterns[i], repeats))
            for n in patterns[i]:
                left[n] -= repeats
    return chosen


def plan_packing(histogram: np.ndarray) -> np.ndarray:
    """Runs (length, first rank, first sequence, offset), sorted by length and rank.

    The pieces of one length with ranks from first rank on go to consecutive
    sequences from first sequence on, all at the same offset.
    """
    full = len(histogram) - 1
    left = histogram.astype(int).tolist()
    used = [0] * (full + 1)
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, used[length], first, offset))
        used[length] += count
        left[length] -= count

    def repeat(chosen: list[tuple[tuple[int, ...], int]]) -> None:
        nonlocal sequences
        for pattern, repeats in chosen:
            offset = 0
            for length in pattern:
                place(length, repeats, sequences, offset)
                offset += length
            sequences += repeats

    repeat([((full,), left[full])] if left[full] else [])
    repeat(fit_patterns(np.array(left), exact_patterns(np.array(left))))
    for patterns in close_patterns(np.array(left)):
        repeat(fit_patterns(np.array(left), patterns))

    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, count)
    sizes: list[int] = []  # the free sizes there are, in order

    def free(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in range(full - 1, 0, -1):
        while left[length]:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                count = -(-left[length] // (full // length))
                free(full, sequences, count)
                sequences += count
                continue
            gap = sizes[i]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[i]
            taken = min(count, left[length])
            place(length, taken, first, full - gap)
            free(gap - length, first, taken)
            free(gap, first + taken, count - taken)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns doc_id, piece and length."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    pieces = stage(pieces.withColumn("rank_group", group), "pieces")
    counts = pieces.groupBy("length", "rank_group").count()
    sizes = np.zeros((longest + 1, RANK_GROUPS), dtype=np.int64)
    for row in counts.collect():  # at most one row per length and group
        sizes[row.length, row.rank_group] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    runs = plan_packing(sizes.sum(axis=1))
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(lengths: list[int], groups: list[int], ranks: list[int], *own: list) -> dict[str, list]:
        length, rank = np.array(lengths), np.array(ranks) - 1 + before[lengths, groups]
        run = runs[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
        found = {"sequence_id": (run[:, 2] + rank - run[:, 1]).tolist(), "offset": run[:, 3].tolist()}
        return found | dict(zip(names, own, strict=True))

    names = [c for c in pieces.columns if c != "rank_group"]
    ranked = pieces.withColumn(
        "rank_in_group", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece"))
    ).select(F.col("length").alias("of_length"), "rank_group", "rank_in_group", *names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema)
    return map_columns(ranked, ranked.columns, place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token pieces of all documents with the sequence and offset each goes to."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(documents, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A packing of the documents of a data folder."""
    return pack_documents(documents_of(spark, data_dir))
