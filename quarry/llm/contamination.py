"""Benchmark passages in training documents.

A document is contaminated where it says ten words in a row that a benchmark item
says too. Every ten consecutive words of an item are a window; a shorter item is one
window. Capitals and punctuation do not count.

A document that has a window has all of its shingles, runs of five words, so it is
enough to look for one. The shingles that the benchmark has are counted in the
documents, and each window is looked for by its rarest. Where a document has that
shingle, its place in the window tells where the window would have to begin and end;
if that lies within the document, the words there are compared with the window.

The shingles to look for are kept as bits in a table of fixed size, which every task
gets. A larger benchmark lets more shingles pass that no window needs; they find no
partner later, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents_of, map_columns, stage, text_slices
from quarry.llm.words import run_hashes, word_hashes
from quarry.session import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# The table of shingles has 2 ** FILTER_BITS bits: 8 MB.
FILTER_BITS = 26
# Hit words of a document are marked in groups of so many bits.
MARKED_WORDS = 32

# Small letters for capitals, and spaces for all ASCII characters but letters and digits.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes | None) -> bytes:
    """The words of a text, in small letters and parted by single spaces."""
    return b" ".join((text or b"").translate(_PLAIN).split())


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """kind, window, size in words, and shingles for every window of the items' words (columns kind and words)."""

    def cut(kinds: list[int], texts: list[str]) -> dict[str, list]:
        found = {"kind": [], "window": [], "size": [], "shingles": []}
        for kind, text in zip(kinds, texts, strict=True):
            words = text.split(" ")
            size = min(len(words), window_words)
            length = min(size, SHINGLE_WORDS)
            shingles = run_hashes(word_hashes(text.encode()), length).view(np.int64)
            for start in range(len(words) - size + 1):
                found["kind"].append(kind)
                found["window"].append(" ".join(words[start : start + size]))
                found["size"].append(size)
                found["shingles"].append(shingles[start : start + size - length + 1])
        return found

    return map_columns(items, ["kind", "words"], cut, "kind long, window string, size int, shingles array<long>")


class ShingleTable:
    """A set of shingles as bits: it has all that were put in, and few others."""

    def __init__(self, shingles: DataFrame):
        """Built from a column `shingle`; the driver receives 2 ** (FILTER_BITS - 6) rows at most."""
        slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
        rows = shingles.groupBy(F.floor(slot / 64).alias("place")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(shingle, {64 - FILTER_BITS}) % 64))")).alias("bits")
        ).toArrow()
        self._bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
        self._bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that the set has."""
        slots = shingles >> np.uint64(64 - FILTER_BITS)
        return np.flatnonzero(self._bits.view(np.uint64)[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))


def count_shingles(documents: DataFrame, table: Broadcast, lengths: list[int]) -> DataFrame:
    """shingle and documents, the number of documents that have it, for the shingles of a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [np.zeros(0, dtype=np.uint64)]
            for text in part["text"].cast(pa.binary()).to_pylist():
                words = word_hashes(plain_words(text))
                for length in lengths:
                    shingles = run_hashes(words, length)
                    found.append(np.unique(shingles[table.value.places(shingles)]))
            shingles, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], names=["shingle", "documents"])

    counted = documents.select("text").mapInArrow(run, "shingle long, documents long")
    return counted.groupBy("shingle").agg(F.sum("documents").alias("documents"))


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """window, size, shingle and offset: the shingle of each window that the fewest documents have.

    A window with a shingle that no document has is in no document and is left out.
    """
    distinct = windows.dropDuplicates(["window"]).select("window", "size", F.posexplode("shingles").alias("offset", "shingle"))
    ranked = distinct.join(counts, "shingle", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "shingle", "offset")).alias("rarest")
    )
    return ranked.filter("rarest.documents > 0").select("window", "size", "rarest.shingle", "rarest.offset")


def find_places(documents: DataFrame, table: Broadcast, lengths: list[int], window_words: int = WINDOW_WORDS) -> DataFrame:
    """row, doc_id, n_words and places of every document.

    A place is a shingle of the table, the position of its first word, and the words
    around it (from position `first`) that a window with this shingle can have.
    """
    schema = "row long, doc_id long, n_words long, places array<struct<shingle long, place int, first int, around array<string>>>"

    def look(rows: list[int], ids: list, texts: list[str | None]) -> dict[str, list]:
        n_words, places = [], []
        for text in texts:
            data = plain_words((text or "").encode())
            hashes = word_hashes(data)
            n_words.append(len(hashes))
            found, words = [], None
            for length in lengths:
                shingles = run_hashes(hashes, length)
                for place in table.value.places(shingles).tolist():
                    words = words or data.decode().split(" ")
                    first = max(0, place - window_words + length)
                    around = words[first : place + window_words]
                    found.append({"shingle": int(shingles[place].view(np.int64)), "place": place, "first": first, "around": around})
            places.append(found)
        return {"row": rows, "doc_id": ids, "n_words": n_words, "places": places}

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return map_columns(numbered, ["row", "doc_id", "text"], look, schema)


def find_windows(places: DataFrame, windows: DataFrame) -> DataFrame:
    """row, start, size and window wherever a document has all words of a window in order."""
    single = places.select("row", "n_words", F.inline("places"))
    start = F.col("place") - F.col("offset")
    inside = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    said = F.array_join(F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("size")), " ")
    return single.join(windows, "shingle").filter(inside & (said == F.col("window"))).select(
        "row", start.alias("start"), "size", "window"
    )


def count_hit_words(found: DataFrame) -> DataFrame:
    """row and n_hit: the words inside any window, each counted once."""
    end = F.col("start") + F.col("size")
    marks = found.select(
        "row", "start", end.alias("end"),
        F.explode(F.expr(f"sequence(start div {MARKED_WORDS}, (start + size - 1) div {MARKED_WORDS})")).alias("part"),
    ).select(
        "row", "part",
        F.expr(f"""shiftleft(1L, int(least(end - part * {MARKED_WORDS}, {MARKED_WORDS})))
                   - shiftleft(1L, int(greatest(start - part * {MARKED_WORDS}, 0)))""").alias("marks"),
    )
    merged = marks.groupBy("row", "part").agg(F.bit_or("marks").alias("marks"))
    return merged.groupBy("row").agg(F.sum(F.bit_count("marks")).cast("long").alias("n_hit"))


def _item_lists(found: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """row and items: the sorted ids of all items with a window in the document.

    Documents that share the same kinds of items share one list, which is made once.
    """
    kinds = found.select("row", "window").distinct().join(windows.select("window", "kind").distinct(), "window")
    by_row = stage(kinds.groupBy("row").agg(F.sort_array(F.collect_set("kind")).alias("kinds")), "item-kinds")
    lists = by_row.select("kinds").distinct().select("kinds", F.explode("kinds").alias("kind")).join(items, "kind")
    named = lists.groupBy("kinds").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return by_row.join(named, "kinds").select("row", "items")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit and items for every row of documents.

    n_hit counts the words inside windows of the benchmark, and items has the ids of
    the items whose windows occur, sorted as text. Null texts have no words, neither
    in documents nor in the benchmark. Repeated rows are judged one by one. An item
    without an id counts for n_hit but is not listed. Other columns are ignored.
    """
    said = F.pandas_udf(lambda texts: texts.map(lambda t: plain_words((t or "").encode()).decode()), "string")
    worded = stage(benchmark.select("item_id", said("text").alias("words")).filter("words <> ''"), "items")
    kinds = stage(worded.select("words").distinct().withColumn("kind", F.monotonically_increasing_id()), "item-texts")
    items = worded.join(kinds, "words").select("kind", "item_id").distinct()
    windows = stage(benchmark_windows(kinds, window_words), "windows")

    context = documents.sparkSession.sparkContext
    lengths = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect())
    every = context.broadcast(ShingleTable(windows.select(F.explode("shingles").alias("shingle"))))
    wanted = stage(rarest_shingles(windows, count_shingles(documents, every, lengths)), "rarest-shingles")
    rarest = context.broadcast(ShingleTable(wanted.select("shingle")))
    places = stage(find_places(documents, rarest, lengths, window_words), "shingle-places")
    found = stage(find_windows(places, wanted), "found-windows")

    return (
        places.select("row", "doc_id", "n_words")
        .join(count_hit_words(found), "row", "left")
        .join(_item_lists(found, windows, items), "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the benchmark every document of a data folder has."""
    found = find_contamination(documents_of(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
