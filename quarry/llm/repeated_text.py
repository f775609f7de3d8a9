"""Long passages that occur more than once, within a document or across documents.

Every byte is found that lies in a string of at least 400 bytes which also
starts somewhere else. A suffix array of a large corpus fits no machine, so
strings are first dealt out such that equal ones meet:

1. The start positions of a text are cut into runs. Within a run, all 400-byte
   strings share the same least hashed gram, the run's key. Equal strings have
   equal keys, so only runs whose key occurs twice can hold repeats.
2. Equal runs repeat as a whole, and one of each kind stands for all.
3. Different runs with one key are compared through their suffixes. In suffix
   order, the closest earlier match of a position is at the previous or the
   next smaller position, which gives the longest previous factors; the same
   with greater positions gives later matches.

Runs with a very common key are too many for one task. They are cut again by
the least of longer grams, which fewer strings have in common. In the end the gram
is as long as the string, and runs with one key are equal.

Passages can also be measured in words. A text is then a string of word hashes
in place of bytes, and what separates the words does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents_of, map_columns, stage
from quarry.llm.words import bounds, prefix_sums, range_hashes, run_hashes, word_hashes

MIN_REPEAT_BYTES = 400
GRAM_BYTES = 128
# Start positions of a text that are cut into runs at a time.
BLOCK_STARTS = 1 << 20
# Suffixes are sorted for about this many bytes at a time, more only if one key has more.
SORTED_BYTES = 1 << 20
# Kinds of runs with one key that one task compares; more are dealt out by longer grams first.
KINDS_PER_TASK = 2000
# What a gram lacks of its string shrinks to this part each time.
NARROWING = 5

_PLACE_BITS = np.uint64(BLOCK_STARTS.bit_length())


class Least(NamedTuple):
    """The shortest strings that count as passages, and the grams in them by which they are dealt out."""

    size: int
    gram: int
    unit: type[np.unsignedinteger]  # uint8 for bytes, uint64 for word hashes

    @property
    def width(self) -> int:
        """Bytes of one unit."""
        return np.dtype(self.unit).itemsize


# The order of start positions: documents without an id come last.
PLACE = "struct<no_id boolean, doc_id long, print long, start int>"
LONG_BYTES = Least(MIN_REPEAT_BYTES, GRAM_BYTES, np.uint8)
OVER_50_WORDS = Least(51, 16, np.uint64)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every so many consecutive values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs_of(data: bytes, least_passage: Least = LONG_BYTES) -> Iterator[tuple[int, int, int]]:
    """Runs of start positions of a text: key, first start and number of starts."""
    size, gram, unit = least_passage
    codes = np.frombuffer(data, dtype=unit)
    for block in range(0, len(codes) - size + 1, BLOCK_STARTS):
        part = codes[block : block + BLOCK_STARTS + size - 1]
        places = np.arange(len(part) - gram + 1)
        hashes = range_hashes(prefix_sums(part), places, places + gram) if unit is np.uint8 else run_hashes(part, gram)
        ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
        least = _sliding_least(ranked, size - gram + 1)
        chosen = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
        sizes = np.diff(np.append(firsts, len(chosen)))
        keys = hashes[chosen[firsts]].astype(np.int64)
        yield from zip(keys.tolist(), (firsts + block).tolist(), sizes.tolist(), strict=True)


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the closest place before it with a smaller value, or -1.

    Every place points to the one before it and jumps along the pointers of
    larger values, which skip all values that are larger still.
    """
    found = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(found >= 0)
    while len(active):
        active = active[values[found[active]] > values[active]]
        found[active] = found[found[active]]
        active = active[found[active] >= 0]
    return found


def names_of_strings(codes: np.ndarray, size: int) -> np.ndarray:
    """Ranks of the strings of one size, 8 bytes at least, at every place, by doubling; zeros follow the last one."""
    covered = 8 // codes.itemsize
    words = codes
    if covered > 1:
        padded = np.concatenate([codes, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
        words = np.zeros(len(codes), dtype=np.uint64)
        for i in range(8):
            words = words << np.uint64(8) | padded[i : i + len(codes)]
    names = np.unique(words, return_inverse=True)[1]
    while covered < size:
        step = min(covered, size - covered)
        after = np.zeros_like(names)
        after[: max(0, len(names) - step)] = names[step:] + 1
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        covered += step
    return names


def factor_matches(codes: np.ndarray, starts: np.ndarray, size: int = MIN_REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """For each start, whether a string of this size there also starts earlier, and whether later."""
    names = names_of_strings(codes, size)[starts]
    order = np.lexsort((starts, names))  # suffix order, as far as this size tells suffixes apart
    names, places = names[order], starts[order]
    found = []
    for values in (places, -places):
        before = nearest_smaller(values)
        after = len(values) - 1 - nearest_smaller(values[::-1])[::-1]
        hit = (before >= 0) & (names[before] == names)
        inside = after < len(values)
        hit[inside] |= names[after[inside]] == names[inside]
        back = np.empty_like(hit)
        back[order] = hit
        found.append(back)
    return found[0], found[1]


def _spans(hits: np.ndarray) -> list[int]:
    """Alternating first and end places of the true stretches."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hits.astype(np.int8), [0]]))).tolist()


def _compare_kinds(segments: DataFrame, least: Least) -> DataFrame:
    """key, digest, earlier and other: spans of starts in each kind of run that match earlier, or any, other kinds."""
    schema = pa.schema(
        [("key", pa.int64()), ("digest", pa.binary()), ("earlier", pa.list_(pa.int32())), ("later", pa.list_(pa.int32()))]
    )

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        codes = np.frombuffer(b"".join([r[3] for r in rows]), dtype=least.unit)
        lengths = np.array([len(r[3]) for r in rows]) // least.width
        sizes = [r[2] for r in rows]
        firsts = np.cumsum(lengths) - lengths
        starts = np.concatenate([np.arange(f, f + n) for f, n in zip(firsts, sizes, strict=True)])
        cuts = np.cumsum(sizes)[:-1]
        earlier, later = (np.split(hits, cuts) for hits in factor_matches(codes, starts, least.size))
        columns = [[r[0] for r in rows], [r[1] for r in rows], list(map(_spans, earlier)), list(map(_spans, later))]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held >= SORTED_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield solve(rows)

    together = segments.repartition("key").sortWithinPartitions("key", "first")
    found = together.select("key", "digest", "size", "segment").mapInArrow(
        run, "key long, digest binary, earlier array<int>, later array<int>"
    )
    return found.select("key", "digest", "earlier", F.concat("earlier", "later").alias("other"))


def _match_kinds(segments: DataFrame, least: Least) -> DataFrame:
    """The same as _compare_kinds for any number of kinds with one key (column kinds)."""
    crowded = segments.filter(F.col("kinds") > KINDS_PER_TASK)
    found = _compare_kinds(segments.filter(F.col("kinds") <= KINDS_PER_TASK), least)
    if crowded.isEmpty():
        return found
    width = least.width
    longer = least._replace(gram=least.size - (least.size - least.gram) // NARROWING)

    def cut(owners: list[dict], places: list[dict], parts: list[bytes]) -> dict[str, list]:
        rows = []
        for owner, place, part in zip(owners, places, parts, strict=True):
            for key, start, size in runs_of(part, longer):
                own = part[start * width : (start + size - 1 + least.size) * width]
                at = place | {"start": place["start"] + start}
                rows.append((owner, start, at, key, blake2b(own, digest_size=16).digest(), size, own))
        names = ("owner", "start", "place", "key", "digest", "size", "segment")
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    owner = F.struct("key", "digest").alias("owner")
    schema = f"owner struct<key long, digest binary>, start int, place {PLACE}, key long, digest binary, size int, segment binary"
    every = stage(map_columns(crowded.select(owner, "first", "segment"), ["owner", "first", "segment"], cut, schema), "runs")
    runs = _with_shared_keys(every)
    kinds, mixed = _kinds_of(runs, F.any_value("segment").alias("segment"))
    matches = stage(_match_kinds(stage(kinds.join(mixed, "key"), "segments"), longer), "matches")
    joined = _hits(runs, kinds, matches).groupBy("owner.key", "owner.digest").agg(
        *[F.flatten(F.collect_list(side)).alias(side) for side in ("earlier", "other")]
    )
    return found.unionByName(joined)


def _with_shared_keys(runs: DataFrame) -> DataFrame:
    """The runs whose key another run has too."""
    shared = stage(runs.groupBy("key").count().filter("count > 1").select("key"), "shared-keys")
    return stage(runs.join(shared, "key"), "shared-runs")


def _kinds_of(runs: DataFrame, *more: Column) -> tuple[DataFrame, DataFrame]:
    """Different runs with their first place and number n, and the number of kinds of keys that have several."""
    kinds = runs.groupBy("key", "digest").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.first("size").alias("size"), *more
    )
    kinds = stage(kinds, "kinds")
    return kinds, stage(kinds.groupBy("key").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "mixed-keys")


def _hits(runs: DataFrame, kinds: DataFrame, matches: DataFrame) -> DataFrame:
    """The runs with spans of starts, counted like their own, whose strings also start earlier, and anywhere else."""
    none, whole = F.array().cast("array<int>"), F.array(F.lit(0), F.col("size"))
    verdicts = kinds.join(matches, ["key", "digest"], "left").select("key", "digest", "first", "n", "earlier", "other")
    earlier = F.when(F.col("place") == F.col("first"), F.coalesce("earlier", none)).otherwise(whole)
    other = F.when(F.col("n") > 1, whole).otherwise(F.coalesce("other", none))
    return runs.join(verdicts, ["key", "digest"]).select(
        *runs.columns, *[F.transform(hits, lambda at: F.col("start") + at).alias(n) for n, hits in (("earlier", earlier), ("other", other))]
    )


def _same_text(left: str, right: str) -> Column:
    return F.expr(f"{left}.doc_id <=> {right}.doc_id and {left}.print = {right}.print")


def _units(text: bytes | None, least: Least) -> bytes:
    """The text in the units of a passage's length: itself, or the hashes of its words."""
    return (text or b"") if least.unit is np.uint8 else word_hashes(text or b"").tobytes()


def repeated_spans(documents: DataFrame, keep_first: bool, least: Least = LONG_BYTES) -> DataFrame:
    """doc_id, print (xxhash64 of the text) and spans of the bytes, or words, to remove from each text.

    spans holds arrays of alternating first and end places, not merged. With keep_first,
    the copy in the document with the smallest doc_id stays, and the first one
    inside a document; otherwise every copy is listed. Texts without repeats
    have no row.
    """
    width = least.width
    rows = documents.select("doc_id", F.xxhash64("text").alias("print"), F.col("text").cast("binary").alias("data"))

    def cut(ids: list, prints: list, texts: list[bytes | None]) -> dict[str, list]:
        found = []
        for doc_id, mark, text in zip(ids, prints, texts, strict=True):
            data = _units(text, least)
            for key, start, size in runs_of(data, least):
                digest = blake2b(data[start * width : (start + size - 1 + least.size) * width], digest_size=16).digest()
                found.append((doc_id, mark, key, digest, start, size))
        names = ("doc_id", "print", "key", "digest", "start", "size")
        return {name: [row[i] for row in found] for i, name in enumerate(names)}

    schema = "doc_id long, print long, key long, digest binary, start int, size int"
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "print", "start").alias("place")
    runs = _with_shared_keys(stage(map_columns(rows, rows.columns, cut, schema).select("*", place), "runs"))
    kinds, mixed = _kinds_of(runs)
    wanted = (
        kinds.join(mixed, "key")
        .groupBy("first.doc_id", "first.print")
        .agg(F.collect_list(F.struct("key", "digest", "kinds", "size", "first")).alias("wanted"))
    )
    texts = rows.alias("rows").join(wanted.alias("wanted"), _same_text("rows", "wanted")).select("data", "wanted.wanted")
    # Only here, where no other Python runs in the same tasks, are the units made by a function of their own.
    units = F.pandas_udf(lambda texts: texts.map(lambda text: _units(text, least)), "binary")
    data = F.col("data") if least.unit is np.uint8 else units("data")
    segments = stage(
        texts.select(data.alias("data"), F.explode("wanted").alias("one"))
        .select(
            "one.*",
            F.substring(
                "data", F.col("one.first.start") * width + 1, (F.col("one.size") - 1 + least.size) * width
            ).alias("segment"),
        )
        .dropDuplicates(["key", "digest"]),
        "segments",
    )
    found = _hits(runs, kinds, stage(_match_kinds(segments, least), "matches"))
    # The end of a span of starts is the end of the string at its last start.
    spans = F.transform(
        "earlier" if keep_first else "other", lambda at, i: at + F.when(i % 2 == 1, F.lit(least.size - 1)).otherwise(F.lit(0))
    )
    return found.select("doc_id", "print", spans.alias("spans")).filter(F.size("spans") > 0).groupBy("doc_id", "print").agg(
        F.collect_list("spans").alias("spans")
    )


def merged(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    found: list[tuple[int, int]] = []
    for first, end in sorted((s[i], s[i + 1]) for s in (() if spans is None else spans) for i in range(0, len(s), 2)):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans."""
    edges = [0, *(place for span in spans for place in span), len(data)]
    return b"".join([data[edges[i] : edges[i + 1]] for i in range(0, len(edges), 2)])


def _with_spans(documents: DataFrame, keep_first: bool, *leasts: Least) -> DataFrame:
    """rows, the documents' texts and other columns, with the spans of each kind of passage in found0 and so on."""
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("others")
    joined = documents.select("doc_id", "text", F.xxhash64("text").alias("print"), others).alias("rows")
    for i, least in enumerate(leasts):
        found = repeated_spans(documents, keep_first, least).alias(f"found{i}")
        joined = joined.join(found, _same_text("rows", f"found{i}"), "left")
    return joined


def measure_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 if every copy of every repeat is removed.

    kept_sha256 is the digest of the bytes that are left. A null text is empty.
    Repeated rows are copies of each other.
    """

    def digest(ids: list, texts: list[str | None], spans: list) -> dict[str, list]:
        found: dict[str, list] = {"doc_id": ids, "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        for text, own in zip(texts, map(merged, spans), strict=True):
            data = (text or "").encode("utf-8")
            found["n_bytes"].append(len(data))
            found["n_removed"].append(sum(end - first for first, end in own))
            found["n_spans"].append(len(own))
            found["kept_sha256"].append(sha256(without(data, own)).hexdigest())
        return found

    joined = _with_spans(documents, False, LONG_BYTES).select("rows.doc_id", "rows.text", "found0.spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_columns(joined, joined.columns, digest, schema)


def remove_later_copies(documents: DataFrame, *leasts: Least) -> DataFrame:
    """The rows of documents with only the first copy of every repeat left in their texts.

    leasts are the shortest repeats that count, LONG_BYTES if none are given; with
    several, a repeat goes that is long enough by one of them. A character that
    a removed span cuts through goes as a whole.
    """
    leasts = leasts or (LONG_BYTES,)

    def clean(texts: pd.Series, *spans: pd.Series) -> pd.Series:
        return pd.Series([_cleaned(text, leasts, own) for text, *own in zip(texts, *spans, strict=True)], dtype=object)

    joined = _with_spans(documents, True, *leasts)
    spans = [F.col(f"found{i}.spans") for i in range(len(leasts))]
    cleaned = F.when(F.coalesce(*spans).isNull(), F.col("rows.text")).otherwise(
        F.pandas_udf(clean, "string")(F.col("rows.text"), *spans)
    )
    return joined.select(*(cleaned.alias(c) if c == "text" else F.col("rows.others")[c].alias(c) for c in documents.columns))


def _cleaned(text: str | None, leasts: tuple[Least, ...], spans: list) -> str | None:
    if all(own is None for own in spans):
        return text
    data = text.encode("utf-8")
    gone: list[list[int]] = []
    for least, own in zip(leasts, spans, strict=True):
        found = merged(own)
        if found and least.unit is not np.uint8:
            starts, ends = bounds(np.frombuffer(data, dtype=np.uint8))
            found = [(int(starts[first]), int(ends[end - 1])) for first, end in found]
        gone += map(list, found)
    return without(data, merged(gone)).decode("utf-8", "ignore")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of repeated passages in the documents of a data folder."""
    return measure_repeats(documents_of(spark, data_dir))
