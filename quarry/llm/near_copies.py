"""Near duplicates: texts that share most of their five-word shingles.

Sketches find candidates, full shingle sets confirm them. A sketch has one
value per coordinate. In each round every shingle falls into one coordinate,
and the least value stays; rounds go on until no coordinate is empty, and from
a fixed round on they fill the coordinates one by one, so they always end. Two
sets agree in a coordinate with a probability equal to their similarity.
Coordinates are cut into bands; texts that agree in a whole band share a bucket.

Every text is first compared with one text of each of its buckets, the pivot,
which joins most groups at a cost of one comparison per text. What shares a
bucket and is not joined yet is then compared in full: pair by pair in small
buckets, and in blocks of texts where a bucket is large. The result is the same
as comparing every pair in every bucket.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import documents_of, map_columns, stage
from quarry.llm.words import mix, run_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Two texts at the least similarity miss each other in all bands in 3 of a million pairs.
BANDS, BAND_COORDINATES = 24, 4
# Texts in a bucket up to which its open pairs are listed.
SMALL_BUCKET = 100
# Texts of a large group that are compared with as many others at a time.
BLOCK_TEXTS = 400
# Shingles counted at a time in such a comparison.
BLOCK_SHINGLES = 1 << 14

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, no words give none."""
    words = word_hashes((text or "").encode("utf-8").lower())
    size = min(len(words), SHINGLE_WORDS)
    return np.unique(run_hashes(words, size) + np.uint64(size)) if size else words


def sketch(elements: np.ndarray, coordinates: int = BANDS * BAND_COORDINATES) -> np.ndarray:
    """Similarity sketch of a non-empty set of 64-bit hashes."""
    least = np.full(coordinates, _EMPTY)
    for turn in range(2 * coordinates):
        hashes = mix(elements + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        values = (hashes >> np.uint64(8)) | np.uint64(turn << 56)
        if turn < coordinates:
            np.minimum.at(least, (mix(hashes) % np.uint64(coordinates)).astype(np.int64), values)
        else:
            least[turn - coordinates] = min(least[turn - coordinates], values.min())
        if not (least == _EMPTY).any():
            break
    return least


def bucket_keys(elements: np.ndarray) -> list[int]:
    """One bucket key per band."""
    bands = sketch(elements).reshape(BANDS, BAND_COORDINATES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_COORDINATES):
        keys = mix(keys + bands[:, i])
    return keys.astype(np.int64).tolist()


def _signatures(documents: DataFrame) -> DataFrame:
    def sign(ids: list, prints: list[int], texts: list[str | None]) -> dict[str, list]:
        sets = [shingles(text) for text in texts]
        return {
            "doc_id": ids,
            "print": prints,
            "n_shingles": [len(s) for s in sets],
            "set_key": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "keys": [bucket_keys(s) if len(s) else [] for s in sets],
        }

    rows = documents.select("doc_id", F.xxhash64("text").alias("print"), "text")
    schema = "doc_id long, print long, n_shingles long, set_key binary, keys array<long>"
    return map_columns(rows, rows.columns, sign, schema)


@lru_cache(maxsize=64)
def _recent_shingles(text: str) -> np.ndarray:
    return shingles(text)


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""

    def compare(a: list[int], b: list[int], of_a: list[str], of_b: list[str]) -> dict[str, list]:
        links = []
        for i, (one, other) in enumerate(zip(of_a, of_b, strict=True)):
            one, other = shingles(one), _recent_shingles(other)
            common = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * common >= percent * (len(one) + len(other) - common):
                links.append(i)
        return {"a": [a[i] for i in links], "b": [b[i] for i in links]}

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("of_a")), "a")
    with_both = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("of_b")), "b")
    return map_columns(with_both, ["a", "b", "of_a", "of_b"], compare, "a long, b long")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements for every two sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    owners, columns = owners[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, BLOCK_SHINGLES):
        part = slice(*np.searchsorted(columns, [first, first + BLOCK_SHINGLES]))
        table = np.zeros((len(sets), BLOCK_SHINGLES), dtype=np.float32)
        table[owners[part], columns[part] - first] = 1
        counts += table @ table.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def _links_in_block(nodes: list[int], classes: list[int], texts: list[str], percent: int) -> list[tuple[int, int]]:
    """Links that join different classes of a block of texts, one for each two classes that meet."""
    counts = common_counts([shingles(text) for text in texts])
    sizes = np.diag(counts)
    linked = 100 * counts >= percent * (sizes[:, None] + sizes[None, :] - counts)
    joined = np.array(classes)
    found = []
    for i, j in np.argwhere(np.triu(linked & (joined[:, None] != joined[None, :]), 1)):
        if joined[i] != joined[j]:
            found.append((nodes[i], nodes[j]))
            joined[joined == joined[j]] = joined[i]
    return found


def _links_in_large_buckets(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different classes that share a large bucket.

    placed has node, component and group, the pivot that the buckets of a group have in common. In a
    group, texts outside its largest class are compared with all others; each comparison takes two
    blocks of texts.
    """
    nodes = stage(placed.select("group", "node", "component").distinct(), "grouped")
    largest = nodes.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", "count").alias("largest"))
    nodes = nodes.join(largest, "group").withColumn("open", F.col("component") != F.col("largest"))
    blocks = nodes.groupBy("group").agg(
        F.ceil(F.count_if("open") / BLOCK_TEXTS).alias("n_open"), F.ceil(F.count_if(~F.col("open")) / BLOCK_TEXTS).alias("n_settled")
    ).filter("n_open > 0")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("open"), F.col("n_open")).otherwise(F.col("n_settled")))
    # Open blocks have numbers from 0 on, the others follow. A text goes to every pair of blocks that has its own.
    others = F.sequence(F.lit(0).cast("long"), F.col("n_open") + F.when(F.col("open"), F.col("n_settled")).otherwise(F.lit(0)) - 1)
    sent = (
        nodes.join(blocks, "group")
        .withColumn("own", own + F.when(F.col("open"), F.lit(0)).otherwise(F.col("n_open")))
        .withColumn("other", F.explode(others))
        .select("group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "component")
        .join(texts, "node")
    )

    def compare(block):
        import pandas as pd

        found = _links_in_block(block["node"].tolist(), block["component"].tolist(), block["text"].tolist(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sent.groupBy("group", "one", "two").applyInPandas(compare, "a long, b long")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _link_classes(documents: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """node and component of every text that is linked to another one.

    nodes has one row per distinct shingle set: node, least (a document that has it), n_shingles, keys.
    """
    spread = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    buckets = spread.groupBy("key").agg(
        F.count("*").alias("texts"), F.min(F.struct("node", "n_shingles")).alias("pivot")
    ).filter("texts > 1")
    members = stage(spread.join(buckets, "key"), "buckets")
    wanted = nodes.join(members.select("node").distinct(), "node").select("node", "least.doc_id", "least.print")
    rows = documents.select("doc_id", F.xxhash64("text").alias("print"), "text").alias("rows")
    texts = stage(
        rows.join(wanted.alias("wanted"), F.expr("rows.doc_id <=> wanted.doc_id and rows.print = wanted.print"))
        .select("node", "text")
        .dropDuplicates(["node"]),
        "texts",
    )

    def fits(n: str, m: str):
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    with_pivot = members.filter((F.col("node") != F.col("pivot.node")) & fits("n_shingles", "pivot.n_shingles"))
    pairs = stage(with_pivot.select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct(), "pivot-pairs")
    links = stage(_linked(pairs, texts, percent), "links")
    # Texts that are linked to the same pivot are in one class; that settles most buckets.
    classes = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    upper = classes.select(F.col("node").alias("component"), F.col("component").alias("upper"))
    classes = classes.join(upper, "component", "left").select("node", F.coalesce("upper", "component").alias("component"))
    placed = _with_component(members.select("key", "node", "n_shingles", "texts", F.col("pivot.node").alias("group")), classes)
    open_keys = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    placed = stage(placed.join(open_keys.filter("least < most").select("key"), "key"), "open-buckets")

    small = placed.filter(F.col("texts") <= SMALL_BUCKET)
    other = small.select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "n_shingles")))
    rest = (
        small.join(other, "key")
        .filter((F.col("node") > F.col("other_node")) & (F.col("component") != F.col("other_component")))
        .filter(fits("n_shingles", "other_n_shingles"))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti")
    )
    more = stage(_linked(stage(rest, "open-pairs"), texts, percent), "links")
    large = placed.filter(F.col("texts") > SMALL_BUCKET)
    if not large.isEmpty():
        more = more.unionByName(stage(_links_in_large_buckets(large, texts, percent), "links"))
    return stage(connected_components(links.unionByName(more)), "components")


def _classes(documents: DataFrame, percent: int) -> DataFrame:
    """Per row: doc_id, print of the text, n_shingles and keeper, the least document of its class."""
    signatures = stage(_signatures(documents), "signatures")
    # Documents without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "print")
    sets = signatures.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min(place).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    nodes = stage(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    placed = _with_component(nodes.select("node", "set_key", "least"), _link_classes(documents, nodes, percent))
    keepers = placed.groupBy("component").agg(F.min("least").alias("keeper"))
    by_set = placed.join(keepers, "component").select("set_key", "keeper")
    return signatures.join(by_set, "set_key", "left").select(
        "doc_id", "print", "n_shingles", F.coalesce("keeper", place).alias("keeper")
    )


def mark_near_copies(documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of documents.

    Documents are linked if their common shingles are at least so many percent
    of all shingles of both. component_id is the smallest doc_id that links
    lead to, and that document is kept. A text without words, or null, is linked
    with nothing. Rows that repeat a doc_id get the same verdict if they are in
    the same class.
    """
    found = _classes(documents, percent).withColumn("component_id", F.col("keeper.doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_near_copy(documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of documents without those that are near copies of a document that stays."""
    own = F.struct("doc_id", "print")
    dropped = _classes(documents, percent).filter(~own.eqNullSafe(F.struct("keeper.doc_id", "keeper.print")))
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("print").alias("dropped_print")).distinct()
    is_dropped = documents["doc_id"].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(documents["text"]) == dropped["dropped_print"])
    return documents.join(dropped, is_dropped, "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents of a data folder that share 85 % of their shingles or more."""
    return mark_near_copies(documents_of(spark, data_dir), percent=85)
