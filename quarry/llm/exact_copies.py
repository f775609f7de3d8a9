"""Exact duplicates found by naming blocks, with DataFrame functions alone.

Two texts are equal when they get the same name. Texts are cut into blocks of
fixed size, the distinct blocks are sorted and numbered, and a block's number
is its name. Adjacent names are then paired, the distinct pairs numbered in
turn, and so on until one name stands for the whole text. Equal names mean
equal text at every level, so no hash decides about equality.

Texts whose length and 64-bit fingerprint nobody shares differ from all others
and need no further names; they take no part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents_of, stage

BLOCK_BYTES = 4096


def _number(values: DataFrame, columns: list[str], round_no: int) -> DataFrame:
    """Distinct values, sorted within each partition and numbered in that order."""
    ordered = values.select(*columns).distinct().sortWithinPartitions(*columns)
    return stage(ordered.withColumn("named", F.monotonically_increasing_id()), f"names-{round_no}")


def name_texts(texts: DataFrame) -> DataFrame:
    """row and text (binary) to row and identity, equal for equal texts only.

    The identity is a struct of the round in which one name was left and that
    name. An empty text has one empty block.
    """
    pieces = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / BLOCK_BYTES)).cast("int")
    blocks = texts.withColumn("pieces", pieces).select(
        "row", "pieces", "text", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("place")
    ).select("row", "pieces", "place", F.substring("text", F.col("place") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)).alias("block"))
    names = _number(blocks, ["block"], 0)
    current = stage(blocks.join(names, "block").select("row", "pieces", "place", "named"), "named-0")
    round_no, done = 0, []
    while True:
        whole = F.col("pieces") == 1
        done.append(current.filter(whole).select("row", F.struct(F.lit(round_no).alias("round"), "named").alias("identity")))
        rest = current.filter(~whole)
        if rest.isEmpty():
            break
        round_no += 1
        pairs = rest.groupBy("row", "pieces", F.expr("place div 2").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("named"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("named"))), F.lit(-1)).alias("right"),
        )
        names = _number(pairs, ["left", "right"], round_no)
        current = stage(
            pairs.join(names, ["left", "right"]).select(
                "row", F.expr("(pieces + 1) div 2").cast("int").alias("pieces"), F.col("place").cast("int"), "named"
            ),
            f"named-{round_no}",
        )
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _with_groups(documents: DataFrame, own: list[str], carry_text: bool) -> DataFrame:
    """Per row: own (struct of the named columns), text, text_sha256, keep_id, group_size, kept."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        F.struct("doc_id", F.struct(*[F.col(f"`{c}`") for c in own]).alias("columns")).alias("own"),
        F.monotonically_increasing_id().alias("row"),
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("print"),
        F.col("text").cast("binary").alias("text"),
    )
    # Stored first, so that Spark knows its size and need not deal out all texts to join a small table.
    counts = rows.groupBy("print", "size").count().filter("count > 1")
    shared = stage(counts.select("print", "size", F.lit(True).alias("shared")), "shared-fingerprints")
    is_shared = F.coalesce("shared", F.lit(False))
    staged = stage(
        rows.join(shared, ["print", "size"], "left").select(
            "own",
            "row",
            is_shared.alias("shared"),
            F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("text_sha256"),
            F.when(is_shared | F.lit(carry_text), F.col("text")).alias("text"),
        ),
        "fingerprints",
    )
    candidates = staged.filter("shared")
    named = stage(name_texts(candidates.select("row", F.coalesce("text", F.lit(b"")).alias("text"))), "identities")
    places = candidates.select("row", F.struct("own.doc_id", "row").alias("place")).join(named, "row")
    groups = places.groupBy("identity").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))
    grouped = candidates.join(places.join(groups, "identity").select("row", "keeper", "group_size"), "row").select(
        "own", "text", "text_sha256",
        F.col("keeper.doc_id").alias("keep_id"), "group_size", (F.col("keeper.row") == F.col("row")).alias("kept"),
    )
    single = staged.filter(~F.col("shared")).select(
        "own", "text", "text_sha256",
        F.col("own.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
    )
    return single.unionByName(grouped)


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays; among rows that also
    share it, one stays. A null doc_id is smaller than any other. A null text
    counts as empty. Other columns are ignored.
    """
    return _with_groups(documents, ["doc_id"], carry_text=False).select(
        "own.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def keep_one_copy(documents: DataFrame) -> DataFrame:
    """The rows that stay, one per distinct text, with all their columns as they were."""
    others = [c for c in documents.columns if c != "text"]
    kept = _with_groups(documents, others, carry_text=True).filter("kept")
    return kept.select(
        *(F.col("text").cast("string").alias(c) if c == "text" else F.col("own.columns")[c].alias(c) for c in documents.columns)
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among the documents of a data folder."""
    return mark_copies(documents_of(spark, data_dir))
