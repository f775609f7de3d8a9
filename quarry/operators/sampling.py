"""Previews, random samples and repeatable train/test splits.

Randomness always comes from a seeded hash of row identity or content, never
from a row's partition or position, so results do not change when the data
is partitioned differently.
"""

from __future__ import annotations

import bisect
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_below, seeded_md5, seeded_order_key
from quarry.operators.ranking import with_global_rank
from quarry.session import new_path

# Hex digits of the hash prefix used to histogram rows when locating an exact cut.
CUT_BUCKET_DIGITS = 4

# Copies of a repeated row that are numbered at a time.
COPY_BLOCK = 10_000


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, unchanged and in no defined order; stops reading once n rows are found."""
    return df.limit(n)


def sample_rows(df: DataFrame, n: int, seed: int, identity: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    Each row gets a pseudo-random key from the seed and its identity columns
    (which must be unique per row); the n smallest keys win. Every task keeps
    only its n best rows before they are merged, so nothing but n rows per
    task moves.
    """
    key = seeded_order_key(seed, *[F.col(c) for c in identity])
    order = [key.asc(), *[F.col(c).asc() for c in identity]]
    return df.orderBy(*order).limit(n)


def sample_any_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Like `sample_rows` for a table without a unique key.

    Every row counts as a hash of its values and, if it is repeated, the number of
    the copy, so copies are drawn independently and the draw is the same however and
    wherever the table is stored. Only hashes and their counts are shuffled; the
    drawn rows are fetched by a second scan. Rows that share a hash by chance are
    told apart by their values.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    marked = df.withColumn("_mark", F.xxhash64(*cols))
    copies = marked.groupBy("_mark").agg(F.count("*").alias("_copies"))
    # Copies are numbered in blocks, so that no array grows with the number of copies.
    blocks = copies.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_BLOCK))))
    last = F.least(F.col("_copies") - F.col("_block") * COPY_BLOCK, F.lit(COPY_BLOCK)) - 1
    first = F.col("_block") * COPY_BLOCK
    numbered = blocks.select("_mark", F.explode(F.sequence(first, first + last)).alias("_copy"))
    path = new_path(df.sparkSession, "drawn")
    sample_rows(numbered, n, seed, ["_mark", "_copy"]).write.parquet(path)
    drawn = df.sparkSession.read.parquet(path)

    fetched = marked.join(drawn.select("_mark").distinct(), "_mark", "left_semi").groupBy("_mark", *cols).agg(F.count("*").alias("_copies"))
    before = Window.partitionBy("_mark").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    placed = fetched.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    is_drawn = (F.col("_copy") >= F.col("_before")) & (F.col("_copy") < F.col("_before") + F.col("_copies"))
    return placed.join(drawn, "_mark").filter(is_drawn).select(*cols)


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """Add `is_train`: the MD5 of '<seed>:<key>' falls below train_fraction of the hash range.

    Rows that share a key fall on the same side. The split is a per-row
    expression: no shuffle, and the same answer for any partitioning.
    """
    return df.withColumn("is_train", md5_below(seed, F.col(key), train_fraction))


def exact_ceil(fraction: float, n: int) -> int:
    """ceil(fraction * n) computed exactly for the decimal value of `fraction` (0.3 means 3/10)."""
    ratio = Fraction(str(fraction))
    return -((-n * ratio.numerator) // ratio.denominator)


def _ascending_nulls_first(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def exact_split(
    df: DataFrame,
    key: str,
    seed: int,
    test_fraction: float = 0.3,
    tie_columns: list[str] | None = None,
) -> DataFrame:
    """Add `is_test`: exactly ceil(test_fraction * n) rows come first in hash order (see `exact_split_sized`)."""
    return exact_split_sized(df, key, seed, test_fraction, tie_columns)[0]


def exact_split_sized(
    df: DataFrame,
    key: str,
    seed: int,
    test_fraction: float = 0.3,
    tie_columns: list[str] | None = None,
) -> tuple[DataFrame, int, int]:
    """`df` with `is_test`, and the numbers of test and training rows.

    Exactly ceil(test_fraction * n) rows come first in hash order.

    Rows are ordered by the MD5 of '<seed>:<key>', ties by `tie_columns`
    ascending with nulls first. Instead of sorting all rows, a histogram of
    hash prefixes (at most 16**4 buckets) locates the bucket holding the cut;
    rows before it are test, rows after it train, and only the rows of that
    one bucket are ranked, by a distributed sort. Rows that tie on every
    order column are identical, so which of them falls on which side does
    not change the result.
    """
    tie_columns = tie_columns if tie_columns is not None else [c for c in df.columns if c != key]
    hashed = df.withColumn("_h", seeded_md5(seed, F.col(key))).withColumn(
        "_bucket", F.substring("_h", 1, CUT_BUCKET_DIGITS)
    )
    counts = sorted(
        (r["_bucket"], r["count"]) for r in hashed.groupBy("_bucket").count().collect()
    )
    n = sum(c for _, c in counts)
    k = exact_ceil(test_fraction, n)
    if k <= 0 or k >= n:
        return df.withColumn("is_test", F.lit(k >= n and n > 0)), k, n - k

    cumulative, total = [], 0
    for _, c in counts:
        total += c
        cumulative.append(total)
    idx = bisect.bisect_left(cumulative, k)
    cut_bucket = counts[idx][0]
    before = cumulative[idx - 1] if idx > 0 else 0
    need = k - before

    outside = hashed.filter(F.col("_bucket") != cut_bucket).withColumn(
        "is_test", F.col("_bucket") < F.lit(cut_bucket)
    )
    inside = hashed.filter(F.col("_bucket") == cut_bucket).withColumn(
        "_salt", F.monotonically_increasing_id()
    )
    order = [F.col("_h").asc(), *_ascending_nulls_first(tie_columns), F.col("_salt").asc()]
    ranked = with_global_rank(inside, order, "_rank").withColumn("is_test", F.col("_rank") <= F.lit(need))
    cols = [*df.columns, "is_test"]
    return outside.select(*cols).unionByName(ranked.select(*cols)), k, n - k
