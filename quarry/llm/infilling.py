"""Fill-in-the-middle examples: a document's lines are cut in three and put in another order.

A model that reads the prefix and the suffix first learns to write what stands
between them. Where a document is cut, and in which order its parts come, is
drawn from a hash of its id, so a document always gives the same example.

Whole batches of texts go through Arrow's compute functions: lines are split
into lists, flattened with the index of their text, numbered within it, chosen
by their part, gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents_of, text_slices

# What stands before each part. A text with one of these marks stays as it is.
PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
# Orders of the parts: none, prefix-suffix-middle, suffix-prefix-middle.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _part(lines: pa.Array, owners: np.ndarray, chosen: np.ndarray, n_texts: int) -> pa.Array:
    """The chosen lines of every text as one string, empty if it has none."""
    ends = np.cumsum(np.bincount(owners[chosen], minlength=n_texts), dtype=np.int32)
    offsets = pa.array(np.concatenate([np.zeros(1, np.int32), ends]))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines.filter(pa.array(chosen))), "")


def rearrange(texts: pa.Array, forms: pa.Array, first: np.ndarray, second: np.ndarray) -> dict[str, pa.Array]:
    """Number of lines, lengths of prefix and middle, and rearranged text for each text.

    A line keeps its line feed. The prefix ends after the smaller, the middle
    after the larger of first and second, taken modulo the number of lines plus one.
    """
    split = pc.split_pattern(texts, "\n")
    owners = pc.list_parent_indices(split).to_numpy()
    starts = split.offsets.to_numpy()
    ordinals = np.arange(len(owners)) - starts[owners]
    ended = pa.array(np.arange(1, len(owners) + 1) != starts[owners + 1])
    lines = pc.binary_join_element_wise(pc.list_flatten(split), pc.if_else(ended, "\n", ""), "")
    # What follows the last line feed is a line only if it has characters.
    real = pc.greater(pc.binary_length(lines), 0)
    lines, owners, ordinals = lines.filter(real), owners[real.to_numpy(False)], ordinals[real.to_numpy(False)]

    counts = np.bincount(owners, minlength=len(texts))
    cuts = first % (counts + 1), second % (counts + 1)
    low, high = np.minimum(*cuts)[owners], np.maximum(*cuts)[owners]
    prefix, middle, suffix = (
        _part(lines, owners, chosen, len(texts))
        for chosen in (ordinals < low, (low <= ordinals) & (ordinals < high), ordinals >= high)
    )
    is_plain = pc.equal(forms, PLAIN)
    none = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(counts),
        "prefix_chars": pc.if_else(is_plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(is_plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.case_when(
            pc.make_struct(is_plain, pc.equal(forms, PREFIX_FIRST)),
            texts,
            pc.binary_join_element_wise(PREFIX_MARK, prefix, SUFFIX_MARK, suffix, MIDDLE_MARK, middle, ""),
            pc.binary_join_element_wise(SUFFIX_MARK, suffix, PREFIX_MARK, prefix, MIDDLE_MARK, middle, ""),
        ),
    }


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """One training example per row of documents: see EXAMPLES for the columns.

    `percent` of the documents are rearranged, and `suffix_first_percent` of
    those start with the suffix. A null text counts as empty. Empty texts and
    texts that hold a mark stay plain; the lengths are null for plain rows. Rows
    with the same id are cut by the same draws, a missing id counts as an empty
    one, and other columns are ignored.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    text = F.coalesce("text", F.lit(""))
    digits = documents.select("doc_id", text.alias("text"), F.sha2(name.cast("binary"), 256).alias("digits"))
    draws = [F.conv(F.substring("digits", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    has_mark = F.col("text").contains(PREFIX_MARK) | F.col("text").contains(SUFFIX_MARK) | F.col("text").contains(MIDDLE_MARK)
    form = (
        F.when((F.col("text") == "") | has_mark | (draws[2] % 100 >= percent), PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rows = digits.select("doc_id", "text", form.alias("form"), draws[0].alias("first"), draws[1].alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            made = rearrange(part["text"], part["form"], part["first"].to_numpy(), part["second"].to_numpy())
            made |= {"doc_id": part["doc_id"], "form": part["form"]}
            names = [field.split()[0] for field in EXAMPLES.split(", ")]
            yield pa.RecordBatch.from_arrays([made[n] for n in names], names=names)

    return rows.mapInArrow(run, EXAMPLES)


def original_text(output: Column) -> Column:
    """The text from which an example was made.

    The marks are the only places where the example can be cut: a text that has
    one of them itself was left plain and is told apart by its form.
    """
    parts = F.split(output, f"{PREFIX_MARK}|{SUFFIX_MARK}|{MIDDLE_MARK}", -1)
    prefix_first = output.startswith(PREFIX_MARK)
    prefix = F.when(prefix_first, parts[1]).otherwise(parts[2])
    suffix = F.when(prefix_first, parts[2]).otherwise(parts[1])
    return F.concat(prefix, parts[3], suffix)


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's example, and of the text rebuilt from it."""
    restored = F.when(F.col("form") == PLAIN, F.col("output")).otherwise(original_text(F.col("output")))
    return fill_in_middle(documents_of(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
