"""Columns of the caller come through every filtering operator as they were, whatever their names."""

from __future__ import annotations

import pytest

from quarry.llm.exact_copies import keep_one_copy
from quarry.llm.near_copies import keep_one_near_copy
from quarry.llm.quality import keep_good
from quarry.llm.repeated_text import LONG_BYTES, OVER_50_WORDS, remove_later_copies
from tests.llm.helpers import prose

# Names that the operators use for their own columns.
NAMES = ["print", "dropped_id", "dropped_print", "others", "own", "row", "size", "shared", "spans", "place", "keeper", "kept", "a.b", "rows", "found0"]


def cut(documents):
    return remove_later_copies(documents, LONG_BYTES, OVER_50_WORDS)


@pytest.mark.parametrize("operator", [keep_good, keep_one_copy, keep_one_near_copy, cut], ids=lambda f: f.__name__)
def test_extra_columns_keep_their_values(spark, operator):
    texts = [prose(1, 150), prose(1, 150), prose(2, 80), prose(3, 90), prose(1, 150) + " " + prose(4, 60), None]
    rows = [(i, text, *(f"{name} {i}" if j % 2 else None for j, name in enumerate(NAMES))) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in NAMES)]))
    found = operator(table)
    assert found.columns == table.columns and found.dtypes == table.dtypes
    given = {row[0]: row[2:] for row in rows}
    kept = [tuple(row) for row in found.collect()]
    assert kept and all(row[2:] == given[row[0]] for row in kept)
