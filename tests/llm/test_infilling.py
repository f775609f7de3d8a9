"""Fill-in-the-middle examples against a plain version, and back to the texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm.infilling import fill_in_middle, original_text
from tests.llm.helpers import documents, odd_rows, prose


def plain_version(doc_id, text, seed, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text) or third % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    if fourth % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows_with_lines():
    texts = ["\n", "\n\n", "a\n", "a\nb", "\na", "x <M> y\nz", "<S", "a\r\nb c\x85d\n", "<S\nP>\n<\nM>", "é\n\U0001F600\n" * 5]
    many = [(100 + i, "\n".join(prose(i, i % 7) for _ in range(i % 9)) + "\n" * (i % 3)) for i in range(60)]
    return [*odd_rows(), *((50 + i, text) for i, text in enumerate(texts)), *many]


def test_examples_equal_a_plain_version(spark):
    rows = rows_with_lines()
    for seed, percent, suffix_first in ((7, 100, 50), (1, 60, 0), (2, 0, 50)):
        found = fill_in_middle(documents(spark, rows), seed, percent, suffix_first).collect()
        want = [plain_version(i, text, seed, percent, suffix_first) for i, text in rows]
        assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_texts_come_back_from_their_examples(spark):
    rows = rows_with_lines()
    made = fill_in_middle(documents(spark, rows)).filter("form <> 'plain'")
    found = made.select("doc_id", original_text(F.col("output"))).collect()
    want = [(i, text) for i, text in rows if text and not re.search("<[PSM]>", text)]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_long_texts_are_cut_into_slices(spark):
    rows = [(i, f"line {i}\n" * 400_000) for i in range(5)]
    found = fill_in_middle(documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_version(i, text, 7, 100, 50) for i, text in rows)


def test_no_documents(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
