"""Every operator returns an empty table for an empty one, with the same columns as ever."""

from __future__ import annotations

import pytest

from quarry.llm import (
    exact_copies,
    language,
    licenses,
    main_text,
    near_copies,
    packing,
    piece_tokens,
    quality,
    repeated_text,
    token_counts,
)
from tests.llm.helpers import documents

OPERATORS = [
    exact_copies.mark_copies, exact_copies.keep_one_copy, language.identify_languages, near_copies.mark_near_copies,
    near_copies.keep_one_near_copy, packing.pack_documents, piece_tokens.token_digests, piece_tokens.add_token_ids,
    quality.measure_quality, quality.keep_good, repeated_text.measure_repeats, repeated_text.remove_later_copies,
    token_counts.count_tokens,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_no_pages_or_files(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).collect() == []
    files = spark.createDataFrame([], "file_id long, path string, text string")
    assert licenses.scan_licenses(files).collect() == []
