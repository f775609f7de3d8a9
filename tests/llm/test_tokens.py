"""Tokens and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.piece_tokens import add_token_ids, piece_tokenizer, token_digests
from quarry.llm.pieces import model_path
from quarry.llm.token_counts import TokenCounter
from tests.llm.helpers import documents, odd_rows, prose

TEXTS = st.text(st.one_of(st.sampled_from("aeinrst  \n\t.,▁'é<>0x|"), st.characters(exclude_categories=["Cs"])), max_size=60)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pieces_are_the_librarys(library, text):
    tokenizer = piece_tokenizer(model_path())
    ids = library.encode(text)
    assert tokenizer.encode(text) == ids
    assert tokenizer.vocabulary.decode(ids) == library.decode(ids)
    assert tokenizer.round_trip(text) == (",".join(map(str, ids)), library.decode(ids))


def test_token_digests(spark, library):
    want = Counter()
    for doc_id, text in odd_rows():
        ids = library.encode(text or "")
        digests = (sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids)))
        want[doc_id, len(ids), *digests] += 1
    table = documents(spark, odd_rows())
    assert Counter(map(tuple, token_digests(table).collect())) == want
    assert Counter((r.doc_id, len(r.token_ids)) for r in add_token_ids(table).collect()) == Counter(k[:2] for k in want.elements())


def as_unigram(model: bytes) -> bytes:
    """The model with its type changed from merges to unigram; its trainer settings are field 2, the type field 3 in them."""
    at = 0

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = model[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    while model[at] != 0x12:
        size, at = number(at + 1)
        at += size
    end_of_tag = at + 1
    size, at = number(end_of_tag)
    end = at + size
    while at < end:
        tag, at = number(at)
        if tag == 0x18:
            return model[:at] + b"\x01" + model[at + 1 :]
        if tag & 7 == 2:
            size, at = number(at)
            at += size
        elif tag & 7 == 5:
            at += 4
        else:
            _, at = number(at)
    raise ValueError("no model type")


def test_counts_are_those_of_the_best_segmentation(library):
    unigram = SentencePieceProcessor(model_proto=as_unigram(library.serialized_model_proto()))
    texts = [text or "" for _, text in odd_rows()[:7]] + [prose(i, 30) for i in range(60)] + ["naïve  co-op\n\n1999", "a"]
    counter = TokenCounter(model_path())
    assert [tokens for _, tokens in counter.count(texts)] == [len(unigram.encode(text)) for text in texts]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_word_tokens_are_the_librarys(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    ids = np.frombuffer(packing.text_tokenizer(path).encode(text), dtype="<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing(spark):
    rows = odd_rows() + [(100 + i, prose(i, 15 * i)) for i in range(60)]
    found = packing.pack_documents(documents(spark, rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(row)[:5] for row in found) == want
    ends: dict[int, int] = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_patterns_fill_sequences_exactly():
    draw = np.random.default_rng(4)
    histogram = np.bincount(draw.integers(1, 65, 20_000), minlength=65)
    used = np.zeros(65, dtype=int)
    for pattern, repeats in packing.fit_patterns(histogram, packing.exact_patterns(histogram)):
        assert sum(pattern) == 64 and repeats > 0
        np.add.at(used, list(pattern), repeats)
    assert (used <= histogram).all() and used.sum() > 0.3 * histogram.sum()


@pytest.mark.parametrize("lengths, fullest", [([400, 600, 1000], 2000), ([300, 700, 1040], 2048), ([1024, 1025], 2048), ([690], 1380)])
def test_few_lengths_pack_tightly(lengths, fullest):
    """No sequence can hold more than the fullest combination of the lengths, whose counts are equal."""
    histogram = np.bincount(lengths * 3000, minlength=packing.SEQUENCE_TOKENS + 1)
    runs = packing.plan_packing(histogram)
    used = set()
    for length in lengths:
        own = runs[runs[:, 0] == length]
        ends = np.append(own[1:, 1], histogram[length])
        for (_, rank, sequence, _), end in zip(own.tolist(), ends.tolist(), strict=True):
            used.update(range(sequence, sequence + end - rank))
    least = 4500 if lengths == [1024, 1025] else sum(lengths) * 3000 / fullest
    assert least <= len(used) <= 1.01 * least
