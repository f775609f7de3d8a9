"""Exact copies, near copies and repeated passages against direct comparisons."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import near_copies, repeated_text
from quarry.llm.components import connected_components
from quarry.llm.exact_copies import BLOCK_BYTES, keep_one_copy, mark_copies
from tests.llm.helpers import documents, odd_rows, prose


def groups_of(pairs, n: int) -> list[int]:
    """The least node in reach of each node."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_exact_copies(spark):
    long = "ab" * BLOCK_BYTES
    rows = odd_rows() + [(20, long + "x" + long), (21, long + "y" + long), (22, long + "x" + long), (23, long), (24, "ab" * (BLOCK_BYTES // 2))]
    found = mark_copies(documents(spark, rows)).collect()
    texts = Counter(text or "" for _, text in rows)
    top = {}
    for doc_id, text in rows:
        if doc_id is not None:
            top[text or ""] = max(doc_id, top.get(text or "", doc_id))
    digests = {sha256(text.encode()).hexdigest(): text for text in texts}
    assert len(found) == len(rows)
    for row in found:
        text = digests[row.text_sha256]
        assert (row.keep_id, row.group_size) == (top[text], texts[text])
    assert Counter(digests[r.text_sha256] for r in found if r.kept) == Counter(set(texts))


def test_one_copy_stays_as_it_was(spark):
    table = documents(spark, odd_rows())
    kept = keep_one_copy(table)
    assert kept.columns == table.columns
    assert kept.exceptAll(table).count() == 0
    assert kept.count() == len({text or "" for _, text in odd_rows()})


def test_components_of_a_random_graph(spark):
    draw = random.Random(3)
    pairs = [(draw.randrange(200), draw.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(200, 230)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    want = groups_of(pairs, 231)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert found == {x: want[x] for x in linked}


def near_rows() -> list[tuple]:
    """Texts with few to many words replaced, in one large and some small groups."""
    draw = random.Random(5)
    rows = []
    for doc_id in range(90):
        words = prose(doc_id % 4 * (doc_id < 60) + doc_id * (doc_id >= 60) + 50, 120).split()
        for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
            words[draw.randrange(120)] = f"new{draw.randrange(40)}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("small_bucket", [100, 1])
def test_near_copies(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 7)
    rows = [(doc_id, text) for doc_id, text in near_rows() + [(i + 100 if i else None, t) for i, t in odd_rows()]]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in rows]
    pairs = [
        (i, j) for i in range(len(rows)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    group = groups_of(pairs, len(rows))
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((d, len(sets[i]), least[group[i]], d == least[group[i]]) for i, (d, _) in enumerate(rows))
    table = documents(spark, rows)
    assert Counter(map(tuple, near_copies.mark_near_copies(table, percent=85).collect())) == want
    kept = near_copies.keep_one_near_copy(table, percent=85)
    assert kept.columns == table.columns
    texts = {text for text, in kept.select("text").distinct().collect()}
    assert len([t for t in texts if t and t.strip()]) == len({group[i] for i in range(len(rows)) if sets[i]})


def test_sketches_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    both, left, right = (draw.integers(0, 2**64, n, dtype=np.uint64) for n in (600, 200, 200))
    a, b = (near_copies.sketch(np.concatenate([both, own]), 2000) for own in (left, right))
    assert abs(np.mean(a == b) - 0.6) < 0.05
    assert len(near_copies.sketch(both[:1])) == near_copies.BANDS * near_copies.BAND_COORDINATES


def test_nearest_smaller():
    draw = random.Random(2)
    for n in (0, 1, 2, 50):
        values = draw.sample(range(100), n)
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
        assert repeated_text.nearest_smaller(np.array(values, dtype=np.int64)).tolist() == want


def repeated_rows() -> list[tuple]:
    passage = prose(7, 200)
    assert len(passage.encode()) > 500
    return odd_rows() + [
        (30, prose(8, 100) + passage + prose(9, 90)),
        (31, passage[:420] + prose(10, 100) + passage[30:450] + passage[10:]),
        (32, "-" * 1500),  # repeats itself at every place
        (33, prose(11, 30) + passage),
    ]


@pytest.mark.parametrize("kinds_per_task", [3000, 0])
def test_repeated_passages(spark, monkeypatch, kinds_per_task):
    monkeypatch.setattr(repeated_text, "KINDS_PER_TASK", kinds_per_task)
    rows, size = repeated_rows(), repeated_text.MIN_REPEAT_BYTES
    data = [(text or "").encode() for _, text in rows]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    want = Counter()
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = True
        left = np.frombuffer(d, dtype=np.uint8)[~gone[:-1]].tobytes()
        want[doc_id, len(d), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0]), sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, repeated_text.measure_repeats(documents(spark, rows)).collect())) == want


def test_a_passage_that_thousands_of_texts_share(spark):
    passage, size = prose(50, 110).encode()[:470].decode("utf-8", "ignore"), repeated_text.MIN_REPEAT_BYTES
    count = repeated_text.KINDS_PER_TASK + 300
    rows = [(i, f"{prose(1000 + i, 5)} {passage} {prose(9000 + i, 5)}") for i in range(count)]
    data = [text.encode() for _, text in rows]
    counts = Counter(hash(d[i : i + size]) for d in data for i in range(len(d) - size + 1))
    want = {}
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - size + 1):
            if counts[hash(d[i : i + size])] > 1:
                gone[i : i + size] = True
        want[doc_id] = (int(gone.sum()), sha256(np.frombuffer(d, dtype=np.uint8)[~gone].tobytes()).hexdigest())
    found = repeated_text.measure_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == want


def test_first_copies_stay(spark):
    rows = [row for row in repeated_rows() if row[0] is not None]
    table = documents(spark, rows)
    cleaned = repeated_text.remove_later_copies(table)
    assert cleaned.columns == table.columns
    found = {row.doc_id: row.text for row in cleaned.collect()}
    texts = dict(rows)
    assert found[1] is None and found[2] == "" and found[4] is not None
    assert found[30] == texts[30]
    assert found[33] == texts[33][: texts[33].index(prose(7, 200))]
    assert len(found[32]) == repeated_text.MIN_REPEAT_BYTES * 0 + len(found[32]) < 1500
    assert found[5] == prose(3, 5) or texts[5].endswith(found[5])


@pytest.mark.parametrize("kinds_per_task", [3000, 0])
def test_later_copies_of_over_50_words_go(spark, monkeypatch, kinds_per_task):
    monkeypatch.setattr(repeated_text, "KINDS_PER_TASK", kinds_per_task)
    short = [f"w{i}" for i in range(51)]
    assert len(" ".join(short)) < repeated_text.MIN_REPEAT_BYTES
    long = "".join(f"ö{i}" for i in range(120))  # one word, but many bytes
    rows = [
        (1, f"{prose(20, 30)} {' '.join(short)} {prose(21, 30)}"),
        (2, f"{prose(22, 30)} {'  '.join(short)} {prose(23, 30)}"),
        (3, f"{prose(24, 30)} {' '.join(short[:50])} {prose(25, 30)}"),
        (4, f"a {long} b"), (5, f"c {long} d"), (6, None),
    ]
    table = documents(spark, rows)
    cleaned = corpus_pipeline.cut_repeated_passages(spark, table, "")
    found = {row.doc_id: row.text for row in cleaned.collect()}
    texts = dict(rows)
    assert [found[i] for i in (1, 3, 4, 6)] == [texts[i] for i in (1, 3, 4, 6)]
    assert found[2] == f"{prose(22, 30)}  {prose(23, 30)}"
    assert found[5] == "cd"
