"""Benchmark passages in documents against a version that looks for every window everywhere."""

from __future__ import annotations

import random
import re

from quarry.llm.contamination import find_contamination
from tests.llm.helpers import documents, odd_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_version(rows, items, size=10):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(size, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + length]), set()).add(item_id)
    found = []
    for doc_id, text in rows:
        words, hit, ids = words_of(text), set(), set()
        for length in range(1, size + 1):
            for i in range(len(words) - length + 1):
                if owners := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    ids |= owners
        found.append((doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found, key=repr)


def check(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(documents(spark, rows), benchmark).collect()
    want = plain_version(rows, items)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == want
    return want


def test_passages_are_found_wherever_they_stand(spark):
    draw = random.Random(5)
    items = [(i, prose(i, 4 + 3 * i)) for i in range(12)] + [(20, "Ça va?"), (21, "one-word"), (22, "solo"), (23, None), (24, " .,! ")]
    items += [(30, items[5][1]), (31, items[5][1].upper()), (None, items[6][1]), (5, items[5][1])]
    rows = odd_rows()
    for i in range(80):
        words = draw.choice(items)[1] or "x"
        cut = words.split(" ")[draw.randrange(3) :][: draw.choice([9, 10, 11, 40])]
        text = [prose(100 + i, draw.randrange(30)), draw.choice([", ", " ", "--"]).join(cut).title(), prose(300 + i, draw.randrange(30))]
        rows.append((100 + i, " ".join(text[draw.randrange(2) :])))
    rows += [(200, "solo solo SOLO"), (201, "ça VA"), (202, "Ça va"), (203, "one word")]
    want = check(spark, rows, items)
    assert sum(row[2] > 0 for row in want) > 40 and sum(row[2] == 0 for row in want) > 10


def test_text_that_repeats_itself(spark):
    items = [(1, "a b " * 8), (2, "a " * 12), (3, "a b a b a"), (4, "b")]
    check(spark, [(1, "a b " * 30), (2, "a " * 9), (3, "a " * 70), (4, "b a b a"), (5, "c a b a b a c")], items)


def test_a_passage_that_most_documents_and_items_share(spark):
    passage = prose(1, 25)
    items = [(i, passage) for i in range(300)] + [(1000 + i, f"{passage} {prose(i, 3)}") for i in range(20)]
    check(spark, [(i, f"{prose(i, 5)} {passage} {prose(900 + i, 5)}" if i % 4 else prose(i, 30)) for i in range(400)], items)


def test_no_documents_or_items(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert [r.n_hit for r in find_contamination(documents(spark, [(1, prose(1, 20))]), benchmark).collect()] == [0]
