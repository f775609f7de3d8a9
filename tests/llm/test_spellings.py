"""Groups of spellings against a version that compares all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarry.llm.spellings import Block, group_spellings
from tests.llm.helpers import documents, odd_rows


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_version(texts, min_letters=7, min_count=2, ratio=10):
    small = {i: i + 32 for i in range(65, 91)}
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter()
    for run, n in runs.items():
        counts[run.translate(small)] += n
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((v for v in words if one_letter_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= ratio * n else None for w, n in words.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def misspelt(seed: int, size: int, letters: str) -> list[str]:
    """Texts of made-up words that recur with letters dropped, doubled and replaced."""
    draw = random.Random(seed)
    base = ["".join(draw.choices(letters, k=draw.randint(5, 10))) for _ in range(size)]
    texts = []
    for _ in range(40):
        words = []
        for _ in range(size):
            word = base[min(int(draw.expovariate(6 / size)), size - 1)]
            place = draw.randrange(len(word))
            change = draw.choice([word[place]] * 9 + ["", word[place] * 2, draw.choice(letters)])
            words.append(word[:place] + change + word[place + 1 :])
        texts.append(" ".join(words) + ".")
    return texts


@pytest.mark.parametrize("block_words", [1024, 100, 3])
def test_groups_equal_all_pairs(spark, block_words):
    texts = [*misspelt(1, 60, "abcdeé"), *misspelt(2, 30, "ab"), *misspelt(3, 40, "xyzÖß"), "Example EXAMPLE exámple", *(r[1] for r in odd_rows())]
    found = group_spellings(documents(spark, list(enumerate(texts))), block_words=block_words).collect()
    want = plain_version(texts)
    assert len(found) == len(want) > 200 and {tuple(r) for r in found} == want


def test_chain_of_forms_ends_at_its_root(spark):
    text = " ".join(["abcdefgh"] * 2 + ["abcdefgx"] * 20 + ["abcdefyx"] * 200 + ["abcdezyx"] * 2000 + ["abcdezyxw"] * 20000)
    found = {r.word: (r.form, r.root) for r in group_spellings(documents(spark, [(1, text)])).collect()}
    assert found["abcdefgh"] == ("abcdefgx", "abcdezyxw") and found["abcdezyxw"] == (None, "abcdezyxw")


def test_block_finds_one_error_anywhere():
    words = ["abcdefg", "bcdefgh", "abcdefgh", "xabcdefg", "abcxefg", "abcddefg", "abcdfeg", "aabcdefg"]
    block = Block(words, 8, 0)
    found = {w for i, w in enumerate(words) if block.near("abcdefg") >> i & 1}
    assert found == {"abcdefgh", "xabcdefg", "abcddefg", "aabcdefg"}


def test_no_words(spark):
    assert group_spellings(documents(spark, [])).collect() == []
    assert group_spellings(documents(spark, [(1, None), (2, "short words only"), (3, "singular")])).collect() == []
