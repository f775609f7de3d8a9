"""Results per distinct word, kept by a Python worker from task to task.

Natural text repeats its words, so work that depends on one word alone is done
when the word is first met. A full table is started afresh, which bounds
memory and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

# Words kept by one table, 200 to 400 bytes each.
KEPT_WORDS = 600_000


class WordTable(dict):
    """Maps a word to a function's result for it, worked out on first use."""

    def __init__(self, compute: Callable[[str], Any], kept: int = KEPT_WORDS):
        super().__init__()
        self._compute = compute
        self._kept = kept

    def __missing__(self, word: str) -> Any:
        if len(self) >= self._kept:
            self.clear()
        found = self[word] = self._compute(word)
        return found


_kept: dict[Hashable, Any] = {}
_step: list[str] = []


def keep(name: Hashable, make: Callable[[], Any]) -> Any:
    """An object that this worker makes once and keeps until another step begins."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def begin_step(name: str) -> None:
    """Free what the worker kept for another step; workers outlive the jobs they serve."""
    if _step != [name]:
        _kept.clear()
        _step[:] = [name]
