"""Values of a text's parts between single spaces, computed once per distinct part.

A byte-level tokenizer starts a new piece at every single space that stands between two
non-blank characters, so the tokens of a text are those of its parts, joined. Most parts
recur, which makes a lookup far cheaper than tokenizing every text anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: Longer parts are computed each time, so that odd texts cannot fill the memory.
LONGEST_KEPT = 64


class PartCache(dict):
    """``cache[part]`` is ``compute(part)``. At ``limit`` parts it starts anew."""

    def __init__(self, compute: Callable[[str], Any], limit: int) -> None:
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, part: str) -> Any:
        value = self.compute(part)
        if len(part) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[part] = value
        return value

    def of(self, parts: Iterable[str]) -> Iterable[Any]:
        return map(self.__getitem__, parts)


def splits_cleanly(part: str) -> bool:
    """Whether the single spaces around ``part`` are piece borders: it is not empty and
    has no blank at either end."""
    return bool(part) and not (part[0].isspace() or part[-1].isspace())


def in_turns(texts: Iterable[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` some at a time, so that little is held at once."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size >= characters:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting
