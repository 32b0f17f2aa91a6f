"""Encoding texts word by word, frequent words once.

A text is cut before single spaces that another character than a space comes
before and other than white space after. Encoders whose tokens never go on past
such a place give the same ids for the parts as for the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

CUT = re.compile(r"(?<=[^ ])(?= \S)")


def one_thread() -> None:
    """Let the tokenizers library use the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


class WordCache:
    """What ``make`` gives for words. The first ``limit`` or so different words
    are kept, frequent ones surely among them, and others are made again for
    each list of texts, so that memory stays the same however many there are.
    ``make`` takes a list of words and returns as many values."""

    def __init__(self, make: Callable[[list[str]], Iterable], limit: int = 150_000):
        self.make, self.limit, self.kept = make, limit, {}

    def of(self, texts: list[list[str]]) -> Callable:
        """A function from the words of some texts, cut already, to their values."""
        kept = self.kept
        new = [w for w in set().union(*texts) if w not in kept]
        made = dict(zip(new, self.make(new))) if new else {}
        if len(kept) < self.limit:
            kept.update(made)
            return kept.__getitem__
        return lambda word: kept[word] if word in kept else made[word]
