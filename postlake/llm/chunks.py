"""Cutting a text where byte-level BPE always cuts it too."""

from __future__ import annotations

import re

_CUT = re.compile(r"(?= \S)")
_ODD = re.compile(r" \s|\0")


def chunks(text: str) -> list[str]:
    """Cut ``text`` before every space that a non-space follows.

    The split pattern of byte-level BPE vocabularies starts a new pre-token at
    each of these places and looks back at nothing, so the ids of a text are
    the ids of its chunks.  Natural text repeats its chunks, which makes their
    ids worth remembering.
    """
    if _ODD.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class Memo(dict):
    """A dict that starts afresh beyond ``limit`` entries; long chunks are not
    kept.  It bounds memory, never results."""

    def __init__(self, limit: int = 1_000_000, longest: int = 200):
        super().__init__()
        self.limit, self.longest = limit, longest

    def keep(self, found: dict) -> None:
        if len(self) > self.limit:
            self.clear()
        self.update((k, v) for k, v in found.items() if len(k) <= self.longest)
