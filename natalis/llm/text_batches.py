"""Cutting a batch of texts into runs of bounded size, so that word lists stay small."""

from __future__ import annotations

from collections.abc import Iterator

MAX_CHARACTERS = 4_000_000


def text_runs(texts: list[str], characters: int = MAX_CHARACTERS) -> Iterator[list[str]]:
    """``texts`` in order, in runs of about ``characters`` in total; a longer text is a run."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]
