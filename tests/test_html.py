"""Facts of HTML documents leave the Python workers a few at a time."""

from __future__ import annotations

import pyarrow as pa

from postlake.functions import html


def test_few_documents_are_held_at_once():
    read = []

    def facts(text):
        read.append(text)
        return text

    texts = [None, *map(str, range(999))]
    parts = html.facts_of(iter([pa.array(texts), pa.array([], pa.string())]), facts, pa.string())
    first = next(parts)
    assert len(first) == len(read) == html.AT_ONCE
    assert first.to_pylist() + [text for part in parts for text in part.to_pylist()] == texts
