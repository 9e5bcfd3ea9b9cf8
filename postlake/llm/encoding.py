"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Chunks of text whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 400_000


class Encoder:
    """Encodes texts to ids, kept as packed little-endian unsigned 32-bit integers.

    A text without double spaces can be cut before every space: no token of the
    vocabulary reaches over such a cut.  Words recur, so the ids of each chunk are
    remembered; other texts are encoded whole.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for an empty or missing text."""
        if not text:
            return b""
        if "  " in text or "<|" in text:
            return self._whole(text)
        first, *rest = text.split(" ")
        known, ids = self._known, [self._whole(first)] if first else []
        for chunk in rest:
            packed = known.get(chunk)
            if packed is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                packed = known[chunk] = np.array(self._bpe.encode_ordinary(" " + chunk), "<u4").tobytes()
            ids.append(packed)
        return b"".join(ids)
