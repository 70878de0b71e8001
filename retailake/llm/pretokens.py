"""Byte-level BPE ids of whole texts, one pre-token at a time.

A tokenizer never merges across pre-tokens, and most pre-tokens recur, so
their ids are looked up in a bounded dictionary and only new ones are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_KEPT = 400_000
LONGEST_KEPT = 64


class PretokenEncoder:
    """Encode texts by ``encode_many``, which maps strings to packed ids."""

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]]):
        self._encode_many = encode_many
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}

    def ids(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of the whole text, without special tokens."""
        parts = self._split(text or "")
        known = self._known
        new = [p for p in set(parts) if p not in known]
        if new:
            if len(known) > MOST_KEPT:
                known.clear()
                new = list(set(parts))
            known.update(zip(new, self._encode_many(new)))
        found = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        return found


def id_lists(blobs: list[bytes]) -> pa.Array:
    """Array of lists of ids from their packed bytes."""
    offsets = np.concatenate([[0], np.cumsum([len(b) // 4 for b in blobs])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(blobs), "<i4")))
