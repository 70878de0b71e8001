"""Periodic runs of words: loops in which a text repeats itself at once.

A run is a longest stretch of words with smallest period q that holds the
repeated part several times ("so he so he so he so he").  Runs grow from
Lyndon roots.  The first phase of Baier's suffix sorter groups the suffixes of
a word sequence by their longest Lyndon prefix; done once with the words in
ascending and once in descending order, it names a root in every run.  Equal
neighbouring roots are joined, and comparing the words on both sides extends
them to the whole run.  All steps take time that grows with the text, not with
its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailake.llm.columns import add_columns

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_TRIPLE = 3


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Group of each suffix of ``ranks``, and the length of each group's Lyndon word.

    Suffixes share a group exactly if they begin with the same longest Lyndon
    word.  Groups are taken from the highest to the lowest: when a group's
    turn comes, its word is complete, and it is appended to the word of the
    nearest suffix to the left that is still waiting.  Suffixes that so grow
    move to a new group right above their old one.
    """
    n, size = len(ranks), max(ranks, default=-1) + 1
    group, length = list(ranks), [1] * size
    members: list[list[int]] = [[] for _ in range(size)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, size - 1)), [*range(1, size), -1]
    # Waiting suffixes as a linked list in text order; the last item stands for "none".
    left, right = [*range(-1, n), n], [*range(1, n + 1), 0]
    left[0] = n
    appended = [0] * (n + 1)
    top = size - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        reached = []
        for i in own:
            near, after = left[i], right[i]
            right[near], left[after] = after, near
            if not appended[near]:
                reached.append(near)
            appended[near] += appended[i] + 1
            appended[i] = 0
        grown: dict[tuple[int, int], list[int]] = {}
        for i in reached:
            times, appended[i] = appended[i], 0
            if times and i < n:
                grown.setdefault((-times, group[i]), []).append(i)
        for times, old in sorted(grown):
            new = len(length)
            moved = grown[times, old]
            length.append(length[old] - times * length[top])
            members.append(moved)
            for i in moved:
                group[i] = new
            over = above[old]
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        top = below[top]
    return group, length


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common beginning."""
    n, start, step = min(len(one), len(other)), 0, 16
    while start < n:
        differ = np.flatnonzero(one[start:min(start + step, n)] != other[start:min(start + step, n)])
        if len(differ):
            return start + int(differ[0])
        start, step = start + step, 2 * step
    return n


def _runs_of(words: np.ndarray, exponent: int, shortest: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of a sequence of word numbers."""
    found = set()
    last = int(words.max())
    for ranks in (words, last - words):
        group, length = (np.array(x) for x in lyndon_groups(ranks.tolist()))
        period = length[group]
        follower = np.arange(len(words)) + period
        inside = np.flatnonzero(follower < len(words))
        linked = inside[group[follower[inside]] == group[inside]]
        first = np.setdiff1d(linked, follower[linked])
        chained = set(linked.tolist())
        for start in first.tolist():
            p = int(period[start])
            end = start
            while end in chained:
                end += p
            end += p
            end += _common(words[end:], words[end - p:])
            start -= _common(words[:start][::-1], words[:start + p][::-1])
            if end - start >= max(shortest, exponent * p):
                found.add((start, end - start, p))
    return found


def _stretches(words: list[bytes], times: int) -> Iterator[tuple[int, int]]:
    """Parts of a text that can hold runs: each triple of words occurs ``times`` times in them.

    A run repeats each of its triples at least so often, so it lies within one
    part as a whole; ordinary prose has no such parts.
    """
    if len(words) < _TRIPLE + times - 1:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factors = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    triples = (hashes[:-2] * factors[0] + hashes[1:-1]) * factors[1] + hashes[2:]
    waiting = [(0, len(triples))]
    while waiting:
        start, end = waiting.pop()
        part = triples[start:end]
        order = np.sort(part)
        frequent = order[times - 1:][order[times - 1:] == order[:len(order) - times + 1]]
        if not len(frequent):
            continue
        rare = np.flatnonzero(~np.isin(part, frequent))
        if not len(rare):
            yield start, end + _TRIPLE - 1
            continue
        edges = [-1, *rare.tolist(), len(part)]
        waiting += [(start + a + 1, start + b) for a, b in zip(edges, edges[1:]) if b - a - 1 >= times]


def runs(words: list[bytes], exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of ``words``, by start, then period.

    A run has at least ``shortest`` words and at least ``exponent`` periods.
    """
    if exponent < 3 or shortest < 4:
        raise ValueError("runs need at least 3 periods and 4 words")
    found = []
    for start, end in _stretches(words, min(exponent - 1, shortest - 2)):
        _, numbers = np.unique(np.array(words[start:end], object), return_inverse=True)
        found += [(start + s, n, p) for s, n, p in _runs_of(numbers, exponent, shortest)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of each run."""
    if not found:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Cut the periodic runs of each ``text`` down to one period.

    Words are runs of characters other than ASCII white space.  Adds ``runs``
    (each run's first word, counted from 0, its length and its period in
    words) and replaces ``text`` by its remaining words, joined by one space.
    NULL and blank texts have no runs; NULL stays NULL.  Rows are judged one by
    one, so repeated rows and an empty table need no care; an existing column
    ``runs`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        kept, spans = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            found = runs(words, exponent, shortest)
            kept.append(b" ".join(collapse(words, found)) if text.is_valid else None)
            spans.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, pa.list_(_RUN_TYPE))]
    return add_columns(docs, "text", {"text": "string", "runs": f"array<{RUN}>"}, compute, rows_at_once=500)
