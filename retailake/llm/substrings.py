"""Removal of long word sequences that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Equal
windows contain the same smallest hash of a few consecutive words, so windows
travel through the shuffle under that hash, packed in runs of neighbours that
share it.  A slot that holds very many runs is split by bits of the window
hashes, so that equal windows still meet.  There they are counted; windows counted twice or more come back as
intervals, which merge into the words to remove.

Runs that repeat within one input batch are recognised before the shuffle and
sent once, so a passage that a third of all documents share adds one row per
batch instead of one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.llm.columns import add_columns, text_key

#: Odd base of the polynomial hashes, its inverse modulo 2**64, and a mixer.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIXER = np.uint64(0xD6E8FEB86659FD93)

ANCHOR_WORDS = 8
WORDS_AT_ONCE = 400_000
#: A slot is split into so many if one text in ``SAMPLED`` gives it ``CROWDED`` runs.
PARTS = np.uint64(1024)
SAMPLED = 64
CROWDED = 100
MOST_SPLIT = 10_000
RUN_SCHEMA = "slot long, a long, b long, start int, stop int, seen int, hashes binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIXER
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, doubling the span at every step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = np.minimum(x[:-step], x[step:])
        span += step
    return x


def _pack(values: np.ndarray, chosen: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary array holding, for each chosen run, its window hashes."""
    data = values[np.repeat(chosen, lengths)]
    sizes = lengths[chosen] * values.itemsize
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _runs(words: np.ndarray, ends: np.ndarray, keys: np.ndarray, copies: np.ndarray,
          window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the reducers from the word hashes of several documents."""
    anchor = min(ANCHOR_WORDS, window)
    n = len(words)
    if n < window:
        return
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(BASE, n), dtype=np.uint64)])
    back = _powers(INVERSE, n + 1)

    def span(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (sums[stop] - sums[start]) * back[start]

    at = np.arange(n - window + 1)
    document = np.searchsorted(ends, at, side="right")
    lowest = _sliding_min(_mix(span(np.arange(n - anchor + 1), np.arange(anchor, n + 1))),
                          window - anchor + 1)
    inside = at + window <= ends[document]
    at, document, lowest = at[inside], document[inside], lowest[inside]
    if not len(at):
        return
    hashes = _mix(span(at, at + window))
    if len(crowded):
        lowest = np.where(np.isin(lowest, crowded), _mix(lowest + hashes % PARTS + np.uint64(1)), lowest)
    new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (document[1:] != document[:-1])])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(at)]]) - 1
    lengths = last - first + 1
    content = _mix(span(at[first], at[last] + window)) + lengths.astype(np.uint64)
    _, lead, group = np.unique(content, return_index=True, return_inverse=True)
    seen = np.bincount(group, weights=copies[document[first]])[group]
    is_lead = np.zeros(len(first), bool)
    is_lead[lead] = True
    begins = np.concatenate([[0], ends[:-1]])
    start = (at[first] - begins[document[first]]).astype(np.int32)
    stop = (at[last] - begins[document[first]]).astype(np.int32)
    key = keys[document[first]]
    yield pa.RecordBatch.from_arrays([
        pa.array(lowest[first][is_lead].view(np.int64)), pa.array(key[is_lead, 0]), pa.array(key[is_lead, 1]),
        pa.array(start[is_lead]), pa.array(stop[is_lead]),
        pa.array(np.minimum(seen[is_lead], 2).astype(np.int32)), _pack(hashes, is_lead, lengths)],
        names=["slot", "a", "b", "start", "stop", "seen", "hashes"])
    known = np.flatnonzero(seen >= 2)  # repeated for certain: neighbours join into one row
    if len(known):
        owner = document[first][known]
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(known) > 1) | (np.diff(owner) > 0)]))
        closes = np.concatenate([opens[1:], [len(known)]]) - 1
        key = key[known[opens]]
        yield pa.RecordBatch.from_arrays([
            pa.array(key[:, 0]), pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(start[known[opens]]),
            pa.array(stop[known[closes]]), pa.array(np.zeros(len(opens), np.int32)),
            pa.nulls(len(opens), pa.binary())],
            names=["slot", "a", "b", "start", "stop", "seen", "hashes"])


def _emit_runs(window: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Equal texts are hashed once, with the number of their copies.
            texts: dict[str, list] = {}
            for text, key in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if text:
                    texts.setdefault(text, [key.as_py(), 0])[1] += 1
            hashes, ends, keys, copies, total = [], [], [], [], 0
            for text, (key, count) in texts.items():
                words = text.encode().split()
                hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                total += len(words)
                ends.append(total)
                keys.append((key["a"], key["b"]))
                copies.append(count)
                if total >= WORDS_AT_ONCE:
                    yield from _runs(np.concatenate(hashes), np.array(ends), np.array(keys), np.array(copies), window,
                                     crowded)
                    hashes, ends, keys, copies, total = [], [], [], [], 0
            if total:
                yield from _runs(np.concatenate(hashes), np.array(ends), np.array(keys), np.array(copies), window,
                                 crowded)
    return run


def _count(rows: pa.Table) -> pa.RecordBatch:
    """Intervals of window starts that are repeated, from all runs of some slots."""
    slots, key_a, key_b, start, stop, seen = (
        rows.column(name).to_numpy() for name in ("slot", "a", "b", "start", "stop", "seen"))
    blobs = rows.column("hashes").combine_chunks()
    asked = np.flatnonzero(seen > 0)
    lengths = (stop - start + 1)[asked]
    values = np.frombuffer(b"".join(blobs.take(pa.array(asked)).to_pylist()), np.uint64)
    owner = np.repeat(asked, lengths)
    slot = _mix(slots.view(np.uint64))[owner]
    _, group = np.unique(slot + _mix(values + np.uint64(1)), return_inverse=True)
    again = np.bincount(group, weights=seen[owner])[group] >= 2 if len(group) else np.zeros(0, bool)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hit = np.flatnonzero(again)
    new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)])[:len(hit)]
    opens = np.flatnonzero(new)
    closes = np.concatenate([opens[1:], [len(hit)]])[:len(opens)] - 1
    who = owner[hit[opens]]
    known = np.flatnonzero(seen == 0)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([key_a[who], key_a[known]])), pa.array(np.concatenate([key_b[who], key_b[known]])),
        pa.array(np.concatenate([start[who] + offset[hit[opens]], start[known]]).astype(np.int64)),
        pa.array(np.concatenate([start[who] + offset[hit[closes]], stop[known]]).astype(np.int64))],
        names=["a", "b", "start", "stop"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows arrive sorted by slot; each slot is counted once it is complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        slots = batch.column(0).to_numpy()
        if not len(slots):
            continue
        cut = int(np.searchsorted(slots, slots[-1]))
        held.append(batch.slice(0, cut))
        if cut and sum(map(len, held)):
            yield _count(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(cut))
    if sum(map(len, held)):
        yield _count(pa.Table.from_batches(held))


def _cut(window: int):
    def compute(column: pa.Array) -> list[pa.Array]:
        texts, totals, removed = [], [], []
        for row in column.to_pylist():
            words = (row["text"] or "").encode().split()
            drop = np.zeros(len(words) + 1, np.int32)
            for packed in row["spans"] or ():
                drop[packed >> 32] += 1
                drop[(packed & 0xFFFFFFFF) + window] -= 1
            gone = np.cumsum(drop[:-1]) > 0
            count = int(gone.sum())
            if count:
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            texts.append(None if row["text"] is None else b" ".join(words).decode())
            totals.append(len(gone))
            removed.append(count)
        return [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
    return compute


def _all_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of all texts, with crowded slots split.

    A sample of the texts shows which slots are crowded.  It decides only how
    the work is dealt out, not what counts as repeated.
    """
    texts = docs.select("text", text_key(F.col("text")).alias("key"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    slots = (sample.mapInArrow(_emit_runs(window, np.zeros(0, np.uint64)), RUN_SCHEMA).where("seen > 0")
             .groupBy("slot").count().where(F.col("count") >= CROWDED)
             .orderBy(F.desc("count")).limit(MOST_SPLIT).collect())
    crowded = np.array([r.slot for r in slots], np.int64).view(np.uint64)
    return texts.mapInArrow(_emit_runs(window, crowded), RUN_SCHEMA)


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Window starts that are repeated: (a, b) name the text, spans its intervals."""
    runs = _all_runs(docs, window).repartition("slot").sortWithinPartitions("slot")
    return (runs.mapInArrow(_count_runs, "a long, b long, start long, stop long")
            .groupBy("a", "b")
            .agg(F.collect_set(F.shiftleft("start", 32).bitwiseOR(F.col("stop"))).alias("spans")))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a repeated passage of ``window`` words.

    A passage counts as repeated if its word sequence starts anywhere else in
    ``docs``, the same document included; all occurrences go.  Words are runs
    of characters other than ASCII white space.  Returns the columns of
    ``docs`` with ``text`` reduced to the kept words, joined by one space, and
    ``n_words`` and ``n_removed`` (which replace columns of these names).

    A NULL text stays NULL and counts no words; a text without words becomes
    empty; texts shorter than a window lose nothing; repeated rows remove
    each other's passages; an empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    # A text's removals depend on its words alone, so the text itself is the
    # join key and rows need no identifier.
    key = text_key(F.col("text"))
    left = docs.select(F.struct(*others).alias("row"), "text", key["a"].alias("a"), key["b"].alias("b"))
    joined = (left.join(repeated_spans(docs, window), ["a", "b"], "left")
              .select("row", F.struct("text", "spans").alias("cut")))
    cut = add_columns(joined, "cut", {"text": "string", "n_words": "long", "n_removed": "long"},
                      _cut(window))
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c)
               for c in docs.columns if c in others or c == "text"]
    return cut.select(*columns, "n_words", "n_removed")
