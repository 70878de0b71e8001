"""Packing of tokenised documents into sequences of fixed length.

Documents are dealt into lanes of bounded size.  Each lane keeps one queue
per source and fills its sequences by deficit round-robin: every turn credits
each source with its share of a quantum, and the source with the largest
credit is served.  What a source got too much or too little is carried to the
next sequences, so the mixture holds over any stretch of them.  A lane starts
with the credit that one long run would have carried to its first sequence.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The byte-level split pattern with possessive runs, which never backtrack.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LANE_BYTES = 8_000_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


def _byte_of_char() -> dict[str, int]:
    """Characters that stand for bytes in vocabulary files.

    Printable bytes stand for themselves, the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(path: str) -> Callable[[str | None], bytes]:
    """Encoder of a byte-level BPE tokenizer file, once per worker process.

    It gives the little-endian 32-bit ids of a whole text.  Special tokens in
    a text are ordinary text.  In these files ids follow the order of merges,
    so they serve as ranks; other files are refused.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"]}
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} do not follow the order of merges")
    byte = _byte_of_char()
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if i not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u4").tobytes()


def fill(queues: dict[str, list[int]], weights: dict[str, float], length: int, quantum: int,
         lane: int = 0) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Plan the pieces of one lane.

    ``queues`` holds the token counts of each source's documents in order.
    Yields (source, document, start, size, sequence, offset).  Sequences have
    ``length`` tokens; the rest of the lane is cut at powers of two, which
    need no padding.
    """
    left = sum(map(sum, queues.values()))
    total = sum(weights.values()) or 1
    share = {s: weights[s] / total for s in queues}
    # Fractional credit after ``lane`` equal lanes, as one long run would carry it.
    credit = {s: (lane * length * share[s]) % 1 for s in queues}
    place = {s: [0, 0] for s in queues}
    active = [s for s in queues if queues[s]]
    sequence = offset = 0
    size = length
    while left:
        if not offset:
            size = length if left >= length else 1 << (left.bit_length() - 1)
        source = max(active, key=credit.__getitem__)
        document, start = place[source]
        take = min(quantum, queues[source][document] - start, size - offset)
        yield source, document, start, take, sequence, offset
        for s in active:
            credit[s] += take * share[s]
        credit[source] -= take
        left -= take
        place[source] = [document, start + take]
        if start + take == queues[source][document]:
            place[source] = [document + 1, 0]
            if document + 1 == len(queues[source]):
                active.remove(source)
        offset += take
        if offset == size:
            sequence, offset = sequence + 1, 0


def _pack_lane(tokenizer_path: str, length: int, quantum: int, weights: dict[str, float] | None):
    def pack(lane: pa.Table) -> pa.Table:
        encode = load(tokenizer_path)
        number = lane.column("lane")[0].as_py()
        lane = lane.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        documents: dict[str, list[tuple]] = defaultdict(list)
        for doc_id, source, text in zip(*(lane.column(c).to_pylist() for c in ("doc_id", "source", "text"))):
            documents[source or ""].append((doc_id, encode(text) + bytes(4)))
        queues = {s: [len(ids) // 4 for _, ids in rows] for s, rows in sorted(documents.items())}
        given = {s: (weights or {}).get(s, 0.0) if weights else float(sum(q)) for s, q in queues.items()}
        out: list[tuple] = []
        for source, document, start, size, sequence, offset in fill(queues, given, length, quantum, number):
            last = out[-1] if out else None
            if last and last[:4] == (source, document, sequence, start - last[5]):
                out[-1] = (*last[:3], last[3], last[4], last[5] + size)
            else:
                out.append((source, document, sequence, start, offset, size))
        rows = []
        for source, document, sequence, start, offset, size in out:
            doc_id, ids = documents[source][document]
            rows.append((doc_id, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), len(ids) // 4,
                         number << 32 | sequence, offset, source))
        kinds = [pa.int64()] * 7 + [pa.string()]
        names = [part.split()[0] for part in PIECES.split(", ")]
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, quantum: int = 256,
                   weights: dict[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``length`` tokens.

    ``weights`` are the wanted token shares by source; by default each source
    keeps its share of the corpus.  Every token is placed exactly once: when
    sources run out, the others fill the rest.  Each document ends with id 0.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, ids_crc32, doc_tokens, sequence_id, offset and source.  NULL
    and empty texts are the end id alone; a NULL source is the source ''.
    """
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.lit(""))
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lanes = max(1, size // LANE_BYTES)
    # A lane is a random share of every source, so a large source is spread.
    dealt = rows.withColumn("lane", F.pmod(F.xxhash64("doc_id", "text"), F.lit(lanes)))
    return dealt.groupBy("lane").applyInArrow(_pack_lane(tokenizer_path, length, quantum, weights), PIECES)
