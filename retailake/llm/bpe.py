"""Byte-level BPE by a sentencepiece model made from a list of ranks.

The vocabulary file lists byte strings with their merge ranks.  Each becomes
a piece in which every byte stands as one printable character, with the
negative rank as its score, so the best-scored merge is the lowest-ranked one.
The model normalises nothing; pre-tokens are cut before it sees them.
"""

from __future__ import annotations

import base64
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from retailake.llm.columns import add_columns
from retailake.llm.pretokens import PretokenEncoder, id_lists

#: One character for each byte, none of them white space or a control.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
UNKNOWN = "<unknown>"


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a vocabulary file in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def as_chars(piece: bytes) -> str:
    return "".join(map(BYTE_CHARS.__getitem__, piece))


def serialise_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece model (protocol buffer) whose ids are the ranks."""
    # Fields of a piece: 1 text, 2 score, 3 type (1 normal, 2 unknown).
    out = [_block(1, _block(1, as_chars(p).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, 1))
           for rank, p in enumerate(pieces)]
    out.append(_block(1, _block(1, UNKNOWN.encode()) + b"\x15" + struct.pack("<f", 0) + _number(3, 2)))
    # Trainer settings: 3 model type (2 BPE), 4 size, 40-43 ids of unknown,
    # begin, end and padding (2**64 - 1 is -1: none), 45 text of unknown.
    none = 2**64 - 1
    out.append(_block(2, _number(3, 2) + _number(4, len(pieces) + 1) + _number(40, len(pieces))
                      + _number(41, none) + _number(42, none) + _number(43, none) + _block(45, UNKNOWN.encode())))
    # Normaliser: 1 name; 3 dummy prefix, 4 remove and 5 escape white space off.
    out.append(_block(3, _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)))
    return b"".join(out)


@lru_cache(maxsize=2)
def load(path: str) -> tuple[PretokenEncoder, list[bytes], pa.Array]:
    """Encoder and pieces (also in Arrow) of a vocabulary file, once per worker process."""
    pieces = read_ranks(path)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(pieces))

    def encode_many(parts: list[str]) -> list[bytes]:
        found = model.encode([as_chars(p.encode()) for p in parts], num_threads=1)
        return [array("i", ids).tobytes() for ids in found]

    return PretokenEncoder(encode_many), pieces, pa.array(pieces, pa.large_binary())


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``, without special tokens.

    NULL and empty texts have no ids.  An existing column ``ids`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = load(ranks_path)[0]
        return [id_lists([encoder.ids(t.as_py()) for t in texts])]
    return add_columns(docs, "text", {"ids": "array<int>"}, compute)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` stand for; NULL gives none."""
    def compute(ids: pa.Array) -> list[pa.Array]:
        # The bytes of all ids lie one after the other; a text ends where its last id does.
        found = load(ranks_path)[2].take(ids.flatten())
        ids_before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))]).astype(np.int64)
        ends = np.frombuffer(found.buffers()[1], np.int64)[ids_before] if len(found) else ids_before
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])
        return [texts.cast(pa.binary())]
    return add_columns(tokens, "ids", {"decoded": "binary"}, compute)
