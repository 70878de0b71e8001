"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted; the edits with the least total cost
are found by a Viterbi search over the few states in which a conversation can
be.

Long conversations are cut into pieces that are searched in parallel.  Each
piece starts from guessed costs of what comes after it.  Passes then put the
right costs of the following piece in and search again, only as far back as
the new costs differ from the old ones by more than a constant.  Once no piece
changes, the costs fit together, and edits are read off from the first turn to
the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retailake.llm.columns import SPACES
from retailake.session import run_folder

#: Costs of the edits; a cut-off turn that stays costs more.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: A piece also ends after so many characters.
PIECE_CHARS = 1 << 24

# States: 0 nothing yet, 1 after the system's turn, 2 after the user's, 3 after the assistant's.
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
_LEGAL = {"su", "ua", "au"}
# Cost of ending in each state, and the costs guessed for the turns after a piece.
_END, _GUESS = (0, 6, 3, 0), (0, 0, 0, 0)

_PIECE = "piece long, open boolean, turns array<long>, roles array<string>, texts array<string>"
_REPAIR = ("struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, "
           "first_turn: bigint, last_turn: bigint, n_turns: bigint, edges: string, "
           "repaired: array<struct<role: string, text: string>>>")
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = "gaps long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", audit string, repaired_sha256 string"


def _schemas(conv_id: T.StructField, ddl: str) -> tuple[T.StructType, pa.Schema]:
    """Spark's and Arrow's schema of a conversation id and further columns."""
    schema = T.StructType([conv_id, *T.StructType.fromDDL(ddl).fields])
    return schema, to_arrow_schema(schema)


# -- Search ---------------------------------------------------------------------

def _edits(code: str, after: tuple) -> list[list[tuple[int, str, int]]]:
    """Per state: (cost up to the end, edit, next state) of the edits of one turn."""
    extra = CUT_OFF if code.isupper() else 0
    options = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if code not in "bd":
            found.append((RENAME + extra + after[_NEXT[state]], "R", _NEXT[state]))
            kept = _KEPT.get((code.lower(), state))
            if kept:
                found.append((extra + after[kept], "K", kept))
        options.append(found)
    return options


@lru_cache(maxsize=None)
def _before(code: str, after: tuple) -> tuple:
    """Costs from before a turn up to the end, less a constant, from those after it."""
    best = [min(found)[0] for found in _edits(code, after)]
    for state in (2, 3, 0, 1):
        best[state] = min(best[state], INSERT + best[_NEXT[state]])
    return tuple(cost - min(best) for cost in best)


@lru_cache(maxsize=None)
def _choice(code: str, after: tuple, state: int) -> tuple[str, int]:
    """The best edit before or of a turn, first in the alphabet among equals, and the next state."""
    options = _edits(code, after)
    best = [min(found)[0] for found in options]
    for each in (2, 3, 0, 1):
        best[each] = min(best[each], INSERT + best[_NEXT[each]])
    found = options[state] + [(INSERT + best[_NEXT[state]], "I", _NEXT[state])]
    return min((edit, to) for cost, edit, to in found if cost == best[state])


def search(codes: str, after: tuple, old: bytes = b"") -> bytes:
    """Costs before each turn and after the last, four bytes each, from the end to the start.

    With the ``old`` costs of an earlier search, stops where both agree.
    """
    costs = [bytes(after)]
    for i in range(len(codes) - 1, -1, -1):
        after = _before(codes[i], after)
        costs.append(bytes(after))
        if old[4 * i:4 * i + 4] == costs[-1]:
            return old[:4 * i] + b"".join(reversed(costs))
    return b"".join(reversed(costs))


def _trace(codes: str, costs: bytes, state: int) -> Iterator[tuple[int, str, int]]:
    """(turn, edit, new state) of the cheapest edits from a state on."""
    for i, code in enumerate(codes):
        after, edit = tuple(costs[4 * i + 4:4 * i + 8]), "I"
        while edit == "I":
            edit, state = _choice(code, after, state)
            yield i, edit, state


def _digests(roles: list[str], texts: list[str]) -> list[bytes]:
    return [hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest() for role, text in zip(roles, texts)]


def _codes(roles: list[str], texts: list[str], seen: set[bytes]) -> str:
    """One letter per turn: b blank, d repeated, else its role, in capitals if cut off."""
    codes = []
    for role, text, digest in zip(roles, texts, _digests(roles, texts)):
        end = text.rstrip(SPACES)[-1:]
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append("b" if not end else "d" if digest in seen else letter if end in ".!?" else letter.upper())
        seen.add(digest)
    return "".join(codes)


def _repair(turns: list, roles: list[str], texts: list[str], codes: str | None, costs: bytes | None,
            state: int | None, last: bool | None) -> dict:
    """Repair one piece; without costs it is a whole conversation."""
    codes = codes or _codes(roles, texts, set())
    costs, state, last = bytes(costs or search(codes, _END)), state or 0, last is not False
    audit, repaired, cost = [], [], 0
    for i, edit, state in _trace(codes, costs, state):
        audit.append(edit)
        cost += {"D": DELETE, "I": INSERT, "R": RENAME, "K": 0}[edit]
        if edit in "KR":
            cost += CUT_OFF if codes[i].isupper() else 0
            repaired.append({"role": roles[i] if edit == "K" else _ROLE[state], "text": texts[i]})
        elif edit == "I":
            repaired.append({"role": _ROLE[state], "text": ""})
    while last and _END[state]:
        state = _NEXT[state]
        audit.append("I")
        cost += INSERT
        repaired.append({"role": _ROLE[state], "text": ""})
    known = [t for t in turns if t is not None]
    initials = [role[:1] or " " for role in roles]
    return {"blank": codes.count("b"), "duplicate": codes.count("d"), "truncated": sum(map(str.isupper, codes)),
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])), "cost": cost,
            "audit": "".join(audit), "first_turn": min(known, default=None), "last_turn": max(known, default=None),
            "n_turns": len(set(known)), "edges": initials[0] + initials[-1], "repaired": repaired}


# -- Pieces ---------------------------------------------------------------------

def _pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema, piece_turns: int) -> Iterator[pa.RecordBatch]:
    """Gather the sorted turns of a partition into pieces.

    A piece is open if its conversation may have others: in this partition, or
    at an end of the partition, in the neighbouring one.
    """
    number = TaskContext.get().partitionId() << 32
    held: dict | None = None
    chars = 0
    for batch in batches:
        done = []
        for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            new = held is None or held["conv_id"] != conv
            if new or len(held["turns"]) >= piece_turns or chars >= PIECE_CHARS:
                if held is not None:
                    held["open"] = held["open"] or not new
                    done.append(held)
                held = {"conv_id": conv, "piece": number, "open": held is None or not new,
                        "turns": [], "roles": [], "texts": []}
                number, chars = number + 1, 0
            held["turns"].append(turn)
            held["roles"].append(role or "")
            held["texts"].append(text or "")
            chars += len(text or "")
        yield pa.RecordBatch.from_pylist(done, schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([held | {"open": True}], schema)


def _pieces(rows: DataFrame, piece_turns: int) -> DataFrame:
    """Conversations in order of turn, role and text, cut into pieces and written."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    ordered = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema, arrow = _schemas(rows.schema["conv_id"], _PIECE)
    path = run_folder(rows.sparkSession, "conversation-pieces")
    ordered.mapInArrow(lambda batches: _pack(batches, arrow, piece_turns), schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _stitched(pieces: DataFrame) -> DataFrame:
    """Codes, right costs and first state of pieces whose conversation may have several."""
    digests = F.udf(lambda roles, texts: _digests(roles, texts), "array<binary>")
    codes = F.udf(lambda roles, texts, seen: _codes(roles, texts, set(map(bytes, seen or ()))), "string")
    # A turn counts as seen in every piece after the first that has it.
    seen = (pieces.select("conv_id", "piece", F.explode(digests("roles", "texts")).alias("digest"))
            .groupBy("conv_id", "digest").agg(F.array_sort(F.collect_set("piece")).alias("at")).where(F.size("at") > 1)
            .select("digest", F.explode(F.slice("at", F.lit(2), F.size("at"))).alias("piece"))
            .groupBy("piece").agg(F.collect_list("digest").alias("seen")))
    order = Window.partitionBy("conv_id").orderBy("piece")
    end, guess = F.lit(bytearray(_END)), F.lit(bytearray(_GUESS))
    first = F.udf(lambda c, after: search(c, tuple(after)), "binary")
    again = F.udf(lambda c, after, old: search(c, tuple(after), bytes(old)), "binary")
    state = (pieces.join(seen, "piece", "left").select("conv_id", "piece", codes("roles", "texts", "seen").alias("codes"))
             .withColumn("last", F.lead("piece").over(order).isNull())
             .withColumn("costs", first("codes", F.when(F.col("last"), end).otherwise(guess))).checkpoint())
    while True:
        after = F.when(F.col("last"), end).otherwise(F.lead(F.substring("costs", 1, 4)).over(order))
        checked = state.withColumn("after", after).withColumn("stale", F.col("after") != F.expr("right(costs, 4)"))
        if checked.where("stale").isEmpty():
            break
        state = (checked.withColumn("costs", F.when(F.col("stale"), again("codes", "after", "costs"))
                                    .otherwise(F.col("costs"))).drop("after", "stale").checkpoint())

    def leave(codes, costs):
        return [next((s for *_, s in reversed(list(_trace(codes, bytes(costs), state)))), state) for state in range(4)]

    def enter(steps):
        found, now = [], 0
        for step in steps:
            found.append({"piece": step["piece"], "state": now})
            now = step["leave"][now]
        return found

    entered = F.udf(enter, "array<struct<piece: long, state: int>>")
    states = (state.withColumn("leave", F.udf(leave, "array<int>")("codes", "costs")).groupBy("conv_id")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "leave"))).alias("steps"))
              .select(F.inline(entered("steps"))))
    return state.drop("conv_id").join(states, "piece")


def repair(rows: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """Repair the conversations in ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of turn (NULL first), role and text.  Returns
    pieces of conversations with their faults, the edits' initials (K keep, R
    new role, D delete, I insert), their cost and the repaired turns; a piece has
    at most ``piece_turns`` turns of the input.  Blank
    and repeated turns go, a NULL role or text counts as empty, rows with a
    NULL conv_id form one conversation, further columns are ignored, and an
    empty table gives no pieces.
    """
    pieces = _pieces(rows, piece_turns)
    found = pieces.where("open")
    found = found.join(_stitched(found), "piece")
    whole = pieces.where("not open").select("*", *[F.lit(None).cast(found.schema[c].dataType).alias(c)
                                                   for c in ("codes", "costs", "state", "last")])
    repaired = F.udf(lambda *piece: _repair(*piece), _REPAIR)
    return whole.unionByName(found).select(
        "conv_id", "piece", "open", repaired("turns", "roles", "texts", "codes", "costs", "state", "last").alias("r")
    ).select("conv_id", "piece", "open", "r.*")


def repaired_turns(pieces: DataFrame) -> DataFrame:
    """The turns of repaired conversations; ``piece`` and ``position`` give their order."""
    return pieces.select("conv_id", "piece", F.posexplode("repaired").alias("position", "turn")).select(
        "conv_id", "piece", "position", "turn.role", "turn.text")


def _merge(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Put sorted pieces of conversations together, one at a time."""
    held: dict | None = None

    def closed() -> dict:
        gaps = 0 if held["first"] is None else held["last"] - held["first"] + 1 - held["n_turns"]
        return held | {"gaps": gaps, "audit": "".join(held["audit"]), "repaired_sha256": held["text"].hexdigest()}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held is None or held["conv_id"] != row["conv_id"]:
                if held is not None:
                    done.append(closed())
                held = {"conv_id": row["conv_id"], "text": hashlib.sha256(), "empty": True, "edge": None, "audit": [],
                        "first": None, "last": None, "n_turns": 0,
                        **dict.fromkeys(_COUNTS, 0)}
            for name in _COUNTS:
                held[name] += row[name]
            held["illegal"] += held["edge"] is not None and held["edge"] + row["edges"][0] not in _LEGAL
            held["edge"] = row["edges"][1]
            held["audit"].append(row["audit"])
            if row["first_turn"] is not None:
                held["n_turns"] += row["n_turns"] - (held["last"] == row["first_turn"])
                held["first"] = row["first_turn"] if held["first"] is None else held["first"]
                held["last"] = row["last_turn"]
            for turn in row["repaired"]:
                held["text"].update(f"{'' if held['empty'] else chr(10)}{turn['role']}:{turn['text']}".encode())
                held["empty"] = False
        yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in done], schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([{name: closed()[name] for name in schema.names}], schema)


def conversation_report(pieces: DataFrame) -> DataFrame:
    """Faults, edits and digest of each repaired conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    do not follow each other, both before the repair.  ``repaired_sha256`` is
    the digest of the lines ``role:text``; a digest needs its whole text in
    order, so the pieces of one conversation pass through one task, one by one.
    """
    schema, arrow = _schemas(pieces.schema["conv_id"], _REPORT)
    several = pieces.where("open").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return (pieces.where("not open").mapInArrow(lambda b: _merge(b, arrow), schema)
            .unionByName(several.mapInArrow(lambda b: _merge(b, arrow), schema)))
