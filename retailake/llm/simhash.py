"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most four bits agree in at least
four of their eight bytes.  Twenty triples of byte positions are enough for
every four positions to contain one of them, so an inverted index on those
triples finds all such pairs.  Within an entry, equal bytes are tallied, pairs
that reach the guaranteed minimum are kept, and their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailake.llm.columns import add_columns
from retailake.llm.components import connected_components

#: Byte positions in three classes.  Triples within one class, or with two
#: positions in a class and one in the next, meet every set of four positions.
CLASSES = ((0, 1, 2), (3, 4, 5), (6, 7))
#: Most fingerprints compared with each other in one group; larger index
#: entries are dealt into blocks, and every two blocks meet in a group.
BLOCK = 2048


def _triples() -> list[tuple[int, ...]]:
    found = []
    for here, after in zip(CLASSES, CLASSES[1:] + CLASSES[:1]):
        found += combinations(here, 3)
        found += [(*two, one) for two in combinations(here, 2) for one in after]
    return found


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], 42)
                       for a, b in zip(starts, starts[size:])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a signed long."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return [pa.array(found.view(np.int64))]
    return add_columns(docs, "text", {name: "long"}, compute)


def _link_groups(max_bits: int):
    def join(rows: pa.Table) -> pa.RecordBatch:
        """Links that span the components within each group of rows."""
        group = np.unique(np.column_stack([rows.column(c).to_numpy() for c in ("slot", "bytes", "low", "high")]),
                          axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(group, kind="stable")
        group, value = group[order], rows.column("node").to_numpy()[order]
        parts = value.view(np.uint8).reshape(-1, 8)
        root = np.arange(len(value))
        links = []
        here = np.arange(len(value))
        step = 0
        while True:
            step += 1
            here = here[here + step < len(group)]
            here = here[group[here] == group[here + step]]
            if not len(here):
                break
            there = here + step
            open_ = root[here] != root[there]
            a, b = here[open_], there[open_]
            enough = (parts[a] == parts[b]).sum(axis=1) >= 8 - max_bits
            a, b = a[enough], b[enough]
            near = np.bitwise_count(value[a].view(np.uint64) ^ value[b].view(np.uint64)) <= max_bits
            for x, y in zip(a[near].tolist(), b[near].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    links.append((x, y))
            while (root[root] != root).any():
                root = root[root]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(value[found[:, 0]]), pa.array(value[found[:, 1]])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Sorted input: only the last group of a batch may go on.
            if not len(batch):
                continue
            names = ("slot", "bytes", "low", "high")
            same = np.ones(len(batch), bool)
            for name in names:
                column = batch.column(batch.schema.get_field_index(name)).to_numpy()
                same &= column == column[-1]
            cut = int(np.argmax(same))
            held.append(batch.slice(0, cut))
            if cut:
                yield join(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield join(pa.Table.from_batches(held))
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct longs in ``node``.  The links span the same
    components as all near pairs would, without listing every pair of a group.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs of at most four differing bits")

    def octet(i: int) -> Column:
        return F.shiftrightunsigned("node", 8 * i).bitwiseAND(F.lit(255))

    entries = [F.struct(F.lit(k).alias("slot"),
                        sum((octet(i) * 256**j for j, i in enumerate(triple)), F.lit(0).cast("long")).alias("bytes"))
               for k, triple in enumerate(_triples())]
    index = prints.select("node", F.explode(F.array(*entries)).alias("entry")).select("node", "entry.*")
    shared = index.groupBy("slot", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    groups = (index.join(shared, ["slot", "bytes"]).withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.col("slot").cast("long").alias("slot"), "bytes", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "node"))
    keys = ["slot", "bytes", "low", "high"]
    return (groups.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_link_groups(max_bits), "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Rows of ``docs`` without text, as ``row``, with fingerprint and component."""
    kept = [c for c in docs.columns if c != "text"]
    marked = with_fingerprint(docs.select(F.struct(*kept).alias("row"), "text"), shingle_words, "node").drop("text")
    # The fingerprints cost most and are used three times.
    marked = marked.checkpoint()
    prints = marked.groupBy("node").agg(F.min("row.doc_id").alias("first"))
    groups = connected_components(fingerprint_links(prints.select("node"), max_bits))
    labelled = (prints.join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(lowest, "component").select("node", "component", "component_id"), "node")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Give every document ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that a chain of links
    reaches.  A text of fewer words than a shingle is one shingle; NULL and
    wordless texts have fingerprint zero and are linked like any other.  A
    NULL ``doc_id`` takes part but names a component only if all its members
    are NULL.  The other columns of ``docs`` but ``text`` are kept; those of
    the two new names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("fingerprint", "component_id")]
    return (_grouped(docs.select(*kept), shingle_words, max_bits)
            .select("row.*", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest id.

    Documents without a near copy always stay, with all their columns.  If
    several rows of a group share the smallest id, one of them stays.
    """
    key = F.struct(F.xxhash64("doc_id", "text").alias("a"),
                   F.xxhash64(F.lit("salt"), "text", "doc_id").alias("b"))
    groups = _grouped(docs.select("doc_id", "text", key.alias("key")), shingle_words, max_bits)
    winners = (groups.groupBy("component")
               .agg(F.min(F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row.key")).alias("best"))
               .select("best.key.a", "best.key.b"))
    kept = (docs.select(F.struct(*docs.columns).alias("row"), key["a"].alias("a"), key["b"].alias("b"))
            .join(winners, ["a", "b"], "left_semi"))
    # Rows equal in id and text share a key; the join has brought them together.
    first = F.row_number().over(Window.partitionBy("a", "b").orderBy("a"))
    return kept.withColumn("place", first).where("place = 1").select("row.*")
