"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their character shingles: the ten characters from every
position.  Signatures use fewer of them: those from each word's start and, in
long words and text without spaces, from every position after the tenth
character.  Equal lines merge in the one shuffle that moves line texts; the
shingle hashes of a line are exploded and aggregated behind it, which yields
the MinHash values in compiled code.  Bands of three values form buckets.  Each
line of a bucket is compared with the bucket's head, which joins most near
copies without expanding large groups into all their pairs.  In buckets that
then still hold several components, every two lines of different components are
compared.  A parity sketch of the shingle sets tells first which of these pairs
can't be similar, so only the others need their texts.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailake.llm.columns import SPACES
from retailake.llm.components import connected_components

SHINGLE_CHARS = 10
BANDS = 6
ROWS_PER_BAND = 3
SKETCH_LONGS = 16


def _row_key() -> dict[str, Column]:
    """128 bits that name a document: equal rows share their result."""
    return {"a": F.xxhash64("doc_id", "text"), "b": F.xxhash64(F.lit("salt"), "text", "doc_id")}


def _lines(docs: DataFrame) -> DataFrame:
    keys = _row_key()
    rows = docs.select("doc_id", keys["a"].alias("a"), keys["b"].alias("b"),
                       F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.btrim("line", F.lit(SPACES))
    return (rows.withColumn("line", line).where("line <> ''")
            .withColumn("node", F.xxhash64("line")))


def _signature_shingles(line: Column) -> Column:
    # Each match begins where the last one ended: the first skips the start of a
    # word, up to ten characters, and those after it one character each.
    pattern = rf"(?s)\s*+(?=(.{{1,{SHINGLE_CHARS}}}))(?:(?<!\S)\S{{1,{SHINGLE_CHARS}}}+|\S)"
    return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))


def _shingles(line: Column) -> Column:
    """The characters from every position; a shorter line is its own shingle."""
    pattern = rf"(?s)(?=(.{{{SHINGLE_CHARS}}}|^.{{1,{SHINGLE_CHARS - 1}}}\z))"
    return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))


def _candidates(lines: DataFrame) -> DataFrame:
    """Lines that share a bucket: (node, line, buckets), a bucket being (band, head).

    Spark shuffles the distinct lines once: by ``node``, for the signatures,
    and reads the same shuffle again for the texts of the lines found.
    """
    distinct = lines.groupBy("node").agg(F.first("line").alias("line"))
    random = Random(BANDS)
    value = F.hash("shingle")
    orders = [[value.bitwiseXOR(F.lit(random.getrandbits(31))) for _ in range(ROWS_PER_BAND)]
              for _ in range(BANDS)]
    signature = (distinct.select("node", F.explode(_signature_shingles(F.col("line"))).alias("shingle"))
                 .groupBy("node")
                 .agg(*[F.min(order).alias(f"m{i}_{j}") for i, band in enumerate(orders)
                        for j, order in enumerate(band)]))
    # 48 bits name a bucket: shorter rows to shuffle, and lines that share one by
    # chance fail the comparison.
    bands = [F.shiftrightunsigned(F.xxhash64(F.lit(i), *[f"m{i}_{j}" for j in range(ROWS_PER_BAND)]), 16)
             for i in range(BANDS)]
    # A shuffle of its own keeps Spark from computing the signatures once for
    # the heads and once for the members.
    entries = (signature.select("node", F.array(*bands).alias("bands")).repartition(F.xxhash64("node"))
               .select("node", F.explode("bands").alias("band")))
    # The head is the line whose hash is smallest under a mask of the band's
    # own, so a line meets different heads in different bands.
    mask = F.shiftleft("band", 16)
    shared = (entries.groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                          F.min(F.col("node").bitwiseXOR(mask)).alias("head"))
              .where("n > 1").select("band", F.col("head").bitwiseXOR(mask).alias("head")))
    buckets = entries.join(shared, "band").groupBy("node").agg(F.collect_list(F.struct("band", "head")).alias("buckets"))
    return distinct.join(buckets, "node").select("node", "line", "buckets")


def _grams(line: Column) -> Column:
    return F.transform(_shingles(line), lambda s: F.hash(s))


def _sketches(lines: DataFrame) -> DataFrame:
    """Size and parity sketch of each line's shingle set: (node, n, sketch).

    Each shingle flips one bit.  The bits in which two sketches differ come
    from shingles that only one of the lines has, so there are at least as many
    such shingles as differing bits.
    """
    gram = F.col("gram")
    bit = F.expr("shiftleft(1L, shiftrightunsigned(gram, 8) & 63)")
    parts = [F.bit_xor(F.when(F.pmod(gram, F.lit(SKETCH_LONGS)) == i, bit).otherwise(F.lit(0).cast("long")))
             for i in range(SKETCH_LONGS)]
    return (lines.select("node", F.explode(F.array_distinct(_grams(F.col("line")))).alias("gram"))
            .groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.array(*parts).alias("sketch")))


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether the sizes and sketches of ``x`` and ``y`` leave room for the similarity; true for all similar pairs."""
    sizes = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
                 for i in range(SKETCH_LONGS)), F.lit(0))
    return ((F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-6)
            & (apart * (1 + similarity) <= (1 - similarity) * (sizes[0] + sizes[1]) + 1e-6))


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs (a, b), those whose shingle sets reach the Jaccard similarity."""
    known = F.struct("line", "n", "sketch")
    left = lines.select(F.col("node").alias("a"), known.alias("x"))
    right = lines.select(F.col("node").alias("b"), known.alias("y"))
    both = F.size(F.array_intersect(_grams(F.col("x.line")), _grams(F.col("y.line"))))
    return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
            .join(left, "a").join(right, "b")
            .where(_may_be_similar("x", "y", similarity)
                   & (both * (1 + similarity) >= similarity * (F.col("x.n") + F.col("y.n")) - 1e-6))
            .select("a", "b"))


def _between_components(placed: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of one bucket but different components that may be similar.

    One line of such a pair lies outside the bucket's largest component, so
    these lines meet all lines of the bucket, and a large component is never
    paired with itself.
    """
    mixed = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                  F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("band", "largest"))
    members = (placed.join(mixed, "band").join(sketches, "node")
               .select("band", "largest", F.struct("node", "component", "n", "sketch").alias("x")))
    outside = members.where("x.component <> largest").select("band", F.col("x").alias("y"))
    new = (F.col("x.component") == F.col("largest")) | (F.col("x.component") < F.col("y.component"))
    return (members.join(outside, "band")
            .where((F.col("x.component") != F.col("y.component")) & new & _may_be_similar("x", "y", similarity))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def similar_lines(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Components (node, component) of the distinct lines that have a near copy."""
    found = _candidates(lines).checkpoint()
    sketches = _sketches(found).checkpoint()
    texts = found.select("node", "line").join(sketches, "node")
    buckets = found.select("node", F.explode("buckets").alias("bucket")).select("node", "bucket.*")
    near = _similar(buckets.select(F.col("node").alias("a"), F.col("head").alias("b")), texts, similarity)
    groups = connected_components(near).checkpoint()
    # Heads have been compared with every line of their buckets.
    placed = (buckets.where("node <> head").join(groups, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    missed = _similar(_between_components(placed, sketches, similarity), texts, similarity)
    # The components found so far stand for their links.
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missed))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places of the lines to remove from each document: (a, b, places).

    ``a`` and ``b`` name the document; see ``remove_repeated_lines``.
    """
    lines = _lines(docs)
    groups = similar_lines(lines, similarity)
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place", "a")
    counted = (lines.groupBy("node").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n"))
               .join(groups, "node", "left").where("n > 1 or component is not null")
               .withColumn("component", F.coalesce("component", "node")))
    first = counted.groupBy("component").agg(F.min("first").alias("kept"))
    kept = counted.select("node", "component").join(first, "component").select("node", "kept")
    return (lines.select("a", "b", "place", "node").join(kept, "node")
            .where("a <> kept.a or place <> kept.place")
            .groupBy("a", "b").agg(F.collect_set("place").alias("places")))


def line_report(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id, n_lines, n_removed and the numbers of the removed lines.

    Lines are numbered from 0.  NULL texts have no lines.
    """
    keys = _row_key()
    rows = docs.select("doc_id", keys["a"].alias("a"), keys["b"].alias("b"),
                       F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    places = F.sort_array(F.coalesce("places", F.array().cast("array<int>")))
    return (rows.join(repeated_lines(docs, similarity), ["a", "b"], "left")
            .select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"),
                    F.size(places).cast("long").alias("n_removed"), places.alias("removed_lines")))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one line of each group of equal or similar lines in the corpus.

    Lines are split at line feeds and compared without surrounding white
    space.  Two lines are similar if the Jaccard similarity of their shingle
    sets is at least ``similarity``; groups are closed over chains of similar
    lines.  The line of the smallest ``doc_id`` stays, then the earlier one.

    Returns the columns of ``docs`` with the other lines cut from ``text``.
    Blank lines stay.  NULL and empty texts stay as they are; rows equal in
    ``doc_id`` and ``text`` are one document and lose the same lines; a NULL
    ``doc_id`` ranks last; an empty table gives an empty result.
    """
    keys = _row_key()
    rows = docs.select(F.struct(*docs.columns).alias("row"), keys["a"].alias("a"), keys["b"].alias("b"))
    joined = rows.join(repeated_lines(docs, similarity), ["a", "b"], "left")
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    # The array of lines is bound to a lambda variable, so it is split once.
    text = F.element_at(F.transform(F.array(lines), lambda all_: F.array_join(
        F.transform(left, lambda i: F.get(all_, i)), "\n")), 1)
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(text)
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
