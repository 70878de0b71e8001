"""Quality rules for documents: an ordered list of readable conditions.

Text statistics are computed by Spark expressions.  The rules are learned
from labelled statistics by sequential covering: a rule grows one threshold
condition at a time on one part of the rows, is pruned on another part, and
the rows it covers are set aside before the next rule is grown.  The finished
list becomes one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailake.llm.columns import SPACES

SYMBOLS = "#*$%&|<>"
#: What the rules may test, computed from the statistics.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}
#: Labelled rows that a list is learned from, at most about so many.
MOST_LABELS = 20_000


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.limit!r}D"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Window hashes are packed with their positions into sorted longs, so equal
    windows are neighbours.  A position takes as many bits as the text needs.
    """
    def shift(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def count(s: Column) -> Column:
        w, bits = s["w"], s["bits"]
        packed = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: shift(
            "shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))

        def places(p: Column) -> Column:
            again = F.filter(p, lambda x, i: F.coalesce(
                (shift("shiftright", x, bits) == shift("shiftright", F.get(p, i - 1), bits)), F.lit(False))
                | F.coalesce(shift("shiftright", x, bits) == shift("shiftright", F.get(p, i + 1), bits), F.lit(False)))
            mask = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))

        def covered(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return _let(_let(F.sort_array(packed), places), covered)

    return _let(F.struct(words.alias("w"), F.length(F.bin(F.size(words))).alias("bits")), count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text`` and drop the text.  NULL counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found twice or more), n_exclamations and n_lines (lines
    with a word).  Existing columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    solid = _without(text, SPACES)
    words = F.filter(F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    found = {
        "word_chars": F.length(solid),
        "n_symbols": F.length(text) - F.length(_without(text, SYMBOLS)),
        "n_exclamations": F.length(text) - F.length(_without(text, "!")),
        "of_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
        "of_words": _let(words, lambda x: F.struct(F.size(x).alias("n"), _repeated_words(x).alias("repeat"))),
    }
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_lines"]
    kept = [c for c in docs.columns if c != "text" and c not in names]
    made = docs.select(F.struct(*kept).alias("row"), F.struct(*[v.alias(k) for k, v in found.items()]).alias("s"))
    values = ["s.of_words.n", "s.word_chars", "s.n_symbols", "s.of_lines.dup", "s.of_words.repeat",
              "s.n_exclamations", "s.of_lines.n"]
    return made.select("row.*", *[F.col(v).cast("long").alias(n) for n, v in zip(names, values)])


def features(stats: DataFrame) -> DataFrame:
    """Add the shares that the rules test; a share of nothing is zero."""
    return stats.withColumns({name: F.when(F.col(part_of) > 0, F.col(part) / F.col(part_of)).otherwise(0.0)
                              for name, (part, part_of) in FEATURES.items()})


def _covers(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for c in rule:
        out &= (x[c.feature] >= c.limit) == c.above
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition of the highest information gain until none is left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while (bad & inside).any() and (~bad & inside).any():
        before = log2((bad & inside).sum() / inside.sum())
        best, gain = None, 0.0
        for name, values in x.items():
            here = values[inside]
            for limit in np.unique(np.quantile(here, np.linspace(0, 1, 65), method="nearest")):
                for above in (True, False):
                    hit = (here >= limit) == above
                    p, n = (bad[inside] & hit).sum(), (~bad[inside] & hit).sum()
                    if p and p * (log2(p / (p + n)) - before) > gain + 1e-9:
                        best, gain = Condition(name, above, float(limit)), p * (log2(p / (p + n)) - before)
        if best is None:
            break
        rule.append(best)
        inside &= (x[best.feature] >= best.limit) == best.above
    return rule


def _worth(rule: list[Condition], x: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covers(rule, x)
    p, n = (bad & hit).sum(), (~bad & hit).sum()
    return (p - n) / (p + n) if p + n else -1.0


def _part(x: dict[str, np.ndarray], bad: np.ndarray, chosen: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    return {k: v[chosen] for k, v in x.items()}, bad[chosen]


def learn_rules(rows: list[dict], least: int = 3, worth: float = 0.8) -> list[list[Condition]]:
    """Ordered rules that mark bad documents, from rows of features and ``bad``.

    Every third row prunes.  A rule needs ``least`` bad rows and a surplus of
    bad over good rows of at least ``worth`` of the rows it covers.  Without
    bad rows the list is empty.
    """
    bad = np.array([bool(r["bad"]) for r in rows], bool)
    x = {name: np.array([r[name] for r in rows], float) for name in FEATURES}
    prunes = np.arange(len(rows)) % 3 == 2
    rules: list[list[Condition]] = []
    left = np.ones(len(rows), bool)
    while (bad & left).sum() >= least:
        rule = _grow(*_part(x, bad, left & ~prunes))
        held = _part(x, bad, left & prunes)
        while len(rule) > 1 and _worth(rule[:-1], *held) >= _worth(rule, *held):
            rule = rule[:-1]
        hit = _covers(rule, x) & left
        if not rule or (bad & hit).sum() < least or _worth(rule, *_part(x, bad, left)) < worth:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def passes(rules: list[list[Condition]]) -> Column:
    """False where a rule of the list holds, else true."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(F.expr(" AND ".join(map(str, rule))), False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    The base check fails texts of under 50 words and those with over half of
    their words in repeated windows.  ``labels`` (doc_id, quality) teach the
    rules for the rest; of very many labels, a share chosen by hash is used so
    that about ``most_labels`` rows are collected.  NULL labels are ignored;
    without labels only the base check counts.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, most_labels / max(1, labelled.count()))
    sample = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = (features(text_statistics(known)).where(~base)
            .select(*FEATURES, (F.col("quality") == 0).alias("bad")).distinct().orderBy(*FEATURES, "bad").collect())
    # Sorted neighbours are alike, so every third row is a fair sample.
    rules = learn_rules([r.asDict() for r in rows])
    judged = features(text_statistics(docs))
    return (judged.withColumn("base_failed", base).withColumn("kept", ~base & passes(rules)))
