"""Toxic documents by a learned lexicon that also catches misspelled terms.

Terms are words, and beginnings that a family of words shares, which occur in
toxic documents almost alone.  They form a trie.  A Levenshtein automaton of
one edit walks the trie along each word of a text; its states are built as
they are met and kept.  Each hit is scored within its window of neighbouring
words: by an exact or misspelled term, by further hits nearby, and by signs
that the words are quoted.  How toxic each such case is comes from the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailake.llm.columns import add_columns

#: Labelled documents that the lexicon is learned from, at most about so many.
MOST_LABELS = 20_000
#: Words on either side in which a hit looks for quotation and for other hits.
WINDOW = 6
NEARBY = 25
#: Least share of a term's uses that lie in toxic documents.
LEAST_SHARE = 0.85
#: Shortest term that may be misspelled, and the lengths of word beginnings.
LEAST_FUZZY = 5
STEMS = range(4, 9)
#: Signs of quotation near a hit.
REPORTED = frozenset("said says called wrote quoted quote quotes reported word term".split())
MARKS = "\"“”«»„"
_TOKEN = re.compile(rf"\w+|[{MARKS}]")
#: Kinds of hits by strength, and the toxic and clean documents assumed for
#: each before any is seen, plain and quoted.
KINDS = ("none", "misspelled", "family", "word")
PRIOR = {"word": ((4, 0.5), (1, 1)), "family": ((2, 1), (1, 1)), "misspelled": ((1, 1.5), (0.5, 2))}
NONE = "none"


@dataclass
class Lexicon:
    """Trie of terms with the automaton's states and the score of each case."""

    words: list[str]
    stems: list[str]
    scores: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._trie: list[dict[str, int]] = [{}]
        self._ends: set[int] = set()
        self._stems: set[int] = set()
        self._fuzzy: set[int] = set()
        for terms, ends in ((self.words, self._ends), (self.stems, self._stems)):
            for term in terms:
                node = 0
                for c in term:
                    if c not in self._trie[node]:
                        self._trie[node][c] = len(self._trie)
                        self._trie.append({})
                    node = self._trie[node][c]
                ends.add(node)
                if ends is self._ends and len(term) >= LEAST_FUZZY:
                    self._fuzzy.add(node)
        self._letters = {c for node in self._trie for c in node}
        self._start = self._closure({(0, 0)})
        self._steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closure(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out one letter of a term."""
        return frozenset(states | {(n, 1) for node, edits in states if not edits for n in self._trie[node].values()})

    def _step(self, states: frozenset, c: str) -> frozenset:
        out: set[tuple[int, int]] = set()
        for node, edits in states:
            after = self._trie[node]
            if c in after:
                out.add((after[c], edits))
            if not edits:
                out.add((node, 1))  # a letter too many
                out.update((n, 1) for n in after.values())  # a wrong letter
        return self._closure(out)

    def match(self, word: str) -> int:
        """Strength of the hit: an index of ``KINDS``."""
        states = self._start
        for c in word:
            key = (states, c if c in self._letters else "")
            if (after := self._steps.get(key)) is None:
                after = self._steps[key] = self._step(*key)
            states = after
            if not states:
                return 0
            if self._stems and any(not e and n in self._stems for n, e in states):
                return 2
        if any(not e and n in self._ends for n, e in states):
            return 3
        return int(any(n in self._fuzzy for n, _ in states))

    def case(self, text: str | None) -> str:
        """The most telling window of a text, as a key of ``scores``."""
        lowered = (text or "").lower()
        found = {w: kind for w in set(re.findall(r"\w+", lowered)) if (kind := self.match(w))}
        if not found:
            return NONE
        tokens = _TOKEN.findall(lowered)
        at = [i for i, t in enumerate(tokens) if t in found]
        best = None
        for k, i in enumerate(at):
            near = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
            quoted = any(t in MARKS for t in near[0]) and any(t in MARKS for t in near[1]) or bool(REPORTED & {*near[0]})
            several = k > 0 and i - at[k - 1] <= NEARBY or k + 1 < len(at) and at[k + 1] - i <= NEARBY
            rank = (found[tokens[i]], not quoted, several)
            best = max(best or rank, rank)
        return case_name(KINDS[best[0]], not best[1], best[2])


def case_name(kind: str, quoted: bool, several: bool) -> str:
    return f"{kind}{' quoted' * quoted}{' several' * several}"


def _observations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a document once, with its two neighbours."""
    for batch in batches:
        words, near, toxic = [], [], []
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tokens = ["", *re.findall(r"\w+", (text or "").lower()), ""]
            seen = {w: f"{a} {b}" for a, w, b in zip(tokens, tokens[1:], tokens[2:])}
            words += seen
            near += seen.values()
            toxic += [label] * len(seen)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()),
                                          pa.array(toxic, pa.int32())], names=["word", "near", "toxic"])


def _telling(rows: list, base: float, tried: int) -> dict[str, int]:
    """Terms whose toxic share is high beyond chance, with their toxic uses.

    With ``tried`` terms tested, a term that ignores toxicity passes with a
    chance of about one in ``10 * tried``.
    """
    found = {}
    for r in rows:
        n = r.bad + r.good
        share = r.bad / n
        surprise = n * (share * log(share / base) + ((1 - share) * log((1 - share) / (1 - base)) if share < 1 else 0))
        if share >= LEAST_SHARE and surprise >= log(10 * tried):
            found[r.term] = r.bad
    return found


def _choose(sure: dict[str, int]) -> list[str]:
    """Of nested beginnings, the longest that keeps nearly all the evidence."""
    longer = {}
    for term, bad in sure.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), bad)
    chosen: list[str] = []
    for term in sorted(sure, key=len):
        if longer.get(term, 0) < 0.9 * sure[term] and not any(term.startswith(c) for c in chosen):
            chosen.append(term)
    return chosen


def learn(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS, least: int = 4) -> Lexicon:
    """Learn a lexicon and its scores from ``labels`` (doc_id, toxic).

    A word counts once for each pair of neighbours it is seen with, so copies
    of a document are no extra evidence.  Of very many labels, a share chosen
    by hash is used so that about ``most_labels`` documents are read.  NULL
    labels are ignored; without toxic labels the lexicon is empty.
    """
    labelled = labels.where("doc_id is not null and toxic is not null")
    share = min(1.0, most_labels / max(1, labelled.count()))
    sample = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    seen = (known.mapInArrow(_observations, "word string, near string, toxic int")
            .groupBy(F.col("word"), F.xxhash64("near").alias("near")).agg(F.avg("toxic").alias("toxic"))
            .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).checkpoint())
    often = F.col("bad") + F.col("good") >= least
    total = seen.agg(F.sum("bad").alias("bad"), F.sum(F.col("bad") + F.col("good")).alias("all"),
                     F.count_if(often).alias("words")).first()
    if not total.bad:
        return Lexicon([], [], {NONE: 0.0})
    base = min(total.bad / total["all"], 0.5)
    # The sample bounds how many terms can have enough evidence.
    candidate = often & (F.col("bad") >= LEAST_SHARE * (F.col("bad") + F.col("good")))
    words = _telling(seen.where(candidate).withColumnRenamed("word", "term").collect(), base, total.words)
    starts = F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEMS]))
    families = (seen.where(F.length("word") >= STEMS[0]).withColumn("term", F.explode(starts)).groupBy("term")
                .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("words"))
                .where((F.col("words") >= 4) & candidate).collect())
    stems = _choose(_telling(families, base, total.words * len(STEMS)))
    # Words that a stem covers stay listed: stems match exactly, only words match when misspelled.
    lexicon = Lexicon(sorted(words), stems)
    cases = (with_case(known, lexicon).groupBy("case")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect())
    counts = {r["case"]: (r.bad, r.good) for r in cases}
    scores = {}
    for kind, priors in PRIOR.items():
        for quoted, (bad, good) in enumerate(priors):
            for several in (False, True):
                name = case_name(kind, bool(quoted), several)
                b, g = counts.get(name, (0, 0))
                scores[name] = (b + bad + several) / (b + bad + several + g + good)
    b, g = counts.get(NONE, (0, 0))
    scores[NONE] = (b + 0.1) / (b + g + 2)
    lexicon.scores = scores
    return lexicon


def with_case(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``case``, the most telling window of ``text``; NULL texts have none."""
    words, stems = lexicon.words, lexicon.stems

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = _compiled(tuple(words), tuple(stems))
        return [pa.array([own.case(t.as_py()) for t in texts], pa.string())]
    return add_columns(docs, "text", {"case": "string"}, compute)


_KEPT: dict[tuple, Lexicon] = {}


def _compiled(words: tuple[str, ...], stems: tuple[str, ...]) -> Lexicon:
    """The automaton of a lexicon, built once per worker process."""
    if (words, stems) not in _KEPT:
        _KEPT.clear()
        _KEPT[words, stems] = Lexicon(list(words), list(stems))
    return _KEPT[words, stems]


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a document is toxic.

    NULL and empty texts get the score of texts without a hit.  The columns
    ``case`` and ``score`` are replaced if they exist.
    """
    pairs = [F.lit(x) for pair in lexicon.scores.items() for x in pair]
    return with_case(docs, lexicon).withColumn("score", F.create_map(*pairs)[F.col("case")])
