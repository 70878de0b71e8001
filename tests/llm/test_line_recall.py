"""Similar lines found, against all pairs, on lines made up for the test."""

from itertools import combinations
from random import Random

from retailake.llm import lines


def shingles(line):
    return {line[i:i + 10] for i in range(max(len(line) - 9, 1))}


def test_nine_of_ten_similar_pairs_are_joined(spark):
    random = Random(5)

    def word():
        return "".join(random.choices("abcdefghijklmnopqrst", k=random.randint(2, 9)))
    texts = []
    for _ in range(150):
        words = [word() for _ in range(random.randint(12, 60))]
        for _ in range(4):
            edited = list(words)
            for _ in range(random.randint(0, 1 + len(words) // 20)):
                edited[random.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    texts = list(dict.fromkeys(texts))
    sets = [shingles(t) for t in texts]
    similar = [(i, j) for i, j in combinations(range(len(texts)), 2)
               if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    found = {r.node: r.component for r in lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "node long, line string")).collect()}
    joined = [(i, j) for i, j in similar if i in found and found[i] == found.get(j)]
    assert len(similar) > 200 and len(joined) >= 0.9 * len(similar)
    # No line is in a component without a line that it resembles.
    partners = {i for pair in similar for i in pair}
    assert set(found) <= partners


def test_long_lines_that_differ_are_told_apart_without_their_texts(spark):
    random = Random(7)
    # Random letters made up for the test: no two of these lines have a shingle in common.
    texts = ["".join(random.choices("abcdefghijklmnopqrst", k=length)) for length in (1500, 1500, 1000)]
    made = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    placed = made.selectExpr("1L AS band", "node", "node AS component")
    assert lines._between_components(placed, lines._sketches(made), 0.8).collect() == []


def test_lines_meet_the_head_of_their_bucket_once(spark, monkeypatch):
    # Two copies of one line with edits, made up for the test: just too different to be similar.
    words = ["".join(Random(i).choices("abcdefghijklmnopqrst", k=6)) for i in range(66)]
    texts = [" ".join(words[:at] + words[60 + at // 10:63 + at // 10] + words[at + 3:60]) for at in (10, 30)]
    compared, similar = [], lines._similar
    monkeypatch.setattr(lines, "_similar", lambda pairs, *args: compared.append(pairs.where("a <> b").count()) or similar(pairs, *args))
    assert lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "node long, line string"), 0.76).collect() == []
    assert compared[0] > 0 and compared[1] == 0
