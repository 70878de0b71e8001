"""Periodic runs against a search over all periods, on texts made up for the tests."""

import random

import pytest

from retailake.llm.periodic_runs import collapse_runs, lyndon_groups, runs


def searched(words, exponent, shortest):
    found = set()
    for p in range(1, len(words) // exponent + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            run = words[start:end + p]
            smaller = any(run[q:] == run[:-q] for q in range(1, p))
            if end > start and len(run) >= max(shortest, exponent * p) and not smaller:
                found.add((start, len(run), p))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(pick):
    letters = pick.choice(("a", "ab", "ab", "abc", "abcd"))
    def some(n):
        return pick.choices(letters, k=n)
    root = some(pick.randint(1, 6))
    text = some(pick.randint(0, 6)) + root * pick.randint(1, 6) + root[:pick.randint(0, 5)] + some(pick.randint(0, 6))
    return [word.encode() for word in text * pick.choice((1, 1, 1, 3, 4))]


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (3, 4), (5, 9)])
def test_runs_equal_a_full_search(exponent, shortest):
    pick = random.Random(exponent)
    for _ in range(1500):
        words = made_up(pick)
        assert runs(words, exponent, shortest) == searched(words, exponent, shortest), words


def test_groups_name_the_longest_lyndon_prefix():
    pick = random.Random(1)
    for _ in range(400):
        ranks = pick.choices(range(3), k=pick.randint(1, 14))
        group, length = lyndon_groups(ranks)
        for i in range(len(ranks)):
            prefixes = [ranks[i:end] for end in range(i + 1, len(ranks) + 1)]
            longest = max(len(u) for u in prefixes if all(u < u[k:] for k in range(1, len(u))))
            assert length[group[i]] == longest


def test_runs_of_a_table(spark):
    loop = "so he " * 4
    rows = [(1, f"then\t{loop}\n left", "a"), (1, f"then\t{loop}\n left", "a"), (2, None, None), (3, " \n", None),
            (4, "one two three", None), (None, "no " * 50_000, None), (5, "  " * 6, None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    found = {(r.doc_id, r.text, tuple(map(tuple, r.runs))) for r in got}
    assert len(got) == len(rows)
    assert found == {(1, "then so he left", ((1, 8, 2),)), (2, None, ()), (3, "", ()), (4, "one two three", ()),
                     (None, "no", ((0, 50_000, 1),)), (5, " ", ((0, 6, 1),))}
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError):
        runs([b"a"] * 9, exponent=2)
