"""The corpus stages as a chain, on documents made up for the test."""

import os
from random import Random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, n=60):
    random = Random(seed)
    return " ".join("".join(random.choices("abcdefghijklmnop", k=random.randint(4, 9))) for _ in range(n))


def run(spark, folder, texts, toxic=()):
    rows = [(i, text, "en", None if i % 5 == 0 else "web", None if text is None else len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(len(texts))], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    texts = [prose(i) for i in range(40)]
    toxic = range(40, 60)
    # A made-up insult in otherwise clean text.
    texts += [f"{prose(i, 20)} you are a zorglewump and a zorglewump {prose(100 + i, 20)}" for i in toxic]
    passage, line = prose(1000, 45), prose(1001, 12)
    texts += [f"{prose(60)} {passage} {prose(61)}", f"{prose(62)} {passage} {prose(63)}",
              f"{prose(64)}\n{line}", f"{prose(65)}\n{line} x", texts[3], None, "", " \n"]
    pieces = run(spark, scratch, texts, toxic)
    tokens = {}
    for p in pieces:
        tokens[p.doc_id] = tokens.get(p.doc_id, 0) + p.length
        assert p.length > 0 and p.offset + p.length <= 1024
    assert set(range(40)) <= set(tokens) and not set(tokens) & set(toxic)
    assert all(sum(p.length for p in pieces if p.doc_id == i) == n for i, n in tokens.items())
    # Without the shared passage both documents have twice the words of the others; with it they had 2.75 times as many.
    assert max(tokens[60], tokens[61]) < 2.4 * sum(tokens[i] for i in range(40)) / 40
    assert {62, 63} <= set(tokens)
    # Document 64 repeats document 3, so no words of it are left; empty documents are copies of each other.
    assert len({64, 65, 66, 67} & set(tokens)) == 1


@pytest.mark.parametrize("texts, toxic", [([], ()), ([None, None], ()), ([None, prose(1), prose(1), "", prose(1)], ())])
def test_odd_corpora(spark, scratch, texts, toxic):
    pieces = run(spark, scratch, texts, toxic)
    assert not {p.doc_id for p in pieces} & set(toxic)
    assert bool(pieces) == bool(texts)
