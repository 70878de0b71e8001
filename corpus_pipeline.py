"""Prepare a document corpus for training, stage by stage.

Toxic documents go, repeated lines and near-duplicate documents are reduced to
one, long passages that still repeat are cut, and what is left is packed into
training sequences.  Every stage is written before the next one reads it, so a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.llm.lines import remove_repeated_lines
from retailake.llm.packing import pack_documents
from retailake.llm.simhash import keep_one_per_group
from retailake.llm.substrings import remove_repeated_passages
from retailake.llm.toxicity import learn, score
from retailake.session import run_folder

#: Documents at or above this score are toxic.
MOST_TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from the labels doesn't find toxic."""
    lexicon = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, lexicon).where(F.col("score") < MOST_TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that equal or resemble a line kept elsewhere."""
    return _recount(remove_repeated_lines(docs, similarity=0.8))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur twice."""
    return _recount(remove_repeated_passages(docs, window=35).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
