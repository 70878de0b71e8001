"""Token totals by source, language and tokenizer, kept current by changes.

Each batch of changes is reduced to signed sums and stored in a folder named
after the batch.  Totals are the sums over all batches.  Committing a batch
again replaces its folder, so a repeated or interrupted commit never counts
twice.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.llm.columns import add_columns
from retailake.llm.packing import load

KEYS = ("source", "lang", "tokenizer")
BATCH = "batch"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Add ``n_tokens`` of ``text`` (NULL: 0) and ``tokenizer``, the version's name."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = load(tokenizer_path)
        return [pa.array([len(encode(t.as_py())) // 4 for t in texts], pa.int64())]
    return add_columns(docs, "text", {"n_tokens": "long"}, compute).withColumn("tokenizer", F.lit(version))


def commit_batch(changes: DataFrame, folder: str, batch: str) -> None:
    """Store the effect of a batch of changes on the totals.

    ``changes`` has the columns source, lang, tokenizer, ``op`` and
    ``n_tokens``.  An ``insert`` adds a document and its tokens, a ``delete``
    takes them away, and a ``revise`` puts ``n_tokens`` in place of
    ``old_tokens``.  NULL keys form groups of their own and NULL counts are
    zero.  Any other ``op`` stops the commit.
    """
    names = changes.columns
    new = F.coalesce("n_tokens", F.lit(0))
    old = F.coalesce("old_tokens", F.lit(0)) if "old_tokens" in names else F.lit(0)
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("NULL"))))
    signed = changes.select(
        *KEYS,
        F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1)
        .when(F.col("op") == "revise", 0).otherwise(wrong.cast("int")).alias("docs"),
        F.when(F.col("op") == "insert", new).when(F.col("op") == "delete", -new).otherwise(new - old).alias("tokens"))
    (signed.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
     .write.mode("overwrite").parquet(f"{folder}/{BATCH}={quote(batch, safe='')}"))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, over all batches."""
    return (spark.read.parquet(folder).groupBy(*KEYS)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs <> 0 or tokens <> 0"))
