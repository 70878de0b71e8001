"""Corpus jobs over a folder of tables, one Parquet dataset per table."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailake.llm.bpe import decode, encode
from retailake.llm.html_text import extract_text
from retailake.llm.lines import line_report
from retailake.llm.packing import pack_documents
from retailake.llm.quality_rules import judge
from retailake.llm.simhash import near_duplicate_groups
from retailake.llm.sketches import add_fingerprints, half_replaced, with_next_text
from retailake.llm.substrings import remove_repeated_passages
from retailake.llm.token_rollup import commit_batch, count_tokens, totals
from retailake.llm.toxicity import learn, score
from retailake.llm.warc import read_archives, write_archives
from retailake.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that repeated passages of 35 words take from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document by its SimHash fingerprint."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=4, max_bits=4)


def line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat a line kept elsewhere."""
    return line_report(_table(spark, folder, "documents").select("doc_id", "text"), similarity=0.8)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out of learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    lexicon = learn(docs, _table(spark, folder, "labels").where(~held_out))
    return score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score",
                                       (F.col("score") >= 0.7).cast("int").alias("predicted"), "case")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents by source and language, from a committed rollup.

    The first load has half the text of a quarter of the documents, and another
    quarter without language.  A batch of corrections, committed twice as after
    an interruption, revises the former and moves the latter to their language.
    """
    path, version = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "byte_bpe_50k"
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    half = F.when(part == 0, F.expr("left(text, length(text) div 2)"))
    docs = _table(spark, folder, "documents").select("source", "lang", "text", part.alias("part"), half.alias("half"))
    final = count_tokens(docs, path, version).drop("text").withColumnsRenamed({"n_tokens": "final", "half": "text"})
    counted = count_tokens(final, path, version).drop("text").withColumnRenamed("n_tokens", "early").checkpoint()

    def changes(rows: DataFrame, op: str, lang: Column, tokens: Column) -> DataFrame:
        return rows.select("source", lang.alias("lang"), "tokenizer", F.lit(op).alias("op"),
                           tokens.alias("n_tokens"), F.col("early").alias("old_tokens"))

    halved, unsorted = F.col("part") == 0, F.col("part") == 1
    lang, tokens, unknown = F.col("lang"), F.col("final"), F.lit(None).cast("string")
    first = changes(counted, "insert", F.when(unsorted, unknown).otherwise(lang),
                    F.when(halved, F.col("early")).otherwise(tokens))
    corrections = (changes(counted.where(halved), "revise", lang, tokens)
                   .union(changes(counted.where(unsorted), "delete", unknown, tokens))
                   .union(changes(counted.where(unsorted), "insert", lang, tokens)))
    rollup = run_folder(spark, "token-rollup")
    for batch, rows in (("first-load", first), ("corrections", corrections), ("corrections", corrections)):
        commit_batch(rows, rollup, batch)
    return totals(spark, rollup)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, _table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_exclamations", "n_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited copy and with the next document."""
    docs = with_next_text(_table(spark, folder, "documents").select("doc_id", "text"))
    docs = docs.withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    made = add_fingerprints(docs, {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": ""},
                            {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")})
    return made.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)


def archived_pages(spark: SparkSession, folder: str, at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Each web page as its record in WARC archives, written and read back."""
    archives = run_folder(spark, "warc")
    write_archives(_table(spark, folder, "pages"), archives, at)
    return read_archives(spark, archives).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
