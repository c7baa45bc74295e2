"""Corpus jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.decontamination import find_leaks
from sparkwrangle.llm.line_dedup import drop_repeated_lines
from sparkwrangle.llm.ngram_join import link_documents
from sparkwrangle.llm.pieces import encode, load_pieces
from sparkwrangle.llm.quality import score_quality
from sparkwrangle.llm.relative_parse import copied_passages
from sparkwrangle.llm.secrets import FORMS, find_secrets, span_list
from sparkwrangle.llm.suffix_dedup import repeated_passages
from sparkwrangle.llm.suffix_tree import score_texts
from sparkwrangle.llm.top_k import nearest
from sparkwrangle.llm.toxicity import held_out, learn_toxicity, score_toxicity
from sparkwrangle.llm.whitening import whiten


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def piece_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return link_documents(read(spark, tables_dir, "documents"), words=3, similarity=Fraction(9, 10))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share, as counts and a digest."""
    return drop_repeated_lines(read(spark, tables_dir, "documents"), min_length=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 400-byte passages that occur more than once, as counts and a digest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"),
                        F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    cut = repeated_passages(docs, length=400).select(
        "text_key", F.size("spans").cast("bigint").alias("spans"),
        F.octet_length("kept").cast("bigint").alias("kept_bytes"), F.sha2("kept", 256).alias("kept_sha256"))
    return whole.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("kept_bytes", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0).cast("bigint")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def copied_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier one has, as counts and a digest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    whole = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), words.alias("words")).select(
        "doc_id", "text_key", F.sha2("words", 256).alias("whole_sha256"),
        F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .cast("bigint").alias("n_words"))
    cut = copied_passages(docs, length=50).select("doc_id", "text_key", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return whole.join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by exact inner product."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, in steps of 1/64.

    Vectors that are null or hold null, an infinity or no number are left out."""
    steps = F.expr("transform(embedding, x -> try_add(floor(64 * cast(x as double)), 1000000))")
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return whiten(read(spark, tables_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector")), components=32)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as bigint)").alias(f"n_{kind}")
              for k, (kind, *_) in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("spans"), len(FORMS)), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def encoded_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded with merge-dropout and decoded again: its pieces and whether it is the same."""
    table = load_pieces(model_file or piece_model())
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, table, dropout=0.1, seed=1, verify=True).select(
        "doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", "restored")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as host and its language section as path.

    Labels of a fifth of the documents are held out, so that the scores can be judged."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    scores = score_quality(docs, labels.where(~held_out()), F.col("source"), F.col("lang"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))
