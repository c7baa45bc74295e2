"""Turn a table of documents into training pieces, one written stage after another.

Toxic documents go, then lines that many documents repeat, all but one of each group of near
copies, and documents that contain benchmark items. What is left is encoded.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.decontamination import find_leaks
from sparkwrangle.llm.line_dedup import drop_repeated_lines
from sparkwrangle.llm.ngram_join import link_documents
from sparkwrangle.llm.pieces import encode, load_pieces
from sparkwrangle.llm.queries import piece_model, read
from sparkwrangle.llm.toxicity import learn_toxicity, score_toxicity
from sparkwrangle.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = learn_toxicity(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles.

    Documents without words are no copies of each other and stay."""
    groups = link_documents(docs, words=5, similarity=Fraction(4, 5))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with merge-dropout."""
    return encode(docs.select("doc_id", "text"), load_pieces(piece_model()), dropout=0.1, seed=1).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written first."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
