"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables, and returns documents. Stages are written to the
shared folder, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.line_cleaning import clean_lines
from promoscope.llm.mixing import mixed_documents
from promoscope.llm.ngram_join import one_of_each_class
from promoscope.llm.quality_classifier import graded_documents
from promoscope.llm.sentencepiece_spans import encoded_documents, read_model
from promoscope.sources.warehouse import stage


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good and free of toxic language."""
    return graded_documents(spark, sf_dir, docs).where("kept").select(docs.columns)


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of running text, without the lines that are none."""
    cleaned = clean_lines(docs).where("kept")
    return cleaned.withColumns({"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}).select(
        docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix as token ids, each with its place in the text."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded_documents(docs, model).select("doc_id", "source", "lang", "piece_ids", "piece_starts", "piece_ends")


STAGES = [
    ("quality classifier", keep_well_graded),
    ("quality rules", keep_clean_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
