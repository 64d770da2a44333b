"""Prepare a training corpus: drop toxic texts and duplicates, mix the sources, and encode the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credrisk.llm.exact_duplicates import drop_duplicates
from credrisk.llm.mixing import mix_sources
from credrisk.llm.sentencepiece_codec import encode_documents
from credrisk.llm.similar_documents import drop_similar
from credrisk.llm.tables import read_documents, stored
from credrisk.llm.toxicity import drop_toxic

#: Name and function (spark, docs, sf_dir) of each stage, in order. Each works on what the one before kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_duplicates),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("SentencePiece ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written and read again before the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
