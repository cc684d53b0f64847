"""Turn raw documents into a training corpus.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. :func:`run` writes each
stage's result to the shared folder and hands it to the next, so a lost executor never costs more
than its own tasks, and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.llm.decontamination import benchmark_items, drop_leaks
from adoptlens.llm.mixing import mixed_documents
from adoptlens.llm.near_copies import drop_near_copies
from adoptlens.llm.quality import drop_poor_documents, trusted_documents
from adoptlens.llm.repeated_sentences import drop_repeated_sentences
from adoptlens.llm.tables import read_documents, written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted text in their language."""
    return drop_poor_documents(docs, trusted_documents(spark, sf_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeated_sentences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of sentences that an earlier document, or the same one, already holds."""
    return drop_repeated_sentences(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_leaks(docs, benchmark_items(spark, sf_dir))


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as many words of each source as its weight asks for."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated sentences", cut_repeated_sentences),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from all documents of a tables folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
