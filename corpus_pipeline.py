"""From raw documents to token ids, in five filtering steps over a whole corpus.

Every step takes the documents that the step before it kept, and its result is
stored before the next one starts, so a lost executor never costs more than
the tasks of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.llm.decontaminate import without_items
from tableaudit.llm.pieces import default_model, with_pieces
from tableaudit.llm.quality import accepted_documents, trusted_documents
from tableaudit.llm.repeats import without_repeats
from tableaudit.llm.simhash import keep_one_per_group
from tableaudit.llm.toxicity import toxic_documents, toxic_words, without_words
from tableaudit.sources import materialize, read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language and have no word that marks toxic text."""
    trusted = trusted_documents(spark, sf_dir)
    words = toxic_words(docs, toxic_documents(spark, sf_dir), trusted)
    return without_words(accepted_documents(docs, trusted), words)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, two bits."""
    return keep_one_per_group(docs, shingle_words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur twice."""
    return without_repeats(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their piece ids, and the text those ids decode to."""
    return with_pieces(docs, default_model())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all steps kept, with their piece ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
