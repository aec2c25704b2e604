"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes the documents that the one before has kept, written as
Parquet, and all but the last return them with their columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridscout.llm import byte_bpe, decontaminate, exact_copies, minhash, toxicity
from gridscout.llm.queries import table, tokenizer_file
from gridscout.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are equal but for white space, one stays."""
    return exact_copies.without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word shingles, one stays."""
    return minhash.without_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, or a whole shorter item, go."""
    return decontaminate.without_contamination(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document with the token ids of its whole text, which takes the text's place."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
