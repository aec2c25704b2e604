"""Corpus jobs over a folder of Parquet tables, each returning one row per document (or conversation part)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscout.llm import (byte_bpe, conversations, decontaminate, exact_copies, language, main_text, minhash, suffixes, surrogates,
                           token_counts, toxicity)

TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from fitting, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def surrogate_texts(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with its personal data replaced, and how many places were.

    The key is SURROGATE_KEY of the environment unless given; without one, a key
    that is made for this run alone.
    """
    key = key or os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key, to="text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles have a Jaccard similarity of 0.8 or more."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items that occur and a digest of their ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, with digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes that repeat an earlier passage of 100 bytes or more, and a digest of the rest."""
    found = suffixes.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept from fitting, to measure on."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    model = language.fit(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the documents are kept from fitting."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal conversations in chat markup, in parts of up to 64 turns."""
    return conversations.format_conversations(table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
