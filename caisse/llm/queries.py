"""Corpus preparation jobs over a folder of Parquet tables.

Each job takes the session and the folder, reads whole tables
(``documents``, ``labels``, ``benchmark``, ``conversations``) and returns what
the operator of the same module finds.  Vocabulary files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm import (chat_format, decontamination, filter_audit, importance_sampling,
                        language_model, line_dedup, quality_rules, resampling,
                        sentencepiece_codec, simhash, token_counts, toxicity)
from caisse.llm import near_duplicates as copies


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """Number of the fold that a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its exact and near copies."""
    return copies.near_duplicate_classes(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"),
                                      table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and where 2,048 tokens end."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json"), keep=["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = table(spark, tables_dir, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, tables_dir, "labels"))
    judged = quality_rules.judge(docs, rules)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, read back as counts and digests."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one fold in ten is held out from learning."""
    scored = language_model.score_texts(table(spark, tables_dir, "documents"),
                                        fold("doc_id", 10) != 0)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score", "perplexity")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    codec = sentencepiece_codec.load_codec(tokenizer_file("piece_bpe_32k.model"))
    # A digest stands for the text, which needn't travel along.
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.md5("text").alias("was"))
    encoded = sentencepiece_codec.encode(docs, codec, keep=["doc_id", "was"])
    return sentencepiece_codec.decode(encoded, codec).select(
        "doc_id", F.size("ids").alias("n_pieces"),
        F.md5("decoded").eqNullSafe(F.col("was")).alias("round_trip"), "ids")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of the rest."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled as good."""
    return importance_sampling.resample(table(spark, tables_dir, "documents"),
                                        table(spark, tables_dir, "labels"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id connected to it."""
    return simhash.simhash_components(table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"),
                                      table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that leans towards the benchmark's words."""
    return resampling.resample_by_words(table(spark, tables_dir, "documents"),
                                        table(spark, tables_dir, "benchmark"))
