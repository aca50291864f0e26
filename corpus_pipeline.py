"""Raw documents to training data: filter, deduplicate, decontaminate, encode.

``run`` applies the stages in order.  Every stage reads what its predecessor
kept from stored Parquet, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.decontamination import remove_leaks
from caisse.llm.line_dedup import drop_repeated_lines
from caisse.llm.near_duplicates import near_duplicate_classes
from caisse.llm.quality_rules import fit_rules, keep_good
from caisse.llm.queries import table, tokenizer_file
from caisse.llm.sentencepiece_codec import encode, load_codec
from caisse.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return keep_good(docs, fit_rules(docs, table(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars`` follows the text."""
    # The other columns travel as one, so that none is taken for a count of lines.
    packed = docs.select("doc_id", "text", F.struct(
        *[c for c in docs.columns if c != "text"]).alias("row"))
    left = drop_repeated_lines(packed).select(*[
        c if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts in ``ids``."""
    return encode(docs, load_codec(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_copy),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the last result is stored like the others."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
