"""The training-data operators applied to whole tables of a landed corpus.

Each job takes the session and the folder with the ``documents`` table and returns one row
per document, piece or passage; long results are reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    infilling,
    language_id,
    near_dedup,
    packing,
    passages,
    secret_scan,
    substring_dedup,
    text_scoring,
    winnowing,
)
from heliogrid.session import run_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed documents."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def one_in(parts: int):
    """Marks a fixed share of the documents, by a checksum of their ids, for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with the same text, from a new digest index."""
    return exact_dedup.find_copies(documents(spark, tables_dir), run_folder(spark, "digest_index"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs, vocabulary = documents(spark, tables_dir), word_vocabulary()
    return bpe.encode_documents(docs, vocabulary, bpe.build_lexicon(docs, vocabulary), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that nearly repeat an earlier one."""
    return passages.repeated_passages(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return packing.pack_documents(documents(spark, tables_dir), word_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings that occur elsewhere too."""
    return substring_dedup.cut_repeated_strings(documents(spark, tables_dir)).select(
        F.col("document.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-overwritten copy, and how alike they are."""
    return winnowing.compare_edited(documents(spark, tables_dir)).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        winnowing.as_text(F.col("prints")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_prints")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    return text_scoring.score_documents(documents(spark, tables_dir), one_in(7), word_vocabulary())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(one_in(4), F.lit(False))
    samples = language_id.language_samples(docs.filter(~held_out))
    return language_id.identify_language(docs, samples).select(
        "doc_id", held_out.alias("held_out"),
        "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_groups(documents(spark, tables_dir))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: how many of each known form, and where all of them are."""
    ranks = secret_scan.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    spans, kinds = F.col("spans"), secret_scan.KINDS
    return secret_scan.find_secrets(documents(spark, tables_dir), ranks).select(
        "doc_id", *[F.size(secret_scan.spans_of(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.spans_text(secret_scan.spans_of(spans, *kinds[:3])), 256).alias("base_sha256"),
        secret_scan.spans_text(spans).alias("spans"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for infilling, and of the text rebuilt from that."""
    return infilling.fill_in_middle(documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def quality_filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language in every order of applying them."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    failing = filter_audit.failing_documents(documents(spark, tables_dir), labels)
    return filter_audit.filter_interactions(failing, list("ABCDE"))
