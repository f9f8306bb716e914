"""The corpus operators applied to whole tables, with production settings.

Every function takes the session and the folder that holds the tables, and
returns one row per document, page or vector with digests of the outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (bpe, chat, classifier, credentials, divergence, embeddings, packing, pages,
                        quality, repeats, simhash, token_files)
from sluice.session import fresh_dir
from sluice.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """The content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: four-word shingles, at most four differing bits."""
    groups = simhash.simhash_groups(read_table(spark, root, "documents"),
                                    shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of equal label linked at a cosine of 0.98 or more."""
    return embeddings.link_vectors(read_table(spark, root, "embeddings"), threshold=0.98)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and verdict of every document: too short, repetitive,
    or mostly lines that other documents of its host have too."""
    return quality.judge_documents(read_table(spark, root, "documents")).select(
        "doc_id", *quality.STATS, "base_failed", "kept", "removed_words")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of at most 1024."""
    return packing.pack_documents(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
        end_id=2, capacity=1024, with_ids=False)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text
    that they decode to."""
    coded = bpe.encode_documents(read_table(spark, root, "documents"),
                                 tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document; a third of the ids is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    machine = classifier.train_quality(docs.where(~held_out), labels.where(~held_out))
    return classifier.score_quality(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those that follow a
    known pattern, and all spans, random-looking strings included."""
    found = credentials.find_secrets(read_table(spark, root, "documents"), ["doc_id"])
    patterns = F.filter("__spans", lambda x: x["kind"] < credentials.KINDS.index("random"))
    counts = [credentials.count_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(credentials.span_text(patterns), 256).alias("base_sha256"),
                        credentials.span_text(F.col("__spans")).alias("spans"))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    table = read_table(spark, root, "pages")
    return pages.extract_text(table, pages.train_field(table)).withColumn(
        "n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur
    anywhere else."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_format(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired at least cost, and a digest of
    the rendered text."""
    return chat.format_chats(read_table(spark, root, "conversations")).withColumn(
        "n_chars", F.length("text").cast("long")).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the
    compressed token files that all documents are written to."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of all sources differs, language by language, and the
    terms that each source favours."""
    return divergence.audit_sources(read_table(spark, root, "documents"), min_docs=30, added=5, top=50)
