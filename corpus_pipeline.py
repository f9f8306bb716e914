"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, root) and works on all that the one before it
kept.  All but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import credentials, packing, quality, repeats, simhash
from sluice.llm.common import stored
from sluice.llm.queries import tokenizer_file
from sluice.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rejects short and repetitive documents and such that are mostly
    boilerplate; takes boilerplate lines out of the others."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out passages of over 50 words that occur anywhere else."""
    return repeats.drop_repeats(docs, words=51)


def secret_masking(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks secrets."""
    return credentials.mask_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("secret_scan", secret_masking),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``, each written before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
