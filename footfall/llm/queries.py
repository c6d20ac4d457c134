"""Queries that run each text operator on its full input table in a data folder.

When an operator's output is as large as its input, the query returns counts and SHA-256 digests instead, which can be
used to compare runs or installations.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import WordBpe, encode_documents, load_tokenizer
from footfall.llm.chat_formatting import format_conversations
from footfall.llm.decontamination import flag_contaminated
from footfall.llm.html_extraction import (
    extract_main_text,
    fit_weights,
    label_by_landmarks,
)
from footfall.llm.language_model import score_documents
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.pii import find_pii
from footfall.llm.pii_parsers import BASE_KINDS
from footfall.llm.quality_classifier import score_quality
from footfall.llm.quality_rules import apply_rules, learn_rules
from footfall.llm.similarity_tiles import SimilarityConfig
from footfall.llm.substring_dedup import remove_duplicate_substrings
from footfall.llm.tables import read_table, read_texts

TOKENIZER_FILE = "word_bpe_49k.json"
MIN_REPEAT_WORDS = 35


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordBpe:
    """Load the 49k word tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, returning word counts and a digest of each remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_texts(spark, sf_dir, "documents"), MIN_REPEAT_WORDS
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the fixed rules and the rules learned from the labels."""
    docs_df = read_texts(spark, sf_dir, "documents")
    evaluated_df = apply_rules(
        docs_df, learn_rules(docs_df, read_table(spark, sf_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the email, IP, card and phone number spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [kind.name for kind in BASE_KINDS]
    return find_pii(read_texts(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages_df = read_texts(spark, sf_dir, "pages")
    return extract_main_text(pages_df, fit_weights(label_by_landmarks(pages_df)))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        read_texts(spark, sf_dir, "documents"), load_default_tokenizer(spark)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality probabilities (text, metadata and combined) and its toxicity probability."""
    return score_quality(
        read_texts(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that share a passage with the benchmark, and report the amount of overlap."""
    docs_df = read_texts(spark, sf_dir, "documents")
    return flag_contaminated(docs_df, read_table(spark, sf_dir, "benchmark")).drop(
        "spans"
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose word bigrams have a Jaccard similarity of at least 80 percent."""
    return find_near_duplicates(
        read_texts(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on a hash-based 80 percent split of the corpus."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_documents(read_texts(spark, sf_dir, "documents"), is_training)
