"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory containing the labels and
benchmark tables. All stages except the last preserve their input columns, including any extra ones. See each operator
for how it handles nulls, empty text and duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode_documents
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.pii import mask_pii
from footfall.llm.quality_classifier import drop_low_quality
from footfall.llm.queries import load_default_tokenizer
from footfall.llm.tables import repartition_if_small, read_table
from footfall.storage.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    return drop_low_quality(
        repartition_if_small(docs), read_table(spark, sf_dir, "labels")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    masked = mask_pii(repartition_if_small(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 hash of the decoded text."""
    tokens = encode_documents(repartition_if_small(docs), load_default_tokenizer(spark))
    return tokens.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
