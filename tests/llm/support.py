"""Small corpora for testing the text operators. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row_key words tokens position spans kept score size node label n_words ids seed windows lines carried good lot "
    "metadata block trains key part segments state main_text first _key _hash"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables, so that texts from different seeds have no significant overlap."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by that position."""
    words = split_words(text)
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, a duplicate row, a duplicate ID and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (None, generate_text(901, 70)),
        (None, None),
        (9005, generate_text(902, 70)),
        (9005, generate_text(902, 70)),
        (9005, generate_text(903, 70)),
        (9006, generate_text(904, long_text_words)),
        (9007, "z" * 100_000),
        (9008, "la " * 3_000),
        (9009, "ÉCOLE école 😀 \x00   İ ΟΔΟΣ\r\n\r\nÉCOLE école"),
        (-(2**63), "  Leading and trailing  "),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extras: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id`` and ``text`` columns."""
    ids, texts = list(zip(*rows)) or [(), ()]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return with_clashing_columns(docs_df) if extras else docs_df


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_stored_documents(folder: str) -> list[tuple]:
    return read_stored_rows(folder, "documents", "doc_id", "text")
