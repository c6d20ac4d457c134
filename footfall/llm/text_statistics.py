"""Counts and ratios that describe a text, computed with built-in functions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# Each ratio with its numerator and its denominator.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def compute_text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns of each row, the counts of its ``text``, and the :data:`RATIOS` of those counts.

    ``word_chars`` counts the code points in words, and ``n_lines`` the lines that have a word. ``n_dup_lines`` counts
    those that equal an earlier one. ``n_repeat_words`` counts the words in windows of three words that the text has
    more than once, the first time included. For a null or empty text everything is 0.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        F.struct(*carried).alias("carried"),
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("windows", _sorted_ngrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(_repeated_positions(F.col("windows"))),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")),
    }
    # Behind a generator, a later filter cannot draw these expressions into itself and compute them many times over.
    row = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    counted = parts.select("carried.*", F.inline(F.array(row)))
    return counted.withColumns(
        {name: F.col(a) / F.greatest(b, F.lit(1)) for name, (a, b) in RATIOS.items()}
    )


def _sorted_ngrams(words: Column) -> Column:
    """Every window as its words and its ``position``, sorted so that equal windows are neighbours."""
    n_windows = F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    shifted = [
        F.slice(words, step + 1, n_windows).alias(f"word{step}")
        for step in range(REPEAT_NGRAM_SIZE)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows).alias("position")
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _repeated_positions(windows: Column) -> Column:
    def same(one: Column, other: Column) -> Column:
        equal = F.lit(True)
        for step in reversed(range(REPEAT_NGRAM_SIZE)):
            equal &= one[f"word{step}"] == other[f"word{step}"]
        return equal

    def repeated(window: Column, index: Column) -> Column:
        return same(window, F.get(windows, index - 1)) | same(
            window, F.get(windows, index + 1)
        )

    return F.sort_array(F.filter(windows, repeated)["position"])


def _count_covered_words(positions: Column) -> Column:
    def cover(so_far: Column, position: Column) -> Column:
        new_words = F.least(position - so_far["last"], F.lit(REPEAT_NGRAM_SIZE))
        return F.struct(
            (so_far["total"] + new_words).alias("total"), position.alias("last")
        )

    nothing = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_NGRAM_SIZE).alias("last"))
    return F.aggregate(positions, nothing, cover)["total"]
