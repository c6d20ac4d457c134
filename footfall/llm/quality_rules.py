"""Judging documents by readable rules: two fixed ones, then a decision list learned from labelled documents.

Statistics and rules are built-in expressions, so judging a corpus is one scan without Python or a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.decision_list import DecisionList, learn_decision_list
from footfall.llm.tables import sample_labels
from footfall.llm.text_statistics import RATIOS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURE_COLUMNS = ("n_words", *RATIOS)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 20_000,
) -> DecisionList:
    """Learn the rules that reject the bad documents among those that pass the fixed rules.

    At most ``max_labelled`` labelled documents are used, and only their statistics leave the executors. A repeated
    row counts once. Without examples of both classes the list is empty and rejects nothing.
    """
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(sample_labels(labels, label, max_labelled)), "doc_id"
    )
    rows = (
        compute_text_statistics(labelled, "doc_id", "good")
        .where(~_fails_base_rules())
        .select(F.hash("doc_id").alias("lot"), "good", *FEATURE_COLUMNS)
        .distinct()
        .orderBy("lot", "good", *FEATURE_COLUMNS)
        .limit(max_labelled)
        .collect()
    )
    examples = {
        name: np.array([row[name] for row in rows], float) for name in FEATURE_COLUMNS
    }
    return learn_decision_list(examples, np.array([not row.good for row in rows], bool))


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the statistics of its text, and the verdict.

    ``base_failed`` is true for fewer than 50 words, and if more than half of the words lie in repeated windows; so it
    is for a null or empty text. ``failed_rule`` is the wording of the first learned rule that holds, if any. A
    document is ``kept`` if neither objects. Every row is judged alone, whatever its id, and other columns are ignored.
    """
    verdicts = {"base_failed": _fails_base_rules(), "failed_rule": rules.first_match()}
    judged = compute_text_statistics(docs, "doc_id").withColumns(verdicts)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )
