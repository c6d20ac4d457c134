"""Classify document quality using co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and another its metadata. In each round, both score all unlabelled documents and
pass their most confident predictions to each other as pseudo-labels. Finally, both are calibrated and combined using
out-of-fold predictions on the ground-truth labels. Well-written text can still be toxic, so if the labels also cover
toxicity, a second model is trained the same way on the same views.

The feature views are computed once and stay on the cluster. Only a bounded number of examples is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import as_structs
from footfall.llm.quality_views import (
    Examples,
    Logistic,
    ViewClassifier,
    sigmoid,
    metadata_view,
    text_view,
)
from footfall.llm.tables import sample_labels, row_key, filter_by_row_key
from footfall.storage.scratch import materialize, release

VIEWS = ("text", "metadata")
METADATA_FIELDS = ("source", "lang")
N_FOLDS = 3
QUALITY_THRESHOLD = 0.5
TOXIC_LABEL = "toxic"
TOXICITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Up to ``max_labelled`` labelled documents are sampled by hash; the rest count as unlabelled.

    In each of the ``exchanges`` rounds, a view pseudo-labels at most ``per_exchange`` documents, matching the class
    balance of the ground-truth labels. Only predictions with a probability of at least ``confidence`` are used.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrations, and the model that combines them. ``n_taught`` counts pseudo-labels."""

    classifiers: Mapping[str, ViewClassifier]
    calibrations: Mapping[str, Logistic]
    combination: Logistic
    n_taught: Mapping[str, int]

    def scores(self) -> Column:
        """Return P(good) for each :func:`build_document_views` row as ``text_score``, ``metadata_score`` and ``score``."""

        @F.arrow_udf(
            "struct<text_score: double, metadata_score: double, score: double>"
        )
        def predict_proba(text: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = [
                self.calibrations[view].log_odds(
                    self.classifiers[view].log_odds(Examples.of(values))[:, None]
                )
                for view, values in zip(VIEWS, (text, metadata))
            ]
            combined = self.combination.log_odds(np.column_stack(logits))
            return as_structs(
                text_score=sigmoid(logits[0]),
                metadata_score=sigmoid(logits[1]),
                score=sigmoid(combined),
            )

        return predict_proba(*VIEWS)


def build_document_views(
    docs: DataFrame, metadata_fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Return each row's ``row_key`` and its ``text`` and ``metadata`` views. Fields missing from ``docs`` are skipped."""
    fields = [field for field in metadata_fields if field in docs.columns]
    return docs.select(
        row_key(),
        text_view("text").alias("text"),
        metadata_view("text", fields).alias("metadata"),
    )


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel | None:
    """Train on materialized, partly labelled :func:`build_document_views` output. Return None unless both classes occur."""
    sample = materialize(sample_labels(labels, label_col, settings.max_labelled))
    join_condition = F.col("row_key.doc_id") == F.col("doc_id")
    labelled = _collect_examples(
        views, views.join(F.broadcast(sample), join_condition), settings.max_labelled
    )
    is_good = labelled["good"].to_numpy()

    model = None
    if is_good.any() and not is_good.all():
        unlabelled = views.join(F.broadcast(sample), join_condition, "anti")
        pseudo_labelled = labelled.slice(0, 0)
        model = _fit(labelled, pseudo_labelled)
        # Pseudo-labels must never outweigh the ground-truth labels.
        quota = min(settings.per_exchange, len(is_good) // max(settings.exchanges, 1))
        for _ in range(settings.exchanges):
            pool = unlabelled.where(
                ~F.xxhash64("row_key").isin(pseudo_labelled["lot"].to_pylist())
            )
            new_examples = _select_most_confident(
                pool, model, settings.confidence, quota, is_good.mean()
            )
            if not new_examples.num_rows:
                break
            pseudo_labelled = pa.concat_tables(
                [pseudo_labelled, new_examples], promote_options="default"
            )
            model = _fit(labelled, pseudo_labelled)
    release(sample)
    return model


def _collect_examples(
    views: DataFrame,
    selected: DataFrame,
    limit: int,
    label_source: Column | None = None,
) -> pa.Table:
    """Collect the views, ``good`` and ``teacher`` for up to ``limit`` distinct ``selected`` rows, in deterministic order."""
    label_source = F.lit("labels") if label_source is None else label_source
    keys = selected.select(
        F.xxhash64("row_key").alias("lot"),
        label_source.alias("teacher"),
        "good",
        "row_key",
    ).distinct()
    rows = views.join(
        F.broadcast(keys.orderBy("lot", "teacher").limit(limit)), "row_key"
    )
    deduplicated = rows.groupBy("lot", "teacher", "good").agg(
        *(F.min(view).alias(view) for view in VIEWS)
    )
    return deduplicated.toArrow().sort_by(
        [("lot", "ascending"), ("teacher", "ascending")]
    )


def _select_most_confident(
    pool: DataFrame,
    model: QualityModel,
    min_confidence: float,
    quota: int,
    positive_rate: float,
) -> pa.Table:
    """Select the most confident predictions across the whole pool for each view and class."""
    scores = materialize(
        pool.select("row_key", model.scores().alias("scores")).select(
            "row_key", "scores.*"
        )
    )
    selections = []
    for view, is_good in product(VIEWS, (True, False)):
        confidence = F.col(f"{view}_score") if is_good else 1 - F.col(f"{view}_score")
        class_prior = positive_rate if is_good else 1 - positive_rate
        top_k = (
            scores.where(confidence >= min_confidence)
            .orderBy(confidence.desc(), "row_key")
            .limit(int(quota * class_prior))
        )
        selections.append(
            top_k.select(
                "row_key", F.lit(view).alias("view"), F.lit(is_good).alias("good")
            )
        )
    examples = _collect_examples(
        pool, reduce(DataFrame.union, selections), len(VIEWS) * quota, F.col("view")
    )
    release(scores)
    return examples


def _fit(labelled: pa.Table, pseudo_labelled: pa.Table) -> QualityModel:
    """Fit each view on the ground truth and the other view's pseudo-labels, and calibrate it by cross-validation."""
    table = pa.concat_tables([labelled, pseudo_labelled], promote_options="default")
    is_good = table["good"].to_numpy()
    label_source = table["teacher"].to_numpy()
    is_labelled = label_source == "labels"
    folds = [
        is_labelled
        & (np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % N_FOLDS == n)
        for n in range(N_FOLDS)
    ]

    classifiers, calibrations, calibrated = {}, {}, []
    for view in VIEWS:
        examples = Examples.of(table[view].combine_chunks())
        is_usable = label_source != view
        oof_logits = np.zeros((len(is_good), 1))
        for fold in folds:
            if (train_mask := is_usable & ~fold).any():
                oof_logits[fold, 0] = ViewClassifier.fit(
                    examples.where(train_mask), is_good[train_mask]
                ).log_odds(examples.where(fold))
        classifiers[view] = ViewClassifier.fit(
            examples.where(is_usable), is_good[is_usable]
        )
        calibrations[view] = Logistic.fit(oof_logits[is_labelled], is_good[is_labelled])
        calibrated.append(calibrations[view].log_odds(oof_logits[is_labelled]))
    n_pseudo_labels = {
        view: int((~is_labelled & (label_source != view)).sum()) for view in VIEWS
    }
    return QualityModel(
        classifiers,
        calibrations,
        Logistic.fit(np.column_stack(calibrated), is_good[is_labelled]),
        n_pseudo_labels,
    )


def _with_scores(
    docs: DataFrame, labels: DataFrame, label_col: str, settings: CoTrainingConfig
) -> DataFrame:
    views = materialize(build_document_views(docs))
    model = co_train(views, labels, label_col, settings)
    default_scores = F.struct(
        *(
            F.lit(QUALITY_THRESHOLD).alias(name)
            for name in ("text_score", "metadata_score", "score")
        )
    )
    toxic_score = _toxic_score(views, labels, settings).alias("toxic_score")
    scores = views.select(
        "row_key",
        (model.scores() if model else default_scores).alias("scores"),
        toxic_score,
    )
    should_keep = (F.col("score") >= QUALITY_THRESHOLD) & (
        F.col("toxic_score") < TOXICITY_THRESHOLD
    )
    scored = materialize(
        scores.select("row_key", "scores.*", "toxic_score").withColumn(
            "kept", should_keep
        )
    )
    release(views)
    return scored


def _toxic_score(
    views: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> Column:
    if TOXIC_LABEL not in labels.columns:
        return F.lit(0.0)
    non_toxic_labels = labels.select(
        "doc_id", (F.col(TOXIC_LABEL).cast("int") == 0).alias("harmless")
    )
    model = co_train(views, non_toxic_labels, "harmless", settings)
    return 1 - model.scores()["score"] if model else F.lit(0.0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, the per-view and combined quality probabilities, and ``kept`` for each row of ``docs``.

    ``toxic_score`` is the probability that a document is toxic; at 0.8 or above it is rejected regardless of quality.
    That score is 0 unless ``labels`` has a ``toxic`` column containing both classes.

    Null text is treated as empty, and a null field as a distinct value. Duplicate rows count once in training. If the
    labels do not contain both classes, no model is trained and every score is 0.5, which rejects nothing. Columns other
    than ``doc_id``, ``text``, ``source`` and ``lang`` are ignored.
    """
    scored = _with_scores(docs, labels, label_col, settings)
    return scored.select("row_key.doc_id", *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_quality` rejects, preserving all columns."""
    return filter_by_row_key(
        docs,
        _with_scores(docs, labels, label_col, settings)
        .where(~F.col("kept"))
        .select("row_key"),
        "anti",
    )
