"""Per-clinic Gaussian naive Bayes, as an example of plugging in a custom model."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.custom import GroupOutput
from panelcast.operators.models.custom_models import Trainer
from panelcast.plans import modelling
from panelcast.queries.cohorts import (
    HELD_OUT_FOLDS,
    TRAINING_FOLDS,
    get_examinations_dataset,
    get_labelled_dataset,
    copy_model_store,
)
from panelcast.sources.schemas import FEATURES

LABEL_COLUMN = "has_diabetes"
VARIANCE_SMOOTHING = 0.01


def _to_feature_matrix(chunk: pd.DataFrame) -> np.ndarray:
    """Return the features, with NaN where missing and a leading column of ones to count rows."""
    features = np.column_stack(
        [np.ones(len(chunk)), *(chunk[name].to_numpy(float) for name in FEATURES)]
    )
    return np.where(np.isfinite(features), features, np.nan)


def _compute_moments(chunk: pd.DataFrame) -> np.ndarray:
    """Compute the count, mean and sum of squared deviations per class and feature.

    The result is indexed by [statistic, class, `_to_feature_matrix` column].
    """
    class_mask = chunk[LABEL_COLUMN].to_numpy() == np.array([[0], [1]])
    features = np.where(class_mask[..., None], _to_feature_matrix(chunk), np.nan)
    count = np.isfinite(features).sum(axis=1)
    mean = np.nansum(features, axis=1) / np.maximum(count, 1)
    return np.array([count, mean, np.nansum((features - mean[:, None]) ** 2, axis=1)])


def _merge_moments(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    count = ours[0] + theirs[0]
    delta = theirs[1] - ours[1]
    weight = theirs[0] / np.maximum(count, 1)
    return np.array(
        [
            count,
            ours[1] + delta * weight,
            ours[2] + theirs[2] + delta**2 * ours[0] * weight,
        ]
    )


def _build_artefact(partial_moments: Iterable[np.ndarray]) -> str:
    return json.dumps(reduce(_merge_moments, partial_moments).tolist())


GAUSSIAN_NB_TRAINER = Trainer(
    reads=[*FEATURES, LABEL_COLUMN],
    fit=lambda chunks: _build_artefact(map(_compute_moments, chunks)),
    merge=lambda artefacts: _build_artefact(
        np.array(json.loads(artefact)) for artefact in artefacts
    ),
    settings={"added_variance": VARIANCE_SMOOTHING},
)


def _predict_probabilities(features: np.ndarray, artefact: str) -> np.ndarray:
    count, mean, sum_sq_dev = np.array(json.loads(artefact))
    n_negative, n_positive = count[:, 0]
    if not (n_negative and n_positive):
        return np.full(len(features), float(n_positive > 0))
    variance = sum_sq_dev / np.maximum(count, 1) + VARIANCE_SMOOTHING
    neg2_log_likelihood = np.log(variance) + (features[:, None] - mean) ** 2 / variance
    log_ratios = (neg2_log_likelihood[:, 0] - neg2_log_likelihood[:, 1])[
        :, count.all(axis=0)
    ] / 2
    return np.exp(
        -np.logaddexp(
            0, np.log(n_negative / n_positive) - np.nansum(log_ratios, axis=1)
        )
    )


def score_bayes(
    chunks: Iterator[pd.DataFrame], artefact: str | None
) -> Iterator[GroupOutput]:
    """Yield each row's class 1 probability, skipping features missing from it or either class."""
    for chunk in chunks:
        probabilities = (
            _predict_probabilities(_to_feature_matrix(chunk), artefact)
            if artefact
            else [None] * len(chunk)
        )
        yield {"patient_id": chunk["patient_id"], "probability": probabilities}


def custom_model_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a naive Bayes model per clinic, then score the held-out examinations."""
    training = get_labelled_dataset(spark, data_dir, TRAINING_FOLDS)
    store = copy_model_store(spark, data_dir)
    modelling.train_own(training, store, "bayes", "clinic", GAUSSIAN_NB_TRAINER)
    scored = modelling.apply_custom(
        get_examinations_dataset(spark, data_dir, HELD_OUT_FOLDS),
        store,
        "bayes",
        "clinic",
        score_bayes,
        "patient_id bigint, probability double",
        reads=["patient_id", *FEATURES],
        row_by_row=True,
    )
    return scored.select(
        "patient_id",
        F.col("partition_id").alias("clinic"),
        snap_to_zero(F.col("probability")).alias("probability"),
        "trained_rows",
    )
