"""A text quality classifier trained with positive-unlabelled (PU) learning.

The class prior, the fraction of good texts in the corpus, is estimated first. The negative-class
risk is then the risk on all texts minus the positives' contribution. The model minimises the
resulting unbiased risk, with that difference kept non-negative (Kiryo, Niu, du Plessis and
Sugiyama, 2017). It is additive, with a piecewise linear function per feature in `text_features`.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    when,
    zip_with,
)

from tickerloom.functions.columns import nested_literal
from tickerloom.llm.frames import bounded_sample, row_key, text_or_empty, row_as_struct
from tickerloom.llm.risk import (
    Loss,
    make_loss_fn,
    compute_loss_sums,
    mean_loss,
    minimise_risk,
)
from tickerloom.llm.sums import sum_arrays
from tickerloom.llm.text_traits import FEATURE_NAMES, extract_features
from tickerloom.operators.rows import lookup_join, matching_rows
from tickerloom.runtime import materialize, repartition_if_small

# Maximum number of positive training rows. Also caps the unlabelled sample used for the warm start.
SAMPLE_ROWS = 30_000
# Breakpoints of each feature's piecewise linear function.
KNOTS = (0.0, 0.1, 0.25, 0.5, 0.75)
SCORE_BINS = 1000

log = logging.getLogger(__name__)


class QualityModel(NamedTuple):
    """`weights` has one entry per feature and knot, then the bias; `risk` is the training risk."""

    weights: np.ndarray
    prior: float | None = None
    risk: float | None = None

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good, given its `text_features`."""
        knots = nested_literal(KNOTS, "array<double>")
        slopes = self.weights[:-1].reshape(-1, len(KNOTS)).tolist()
        effects = zip_with(
            features,
            nested_literal(slopes, "array<array<double>>"),
            lambda value, feature_slopes: zip_with(
                knots,
                feature_slopes,
                lambda knot, slope: slope * greatest(value - knot, lit(0.0)),
            ),
        )
        margin = aggregate(
            flatten(effects), lit(float(self.weights[-1])), lambda a, b: a + b
        )
        return 1 / (1 + exp(-margin))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter any corpus to rows whose `text` scores at least 0.5, without a shuffle."""
        return docs.filter(self.score(text_features("text")) >= 0.5)


def text_features(text_col: str) -> Column:
    """Return the feature array for a text column, in `FEATURE_NAMES` order."""

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, extract_features(texts).ravel())

    return arrow_udf(to_feature_lists, "array<float>")(text_or_empty(text_col))


def extract_doc_features(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Materialize each row's `doc_id` and features (`traits`). Null text is treated as empty."""
    measured = repartition_if_small(docs).select(
        "doc_id", text_features("text").alias("traits"), *extra_cols
    )
    return materialize(measured, "traits")


def train_quality(
    measured: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train on the feature table `measured`, using each `doc_id` in `trusted_ids` as a positive.

    The risk uses at most `sample_rows` positives and all unlabelled rows, which Spark aggregates at
    each step. The unlabelled sample only provides the initial weights and the ranking models for
    the prior, which is estimated over all rows. Null, duplicate and unknown trusted IDs are ignored.
    If no trusted document is in the corpus, a warning is logged and every text scores 0.5.
    """
    measured = measured.select("doc_id", "traits")
    positive_df = materialize(
        matching_rows(measured, trusted_ids, ["doc_id"]), "trusted"
    )
    positives, positive_folds = _sample_design_matrix(positive_df, sample_rows)
    if not len(positives):
        log.warning("no trusted document is in the corpus; all texts score 0.5")
        return QualityModel(np.zeros(positives.shape[1]))
    unlabelled, unlabelled_folds = _sample_design_matrix(measured, sample_rows)

    # Use out-of-fold scores, since a model overestimates the positives it was trained on.
    train_splits = (
        (
            positives[positive_folds != k],
            make_loss_fn(unlabelled[unlabelled_folds != k]),
        )
        for k in (0, 1)
    )
    fold0_model, fold1_model = (
        QualityModel(minimise_risk(*split, prior=None)[0]) for split in train_splits
    )
    features = col("traits")
    oof_score = when(_assign_fold() == 0, fold0_model.score(features)).otherwise(
        fold1_model.score(features)
    )
    prior = _estimate_prior(
        *(_compute_tail_fractions(df, oof_score) for df in (positive_df, measured))
    )
    initial_weights, _ = minimise_risk(positives, make_loss_fn(unlabelled), prior)
    weights, risk = minimise_risk(
        positives, partial(_compute_corpus_loss, measured), prior, initial_weights
    )
    return QualityModel(weights, prior, risk)


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` label (1 if score >= 0.5).

    Scores depend only on the full text, so identical texts get the same score, including null or
    empty ones. Rows with null or duplicate IDs are scored normally. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    measured = extract_doc_features(docs)
    score = train_quality(measured, trusted_ids, sample_rows).score(col("traits"))
    scored = measured.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_bad_quality(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the full rows that `classify_quality` predicts as good, extracting features once."""
    measured = extract_doc_features(docs, row_key())
    score = train_quality(measured, trusted_ids, sample_rows).score(col("traits"))
    rejected_keys = materialize(
        measured.filter(score < 0.5).select("key").distinct(), "rejected"
    )
    keyed_df = docs.select(row_as_struct(), row_key())
    return lookup_join(keyed_df, rejected_keys, ["key"], "left_anti").select("row.*")


def _compute_corpus_loss(measured: DataFrame, weights: np.ndarray) -> Loss:
    def compute_batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            compute_loss_sums(_build_design_matrix(batch["traits"]), weights)
            for batch in batches
        )

    dim = len(weights)
    return mean_loss(
        sum_arrays(measured.select("traits"), compute_batch_sums, 2 + dim + dim**2), dim
    )


def _build_design_matrix(feature_lists: pa.Array) -> np.ndarray:
    """Expand each feature list into hinge basis values and append a bias column."""
    features = feature_lists.flatten().to_numpy().reshape(-1, 1)
    hinges = np.maximum(features - np.array(KNOTS), 0).reshape(
        -1, len(FEATURE_NAMES) * len(KNOTS)
    )
    return np.pad(hinges, ((0, 0), (0, 1)), constant_values=1)


def _assign_fold() -> Column:
    """Assign fold 0 or 1 by hashing the features, so duplicate texts share a fold."""
    return pmod(F.hash("traits"), lit(2))


def _sample_design_matrix(
    df: DataFrame, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample rows and return their design matrix and fold assignments."""
    sample = bounded_sample(df, sample_rows, "doc_id", "traits").select(
        "traits", _assign_fold()
    )
    feature_lists, folds = sample.toArrow().columns
    return _build_design_matrix(feature_lists.combine_chunks()), folds.to_numpy()


def _compute_tail_fractions(df: DataFrame, score: Column) -> tuple[np.ndarray, int]:
    """Return the fraction of rows in or above each score bin (descending) and the row count."""
    score_bin = floor(score * SCORE_BINS)
    counts = np.zeros(SCORE_BINS + 1)
    for bin_idx, count in df.groupBy(score_bin).count().collect():
        counts[bin_idx] = count
    return np.cumsum(counts[::-1]) / counts.sum(), int(counts.sum())


def _estimate_prior(
    positive_stats: tuple[np.ndarray, int], corpus_stats: tuple[np.ndarray, int]
) -> float:
    """Estimate the prior by best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).

    Above a threshold that only positives reach, the ratio of the corpus tail fraction to the
    positive tail fraction equals the prior. The threshold is chosen to minimise the upper
    confidence bound of that ratio.
    """
    (positive_tail, n_positive), (corpus_tail, n_corpus) = positive_stats, corpus_stats
    valid_bins = positive_tail > 0
    error_bound = sum(np.sqrt(np.log(40) / (2 * n)) for n in (n_positive, n_corpus))
    best_bin = np.argmin(
        (corpus_tail[valid_bins] + error_bound) / positive_tail[valid_bins]
    )
    return min(
        float(corpus_tail[valid_bins][best_bin] / positive_tail[valid_bins][best_bin]),
        1.0,
    )
