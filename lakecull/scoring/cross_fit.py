"""Compute out-of-fold logistic regression scores for every row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import freeze

log = logging.getLogger(__name__)

NUM_FOLDS = 3
# If any fold has fewer examples of either class, all scores fall back to the overall positive rate.
MIN_LABELS_PER_FOLD = 5

_NUM_HASHED_FEATURES = 128


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input feature columns. Numeric features must not be null."""

    numeric: Sequence[str]
    categorical: Sequence[str]


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics for the out-of-fold scores of labelled rows."""

    labelled_rows: int
    positive_share: float | None
    mean_score: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class ScoringResult:
    rows: DataFrame
    quality: EvaluationMetrics


def cross_fit(
    df: DataFrame,
    label: str,
    features: FeatureColumns,
    fold_key: Column,
    model_path: str | None = None,
) -> ScoringResult:
    """Add ``score``, the probability that the boolean ``label`` is true.

    Rows are hashed into folds by ``fold_key``, and each fold is scored by a model trained on the other folds. Rows
    with a null label are scored but excluded from training. If ``model_path`` is set, an additional model is trained
    on all labelled rows and saved there for later use.
    """
    label_col = F.col(label)
    folds_df = df.withColumns(
        {
            "_fold": F.pmod(F.xxhash64(fold_key), F.lit(NUM_FOLDS)),
            "_label": label_col.cast("double"),
        }
    )
    label_counts = (
        F.count_if((F.col("_fold") == fold) & (label_col == value))
        for fold in range(NUM_FOLDS)
        for value in (True, False)
    )
    min_label_count = F.least(*label_counts)
    examples = freeze(
        folds_df,
        scarcest=min_label_count,
        labelled=F.count("_label"),
        share=F.avg("_label"),
    )
    positive_rate = examples.measures["share"]
    has_enough_labels = examples.measures["scarcest"] >= MIN_LABELS_PER_FOLD

    def fit_model(holdout_fold: int | None) -> PipelineModel:
        pipeline = (
            _build_logistic_pipeline(features)
            if has_enough_labels
            else _build_constant_pipeline(
                0.5 if positive_rate is None else positive_rate
            )
        )
        return pipeline.fit(
            examples.rows.where(
                label_col.isNotNull() & ~F.col("_fold").eqNullSafe(holdout_fold)
            )
        )

    def score_fold(fold: int) -> DataFrame:
        return (
            fit_model(fold)
            .transform(examples.rows.where(F.col("_fold") == fold))
            .select(*df.columns, "score")
        )

    tasks = [partial(score_fold, fold) for fold in range(NUM_FOLDS)]
    if model_path:
        tasks.append(lambda: fit_model(None).save(model_path))
    scored = union_all(run_concurrently(df.sparkSession, *tasks)[:NUM_FOLDS])
    scored = freeze(
        scored, mean_score=F.avg(F.when(label_col.isNotNull(), F.col("score")))
    )

    auc = _area_under_roc(scored.rows, label_col) if has_enough_labels else None
    metrics = EvaluationMetrics(
        examples.measures["labelled"], positive_rate, scored.measures["mean_score"], auc
    )
    log.info("Held-out quality for %s: %s", label, metrics)
    return ScoringResult(scored.rows, metrics)


def _build_logistic_pipeline(features: FeatureColumns) -> Pipeline:
    """Build a logistic GLM. With few features, IRLS converges in a few passes where gradient methods need dozens."""
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features.categorical),
                outputCol="_hashed",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*features.numeric, "_hashed"], outputCol="_features"
            ),
            GeneralizedLinearRegression(
                family="binomial",
                featuresCol="_features",
                labelCol="_label",
                predictionCol="score",
                regParam=0.01,
                tol=0.01,
            ),
        ]
    )


def _build_constant_pipeline(score: float) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {score!r}D AS score FROM __THIS__")
        ]
    )


def _area_under_roc(scored_df: DataFrame, label_col: Column) -> float:
    labelled_df = scored_df.where(label_col.isNotNull()).select(
        "score", label_col.cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
