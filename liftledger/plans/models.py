"""Train and save the early-prediction models, and use them to score later cohorts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from liftledger.operators.prediction import is_holdout
from liftledger.scaling import checkpoint

log = logging.getLogger(__name__)


def train_and_evaluate(
    examples: DataFrame, train_fn: Callable[[DataFrame], PipelineModel], path: str
) -> DataFrame:
    """Train on non-holdout users, save the model to a new path, and score the holdout set."""
    examples = checkpoint(examples)
    model = train_fn(examples.filter(~is_holdout()))
    model.save(path)
    log.info("Stored the model at %s", path)
    return model.transform(examples.filter(is_holdout()))


def score(features: DataFrame, path: str) -> DataFrame:
    """Apply a saved model to the output of ``build_early_features``.

    The features must be computed at the same cohort age as the training features.
    """
    return PipelineModel.load(path).transform(features)
