"""Impute missing traffic levels from time of day and utilization."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, hour, isnotnull, lit

from curbrate.functions.clock import is_weekend
from curbrate.functions.parsing import TRAFFIC_LEVELS
from curbrate.models.training import HOLDOUT_DAYS, get_holdout_start
from curbrate.operators.features import FEATURES
from curbrate.workspace import materialize

_LEVELS = sorted(TRAFFIC_LEVELS.values())
# Context dimensions: utilization bin (width 0.1), hour of day and weekend flag.
_CONTEXT_SHAPE = (11, 24, 2)
# Pseudo-count of readings used to smooth each context toward its parent context.
_PRIOR_READINGS = 3


def traffic_imputation(
    readings: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the `predicted` level for clean readings that lack one or are in the holdout period.

    The model is trained only on the other readings, so known levels in the result form a test set.
    """
    df = materialize(
        readings.select("lot_id", "ts", "traffic", _context_index()), "situations"
    )
    is_train = isnotnull("traffic") & (
        col("ts") < get_holdout_start(df, "ts", holdout_days)
    )
    predicted = _fit_traffic_model(df.filter(is_train))
    return df.filter(~is_train).select(
        "lot_id", "ts", "traffic", predicted.alias("predicted")
    )


def impute_traffic(readings: DataFrame) -> DataFrame:
    """Return the lot ID and features of clean readings, with missing traffic levels imputed."""
    df = materialize(
        readings.select("lot_id", *FEATURES, _context_index()), "situations"
    )
    predicted = _fit_traffic_model(df.filter(isnotnull("traffic")))
    return df.withColumn("traffic", coalesce("traffic", predicted)).drop("situation")


def _context_index() -> Column:
    """Return a reading's flat index into an array of shape `_CONTEXT_SHAPE`."""
    _, num_hours, num_day_types = _CONTEXT_SHAPE
    utilization_bin = floor(col("utilization") * 10)
    index = (utilization_bin * num_hours + hour("ts")) * num_day_types + is_weekend(
        col("ts")
    ).cast("int")
    return index.cast("int").alias("situation")


def _fit_traffic_model(train_df: DataFrame) -> Column:
    """Count traffic levels per context and return a lookup expression for the most likely level."""
    counts = np.zeros((np.prod(_CONTEXT_SHAPE), len(_LEVELS)))
    for index, level, count in (
        train_df.groupBy("situation", "traffic").count().collect()
    ):
        counts[index, _LEVELS.index(level)] = count
    return lit(_predict_levels(counts))[col("situation")].cast("bigint")


def _predict_levels(counts: np.ndarray) -> list[int]:
    """Return the most likely level per context, backing off to coarser contexts for sparse data."""
    counts = counts.reshape(*_CONTEXT_SHAPE, len(_LEVELS))
    probabilities = np.full(len(_LEVELS), 1 / len(_LEVELS))
    for summed_axes in ((0, 1, 2), (1, 2), (2,), ()):
        smoothed_counts = (
            counts.sum(axis=summed_axes, keepdims=True)
            + _PRIOR_READINGS * probabilities
        )
        probabilities = smoothed_counts / smoothed_counts.sum(axis=-1, keepdims=True)
    return [_LEVELS[index] for index in probabilities.argmax(axis=-1).ravel()]
