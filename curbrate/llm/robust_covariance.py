"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate uses the half of a group whose covariance has the smallest determinant, so outliers
cannot mask themselves by inflating it. It is found by concentration steps (C-steps; Rousseeuw and
Van Driessen, 1999), initialised at the medians: select the half nearest the current fit and refit.

A tight cluster of outliers in the initial half can trap the C-steps in a local minimum. Such a
cluster lies at one extreme of that half, usually along its principal axis. Two additional starts
therefore select the rows near each end of this axis, and the fit with the smallest determinant of
the three is used.

No task loads a whole group. Each block of rows aggregates its moments into shells (narrow distance
bins). A group's shells are then accumulated from the centre outward until they cover half its rows.
"""

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    lit,
    median,
    min_by,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbrate.llm.batches import Batches, run_bounds
from curbrate.llm.joins import salted_join
from curbrate.workspace import materialize

# The `whitening` matrix transforms offsets from `centre` so that they have identity covariance.
_FITS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "start": pa.int32(),
        "rows": pa.int64(),
        "centre": pa.list_(pa.float64()),
        "whitening": pa.list_(pa.list_(pa.float64())),
        "log_determinant": pa.float64(),
        "is_final": pa.bool_(),
    }
)
_BLOCK_ROWS = 32_768
_SHELLS_PER_DOUBLING = 8
# A fit has converged when a step lowers its log-determinant by less than this.
_TOLERANCE = 0.01
# Fraction of normally distributed rows covered by the final reweighting, which extends the best half.
_REWEIGHTED_SHARE = 0.975
# Distance from the centre to each end of an axis, in standard deviations.
_END_DEVIATIONS = 2


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for `dof` degrees of freedom (Wilson-Hilferty)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def fit_robust_covariance(points: DataFrame, width: int) -> DataFrame:
    """Fit each `group` of `points` and return its `centre`, `whitening` and number of `rows`.

    A `point` is an array of `width` finite doubles, scaled so that differences below 1 are
    negligible. The covariance is regularised by adding the identity matrix, which keeps the fit
    well defined for tiny groups, constant features, and groups dominated by one duplicated row.
    """
    blocks = points.withColumn(
        "block", expr(f"monotonically_increasing_id() DIV {_BLOCK_ROWS}")
    )
    flat_points = flatten(collect_list("point")).alias("points")
    blocks = materialize(
        blocks.groupBy("group", "block").agg(flat_points), "point-blocks"
    )
    moment_columns = [f"moment_{i}" for i in range((width + 1) * (width + 2) // 2)]
    schema = ", ".join(
        [
            "group string, start int, shell long",
            *(f"{m} double" for m in moment_columns),
        ]
    )

    fits = materialize(_initial_median_fits(points, width), "first-fits")
    converged = []
    while True:
        shells = (
            salted_join(blocks, fits, "group", "rows", "block")
            .select("group", "start", "points", "centre", "whitening")
            .mapInArrow(lambda batches: _shell_moments(batches, moment_columns), schema)
            .groupBy("group", "start", "shell")
            .agg(array(*map(F.sum, moment_columns)).alias("moments"))
            .groupBy("group", "start")
            .agg(sort_array(collect_list(struct("shell", "moments"))).alias("shells"))
        )
        updated = shells.join(fits, ["group", "start"])
        updated = materialize(
            updated.mapInArrow(_refit_all, from_arrow_schema(_FITS_SCHEMA)), "fits"
        )
        converged.append(updated.where("is_final"))
        fits = updated.where("NOT is_final")
        if fits.isEmpty():
            return materialize(
                _select_best_fits(reduce(DataFrame.unionByName, converged)), "best-fits"
            )


def squared_mahalanobis(point: Column, width: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from the fit in the same row."""
    offsets = [point[i] - col("centre")[i] for i in range(width)]
    axes = (col("whitening")[i] for i in range(width))
    return sum(sum(axis[i] * offsets[i] for i in range(width)) ** 2 for axis in axes)


def _initial_median_fits(points: DataFrame, width: int) -> DataFrame:
    # An exact median holds every distinct value in memory, so round first to reduce cardinality.
    medians = (median(floor(col("point")[i] * 10 + 0.5)) / 10 for i in range(width))
    identity_rows = (
        f"array({', '.join(f'{value}D' for value in row)})" for row in np.eye(width)
    )
    return points.groupBy("group").agg(
        lit(0).alias("start"),
        count("*").alias("rows"),
        array(*medians).alias("centre"),
        array(*map(expr, identity_rows)).alias("whitening"),
        lit(math.inf).alias("log_determinant"),
    )


def _select_best_fits(fits: DataFrame) -> DataFrame:
    """Select each group's minimum-determinant fit. Later starts must improve by over the tolerance."""
    sort_key = struct(col("log_determinant") + _TOLERANCE * col("start"), "start")
    best = min_by(struct("rows", "centre", "whitening"), sort_key).alias("best")
    return fits.groupBy("group").agg(best).select("group", "best.*")


def _shell_moments(
    batches: Batches, moment_columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the row count and the sums of offsets and offset products for each block and shell."""
    for batch in batches:
        block_indices, shell_ids, sums = [], [], []
        for block_index, (points, centre, whitening) in enumerate(
            zip(*batch.columns[2:])
        ):
            offsets = (
                points.values.to_numpy().reshape(-1, len(centre))
                - centre.values.to_numpy()
            )
            axes = whitening.values.flatten().to_numpy().reshape(len(centre), -1)
            shells = _shell_index(((offsets @ axes.T) ** 2).sum(axis=1))
            order = np.argsort(shells, kind="stable")
            starts = run_bounds(shells[order])[:-1]
            factors = np.column_stack([np.ones(len(order)), offsets[order]])
            left, right = np.triu_indices(factors.shape[1])
            block_indices += [block_index] * len(starts)
            shell_ids.append(shells[order[starts]])
            sums.append(np.add.reduceat(factors[:, left] * factors[:, right], starts))
        keys = batch.select(["group", "start"]).take(block_indices)
        columns = [*keys.columns, np.concatenate(shell_ids), *np.concatenate(sums).T]
        yield pa.record_batch(columns, [*keys.column_names, "shell", *moment_columns])


def _shell_index(squared_distances: np.ndarray | float) -> np.ndarray:
    return np.floor(_SHELLS_PER_DOUBLING * np.log2(squared_distances + 2**-6)).astype(
        np.int64
    )


def _refit_all(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = (batch[i : i + 1].to_pylist()[0] for i in range(len(batch)))
        yield pa.RecordBatch.from_pylist(
            [updated for fit in fits for updated in _next_fits(fit)], _FITS_SCHEMA
        )


def _next_fits(fit: dict) -> Iterator[dict]:
    """Yield the updated `fit` and, after a group's first step, the two additional starts."""
    updated = _refit(fit)
    yield updated
    if fit["start"] == 0 and fit["log_determinant"] == math.inf:
        _, inverse_stddevs, axes = np.linalg.svd(updated["whitening"])
        end_offset = _END_DEVIATIONS * axes[-1] / inverse_stddevs[-1]
        projection = np.outer(axes[-1], axes[-1]).tolist()
        restart_fit = updated | {"whitening": projection, "log_determinant": math.inf}
        for start, shift in enumerate((end_offset, -end_offset), 1):
            yield restart_fit | {
                "start": start,
                "centre": (updated["centre"] + shift).tolist(),
            }


def _refit(fit: dict) -> dict:
    """Run one C-step. On convergence, return the final fit reweighted over all inliers."""
    shells = np.array([shell["shell"] for shell in fit["shells"]])
    moments = np.array([shell["moments"] for shell in fit["shells"]])
    counts, width = moments[:, 0], len(fit["centre"])
    support_size = min(fit["rows"], fit["rows"] // 2 + 2)
    weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    shift, covariance = _estimate_mean_covariance(
        weights @ moments, width, support_size / fit["rows"]
    )
    log_determinant = np.linalg.slogdet(covariance)[1]
    is_final = bool(log_determinant > fit["log_determinant"] - _TOLERANCE)
    if is_final:
        is_inlier = shells <= _shell_index(
            chi_square_quantile(_REWEIGHTED_SHARE, width)
        )
        shift, covariance = _estimate_mean_covariance(
            np.maximum(weights, is_inlier) @ moments, width, _REWEIGHTED_SHARE
        )
    return {
        "group": fit["group"],
        "start": fit["start"],
        "rows": fit["rows"],
        "centre": (fit["centre"] + shift).tolist(),
        "whitening": np.linalg.inv(np.linalg.cholesky(covariance)).tolist(),
        "log_determinant": log_determinant,
        "is_final": is_final,
    }


def _estimate_mean_covariance(
    moments: np.ndarray, width: int, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean offset and consistency-corrected covariance from the innermost `fraction` of rows."""
    products = np.zeros((width + 1, width + 1))
    left, right = np.triu_indices(width + 1)
    products[left, right] = products[right, left] = moments / moments[0]
    mean = products[0, 1:]
    covariance = products[1:, 1:] - np.outer(mean, mean)
    if fraction < 1:
        cutoff = chi_square_quantile(fraction, width) / (width + 2)
        covariance *= fraction / _wilson_hilferty_distribution(width + 2).cdf(
            cutoff ** (1 / 3)
        )
    return mean, covariance + np.eye(width)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))
