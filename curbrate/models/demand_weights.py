"""Linear regressions of utilization on the demand model's features.

A single aggregation computes each group's means and covariances. The four normal equations are then
solved with column expressions, so fitting one model per lot needs only one row per lot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, when

PREDICTORS = ("queue_length", "traffic", "is_special_day", "vehicle_weight")

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_weights(
    readings: DataFrame, keys: Sequence[str] = (), ridge: float = 0.0
) -> DataFrame:
    """Fit a regression per key, returning the `readings` count, `intercept` and predictor weights.

    Each weight column is named after its predictor. The fit minimizes the squared errors plus
    `ridge` times the squared weights, and the coefficients are null if the solution isn't unique.
    Clean readings with a missing predictor are dropped.
    """
    columns = [*PREDICTORS, "utilization"]
    num_predictors = len(PREDICTORS)
    count = F.count("*")
    upper_indices = [
        (i, j) for i in range(num_predictors) for j in range(i, num_predictors + 1)
    ]
    moments = (
        readings.dropna(subset=PREDICTORS)
        .groupBy(*keys)
        .agg(
            count.alias("readings"),
            *(avg(name).alias(f"mean_{name}") for name in columns),
            *(
                (covar_pop(columns[i], columns[j]) * count + ridge * (i == j)).alias(
                    _matrix_entry_name(i, j)
                )
                for i, j in upper_indices
            ),
        )
    )
    weighted_sum = sum(col(name) * col(f"mean_{name}") for name in PREDICTORS)
    intercept = (col("mean_utilization") - weighted_sum).alias("intercept")
    solution = _solve_linear_system(moments, 0.0 if ridge else _COLLINEARITY_TOLERANCE)
    return solution.select(*keys, "readings", intercept, *PREDICTORS)


def _matrix_entry_name(row: int, column: int) -> str:
    return f"a_{row}_{column}"


def _solve_linear_system(system: DataFrame, pivot_tolerance: float) -> DataFrame:
    """Solve a symmetric system (upper triangle and right-hand side) by Gaussian elimination.

    A numerically zero pivot is set to null, which propagates to every weight.
    """

    def entry(row: int, column: int) -> Column:
        return col(_matrix_entry_name(row, column))

    num_predictors = len(PREDICTORS)
    system = system.withColumns(
        {f"min_pivot_{i}": entry(i, i) * pivot_tolerance for i in range(num_predictors)}
    )
    for k in range(num_predictors):
        pivot = when(entry(k, k) > col(f"min_pivot_{k}"), entry(k, k))
        reduced = {
            _matrix_entry_name(i, j): entry(i, j) - entry(k, i) * entry(k, j) / pivot
            for i in range(k + 1, num_predictors)
            for j in range(i, num_predictors + 1)
        }
        system = system.withColumns({_matrix_entry_name(k, k): pivot, **reduced})
    for i in reversed(range(num_predictors)):
        solved_terms = sum(
            entry(i, j) * col(PREDICTORS[j]) for j in range(i + 1, num_predictors)
        )
        system = system.withColumn(
            PREDICTORS[i], (entry(i, num_predictors) - solved_terms) / entry(i, i)
        )
    return system
