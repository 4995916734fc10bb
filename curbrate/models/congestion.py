"""Predict the risk that a lot is congested at its next reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    hour,
    isnotnull,
    zeroifnull,
)

from curbrate.functions.clock import is_weekend
from curbrate.models.training import (
    HOLDOUT_DAYS,
    MILLION,
    get_holdout_start,
    to_millionths,
)
from curbrate.operators.cleaning import CONGESTION_THRESHOLD
from curbrate.operators.holds import with_next_reading
from curbrate.workspace import materialize

# Pseudo-count of zero-change readings that shrinks each time slot's mean change toward zero.
_DRIFT_PRIOR = 2
# Projections range from -1 to 2, so this width gives at most 151 bins.
_BIN_WIDTH = 0.02


def predict_congestion_risk(
    readings: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the predicted `risk` and actual outcome for each clean reading in the holdout period.

    The next utilization is projected as the current value plus the lot's mean change at that hour.
    The risk is the fraction of training readings in the same projection bin that led to congestion.
    """
    pairs = with_next_reading(readings, columns=["ts", "utilization"])
    pairs = materialize(
        pairs.select("lot_id", "ts", "utilization", "next_ts", "next_utilization"),
        "reading-pairs",
    )
    cutoff = get_holdout_start(pairs, "ts", holdout_days)
    examples = pairs.filter(isnotnull("next_ts")).withColumns(
        {
            "hour": hour("ts"),
            "weekend": is_weekend(col("ts")),
            "congested_next": col("next_utilization") >= CONGESTION_THRESHOLD,
        }
    )
    train_df = examples.filter(col("next_ts") < cutoff)

    slot_keys = ["hour", "weekend", "lot_id"]
    change = to_millionths(col("next_utilization") - col("utilization"))
    drifts = train_df.groupBy(*slot_keys).agg(
        (F.sum(change) / MILLION / (count("*") + _DRIFT_PRIOR)).alias("drift")
    )

    def with_projection_bin(df: DataFrame) -> DataFrame:
        projection = col("utilization") + zeroifnull("drift")
        return df.join(drifts, slot_keys, "left").withColumn(
            "bin", floor(projection / _BIN_WIDTH)
        )

    bin_counts = (
        with_projection_bin(train_df)
        .groupBy("bin")
        .agg(count_if("congested_next").alias("congested"), count("*").alias("seen"))
    )
    # Smooth each bin with one pseudo-observation, labeled by whether its midpoint is congested.
    prior = ((col("bin") + 0.5) * _BIN_WIDTH >= CONGESTION_THRESHOLD).cast("double")
    risk = (zeroifnull("congested") + prior) / (zeroifnull("seen") + 1)
    return (
        with_projection_bin(examples.filter(col("ts") >= cutoff))
        .join(broadcast(bin_counts), "bin", "left")
        .select("lot_id", "ts", "congested_next", risk.alias("risk"))
    )
