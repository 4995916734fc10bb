"""Audit the impact of late and faulty input on daily prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from curbrate.functions.pricing import Figures, PriceFormula, demand_price
from curbrate.operators.demand import aggregate_window_metrics
from curbrate.operators.features import get_accepted_lines


def audit_published_prices(
    lines: DataFrame, formula: PriceFormula = demand_price
) -> DataFrame:
    """Compare each day's price from all stored feed lines with its price from on-time lines only.

    `status` is `open` until a later day begins. After that it indicates whether the stream
    included none (`missed`), some (`short`) or all (`complete`) of the day's lines.

    A day closes once a line for a later day arrives, so `batch_no` determines which lines the
    stream included. The unpartitioned windows process only one row per batch and day.
    """
    batch_window = Window.orderBy("batch_no")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    is_late = col("t") < F.max("t").over(batch_window.rangeBetween(start, -1))
    is_closed = col("t") < F.max("t").over(batch_window.rangeBetween(start, end))
    all_metrics = Figures.columns("all_")
    published_metrics = Figures.columns("published_")
    status = (
        when(~col("is_closed"), "open")
        .when(published_metrics.queue_count.isNull(), "missed")
        .when(published_metrics.queue_count < all_metrics.queue_count, "short")
        .otherwise("complete")
    )
    is_published = col("is_closed") & ~col("is_late")
    return (
        aggregate_window_metrics(get_accepted_lines(lines), ["batch_no"])
        .withColumns({"is_closed": is_closed, "is_late": is_late.eqNullSafe(True)})
        .groupBy("t", "is_closed")
        .agg(
            *Figures.columns().pooled().named("all_"),
            *Figures.columns().only_if(is_published).pooled().named("published_"),
        )
        .select(
            "t",
            all_metrics.queue_count.alias("all_lines"),
            zeroifnull(published_metrics.queue_count).alias("published_lines"),
            formula(all_metrics).alias("restated_price"),
            when(published_metrics.queue_count > 0, formula(published_metrics)).alias(
                "published_price"
            ),
            status.alias("status"),
        )
    )


def audit_repairs(raw_prices: DataFrame, repaired_prices: DataFrame) -> DataFrame:
    """Compare each lot's daily price from raw readings with its price from repaired readings.

    A day priced on only one side has a zero reading count and a null price on the other.
    """

    def select_prefixed(prices: DataFrame, prefix: str) -> DataFrame:
        selected = prices.select("lot_id", "t", "queue_count", "price")
        return selected.toDF("lot_id", "t", f"{prefix}_readings", f"{prefix}_price")

    joined = select_prefixed(raw_prices, "sent").join(
        select_prefixed(repaired_prices, "repaired"), ["lot_id", "t"], "full"
    )
    return joined.fillna(0, ["sent_readings", "repaired_readings"])
