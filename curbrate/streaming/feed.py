"""Streaming jobs for the feature feed, whose `line_text` column holds a seven-field CSV line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from curbrate.functions import clock
from curbrate.functions.pricing import PriceFormula, demand_price
from curbrate.operators.demand import with_price
from curbrate.operators.features import (
    get_accepted_lines,
    conform_lines,
    filter_conforming,
    filter_nonconforming,
    get_rejected_lines,
)
from curbrate.sources.batch_tables import BatchTable
from curbrate.streaming.runtime import (
    FEW_PARTITIONS_SETTINGS,
    StreamJob,
    append_to_table,
    for_each_batch,
)
from curbrate.streaming.windows import aggregate_closed_windows


def write_quarantined_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Append rejected lines and their rejection reasons to `<folder>/quarantine`."""
    return append_to_table(get_rejected_lines(lines), folder, "quarantine")


def ingest_feed(lines: DataFrame, folder: str) -> StreamJob:
    """Append accepted lines, even late ones, to `<folder>/features`, partitioned by `reading_date`.

    Rejected lines go to `<folder>/quarantine`. Each line is read and parsed once.
    """

    def build_features(parsed_df: DataFrame) -> DataFrame:
        ts = col("ts")
        date_cols = {"day_key": clock.day_key(ts), "reading_date": ts.cast("date")}
        return (
            filter_conforming(parsed_df)
            .withColumns(date_cols)
            .withColumnRenamed("ts", "t")
        )

    spark = lines.sparkSession
    parsed_df = conform_lines(lines)
    features = BatchTable(
        spark, f"{folder}/features", build_features(parsed_df).schema, "reading_date"
    )
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", filter_nonconforming(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features.write(batch_id, build_features(batch_df))
        quarantine.write(batch_id, filter_nonconforming(batch_df))

    return for_each_batch(parsed_df, folder, write_batch, features.read)


def publish_pooled_prices(
    lines: DataFrame, folder: str, formula: PriceFormula = demand_price
) -> StreamJob:
    """Append each day's aggregates and final price to `<folder>/prices` once a later day starts."""
    prices_df = with_price(aggregate_closed_windows(get_accepted_lines(lines)), formula)
    job = append_to_table(prices_df, folder, "prices", FEW_PARTITIONS_SETTINGS)
    return job.alongside(write_quarantined_lines(lines, folder))


def capture_late_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Append the lines that `publish_pooled_prices` drops as late to `<folder>/late`.

    Spark only counts the rows dropped by a watermark, so this job tracks `stream_time` itself and
    persists it with each batch of late lines.
    """

    def filter_late_rows(df: DataFrame, watermark_seconds: int | None) -> DataFrame:
        stream_time = clock.from_epoch_seconds(lit(watermark_seconds).cast("bigint"))
        windowed_df = df.withColumns(
            {"t": clock.day_end(col("ts")), "stream_time": stream_time}
        )
        return windowed_df.filter(col("t") <= col("stream_time"))

    accepted_df = get_accepted_lines(lines)
    table = BatchTable(
        lines.sparkSession, f"{folder}/late", filter_late_rows(accepted_df, None).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = table.note(before=batch_id).get("stream_second")
        watermark = greatest(clock.epoch_seconds(F.max("ts")), lit(prev_watermark))
        table.write(
            batch_id,
            filter_late_rows(batch_df, prev_watermark),
            stream_second=batch_df.agg(watermark).first()[0],
        )

    return for_each_batch(accepted_df, folder, write_batch, table.read)
