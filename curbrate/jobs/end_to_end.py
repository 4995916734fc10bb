"""End-to-end pipeline from raw CSV records to the daily price series."""

from pyspark.sql import DataFrame

from curbrate.functions.pricing import PriceFormula, demand_price
from curbrate.jobs.loading import load_csv_records
from curbrate.operators.demand import with_price
from curbrate.operators.features import (
    get_accepted_lines,
    extract_reading_features,
    get_rejected_lines,
)
from curbrate.operators.price_history import build_price_series
from curbrate.operators.running_price import compute_running_prices
from curbrate.rules import LinearRule
from curbrate.sources.batch_tables import BatchTable
from curbrate.sources.feature_csv import read_csv_lines, write_feature_csv
from curbrate.sources.inbox import csv_line_stream
from curbrate.sources.outputs import replace_table
from curbrate.streaming.runtime import FEW_PARTITIONS_SETTINGS, for_each_batch
from curbrate.streaming.windows import aggregate_closed_windows
from curbrate.workspace import new_work_folder


def csv_to_daily_prices(
    records: DataFrame,
    folder: str,
    rule: LinearRule = LinearRule(),
    formula: PriceFormula = demand_price,
) -> DataFrame:
    """Run every stage and return the price series of all days published so far.

    Each run overwrites `readings`, `running_prices`, `export` and `rejected` in `folder`, and
    appends any missing closed days to `daily_prices`. The job is idempotent: it can be restarted
    at any point, or rerun with more files, without losing, duplicating or changing a day.
    """
    spark = records.sparkSession
    features = extract_reading_features(
        load_csv_records(records, f"{folder}/readings").accepted
    )

    # The files have no id to order readings within the same second.
    tie_breakers = ["occupancy", "capacity"]
    running_prices = compute_running_prices(
        features.select("file_id", "lot_id", "ts", *tie_breakers, "ratio"),
        rule,
        tie_breakers,
    )
    replace_table(running_prices.drop("ratio"), f"{folder}/running_prices")

    export_path = write_feature_csv(features, f"{folder}/export")
    replace_table(
        get_rejected_lines(read_csv_lines(spark, export_path)), f"{folder}/rejected"
    )

    accepted_stream = get_accepted_lines(csv_line_stream(spark, export_path))
    daily_prices = with_price(aggregate_closed_windows(accepted_stream), formula)
    table = BatchTable(spark, f"{folder}/daily_prices", daily_prices.schema)

    def append_new_days(batch_df: DataFrame, _: int) -> None:
        table.write(table.next_batch(), batch_df.join(table.read(), "t", "left_anti"))

    # Each export needs a new checkpoint. Resuming the last one would double-count its open day.
    checkpoint_dir = new_work_folder(spark, "export-stream")
    job = for_each_batch(
        daily_prices,
        checkpoint_dir,
        append_new_days,
        table.read,
        settings=FEW_PARTITIONS_SETTINGS,
    )
    return build_price_series(job.finish(), keys=[])
