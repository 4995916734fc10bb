"""Running price queries."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.jobs.running_price_table import RunningPriceTables
from curbrate.models.step_size import calibrate_step_size
from curbrate.operators import running_price
from curbrate.plans import inputs
from curbrate.rules import LinearRule
from curbrate.sources.settings import iter_linear_rule_chunks
from curbrate.sources.tables import read_table
from curbrate.workspace import new_work_folder


def _load_step_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.features(spark, data_dir).select(*running_price.STEP_COLUMNS)


def seed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial running price for every lot with at least one reading."""
    return running_price.seed_prices(_load_step_columns(spark, data_dir))


def linear_price(
    spark: SparkSession, data_dir: str, rule: LinearRule = LinearRule()
) -> DataFrame:
    """Compute each lot's bounded running price at every reading from the occupancy ratio."""
    prices = running_price.compute_running_prices(
        _load_step_columns(spark, data_dir), rule
    )
    return prices.select("lot_id", "seq", "obs_id", "ts", "price")


def linear_price_signed(
    spark: SparkSession, data_dir: str, target_ratio: float = 0.5
) -> DataFrame:
    """Compute the running price with signed steps, so it falls when occupancy is below target."""
    return linear_price(spark, data_dir, LinearRule(target_ratio=target_ratio))


def linear_price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon and how often the running price hits its cap, per parameter set and lot."""
    rule_chunks = iter_linear_rule_chunks(read_table(spark, data_dir, "price_settings"))
    return running_price.evaluate_running_price_scenarios(
        _load_step_columns(spark, data_dir), rule_chunks
    )


def linear_price_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches incrementally and return each lot's final running price state."""
    tables = RunningPriceTables(spark, new_work_folder(spark, "running-prices"))
    tables.catch_up(read_table(spark, data_dir, "lot_readings"))
    return tables.read().select(
        "lot_id", "readings", "last_ts", "price", "mean_price", "late_deliveries"
    )


def calibrate_linear_step(
    spark: SparkSession, data_dir: str, target: float = 20.0
) -> DataFrame:
    """Calibrate each lot's step size so that its mean running price matches `target`."""
    return calibrate_step_size(inputs.load_clean_readings(spark, data_dir), target)
