"""Queries that train and evaluate models on historical readings."""

from pyspark.sql import DataFrame, SparkSession

from curbrate.models import (
    congestion,
    elasticity,
    forecast,
    policy,
    segments,
    traffic,
    trials,
)
from curbrate.models.demand_weights import PREDICTORS, fit_weights
from curbrate.models.trial_policy import fit_trial_policy
from curbrate.operators.audit import audit_repairs
from curbrate.operators.competition import competitor_prices
from curbrate.operators.demand import compute_lot_prices
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.plans import inputs
from curbrate.sources.tables import read_table


def fit_demand_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress utilization on queue, traffic, special days and vehicle weight across all lots."""
    model = fit_weights(inputs.load_clean_readings(spark, data_dir))
    terms = model.unpivot("readings", ["intercept", *PREDICTORS], "term", "weight")
    return terms.select("term", "weight", "readings")


def fit_demand_weights_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit demand weights per lot, with a ridge penalty to handle lots with little history."""
    models = fit_weights(
        inputs.load_clean_readings(spark, data_dir), ["lot_id"], ridge=1.0
    )
    weight_cols = ["w_queue", "w_traffic", "w_special", "w_vehicle"]
    return models.withColumnsRenamed(dict(zip(PREDICTORS, weight_cols, strict=True)))


def utilization_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lot's hourly utilization for the last week from the preceding weeks."""
    return forecast.utilization_forecast(inputs.load_clean_readings(spark, data_dir))


def congestion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading in the last week, predict the risk of a nearly full lot at the next one."""
    return congestion.predict_congestion_risk(
        inputs.load_clean_readings(spark, data_dir)
    )


def traffic_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict traffic levels where they are missing, and for the last week as a test set."""
    return traffic.traffic_imputation(inputs.load_clean_readings(spark, data_dir))


def demand_price_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's daily price before and after data cleaning and traffic imputation."""
    repaired = compute_lot_prices(
        traffic.impute_traffic(inputs.load_clean_readings(spark, data_dir))
    )
    return audit_repairs(inputs.daily_prices(spark, data_dir), repaired)


def lot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lots by daily profile into four segments that can each share pricing parameters."""
    return segments.lot_segments(
        segments.compute_daily_profiles(inputs.load_clean_readings(spark, data_dir))
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each town's elasticity of utilization with respect to the posted rate."""
    rates = elasticity.get_daily_rates(read_table(spark, data_dir, "posted_rates"))
    response_stats = elasticity.compute_lot_response_stats(
        inputs.load_clean_readings(spark, data_dir), rates
    )
    return elasticity.estimate_town_elasticities(
        response_stats, read_table(spark, data_dir, "lots")
    )


def learned_price_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn prices per lot and hour that avoid underuse and congestion, given its competitors."""
    return policy.build_price_policy(
        inputs.load_clean_readings(spark, data_dir),
        read_table(spark, data_dir, "posted_rates"),
        read_table(spark, data_dir, "lots"),
    )


def price_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the policy model's utilization predictions on trial rates from a held-out week."""
    return policy.evaluate_response_model(
        inputs.load_clean_readings(spark, data_dir),
        read_table(spark, data_dir, "posted_rates"),
        read_table(spark, data_dir, "lots"),
        trials.filter_valid_trials(read_table(spark, data_dir, "price_trials")),
    )


def trial_price_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trial rate per lot and hour that most often avoided underuse and congestion."""
    return fit_trial_policy(
        inputs.load_clean_readings(spark, data_dir),
        read_table(spark, data_dir, "posted_rates"),
        read_table(spark, data_dir, "lots"),
        trials.filter_valid_trials(read_table(spark, data_dir, "price_trials")),
    )


def price_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the underuse and congestion each model would cause, from randomized price trials."""
    lots = read_table(spark, data_dir, "lots")
    return trials.evaluate_models(
        trials.filter_valid_trials(read_table(spark, data_dir, "price_trials")),
        inputs.load_timestamped_running_prices(spark, data_dir),
        competitor_prices(
            inputs.daily_prices(spark, data_dir), Neighbourhoods.of(lots)
        ),
        lots,
    )
