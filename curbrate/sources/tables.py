"""Schemas and reader for the input tables stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "lot_readings": """
        obs_id bigint, system_code_number string, last_updated_date string,
        last_updated_time string, occupancy bigint, capacity bigint, queue_length bigint,
        traffic_condition_nearby string, is_special_day bigint, vehicle_type string,
        received_at timestamp_ntz, batch_no int""",
    "reading_files": "file_id bigint, file_name string, content string",
    "feature_lines": "line_id bigint, batch_no int, line_text string",
    "timed_lines": "line_id bigint, received_at timestamp_ntz, line_text string",
    "lots": """
        lot_id string, town string, district string, latitude double, longitude double,
        listed_capacity bigint, notes string""",
    "posted_rates": "rate_id bigint, lot_id string, observed_at timestamp_ntz, hourly_rate double",
    "price_trials": """
        trial_id bigint, lot_id string, hour_start timestamp_ntz, is_special_day bigint,
        tried_rate double, occupancy bigint, capacity bigint""",
    "price_settings": """
        setting_id bigint, setting_name string, step_size double, start_price double,
        floor_price double, ceiling_price double, occupancy_weight double, queue_weight double,
        traffic_weight double, special_weight double, sensitivity double, base_price double""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using the schema declared for it in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
