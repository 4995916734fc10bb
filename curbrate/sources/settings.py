"""Load parameter sets from a settings table for tariff comparisons."""

from collections.abc import Iterator
from dataclasses import fields
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, forall

from curbrate.functions.pricing import is_finite
from curbrate.rules import LinearRule


def filter_finite_settings(settings_df: DataFrame) -> DataFrame:
    """Return the parameter sets whose double columns are all finite."""
    double_values = array(
        *(name for name, dtype in settings_df.dtypes if dtype == "double")
    )
    return settings_df.filter(forall(double_values, is_finite))


def iter_linear_rule_chunks(
    settings_df: DataFrame, size: int = 64
) -> Iterator[dict[int, LinearRule]]:
    """Yield rules for the finite parameter sets, keyed by `setting_id`, up to `size` per chunk."""
    param_names = [
        field.name for field in fields(LinearRule) if field.name in settings_df.columns
    ]
    rows = filter_finite_settings(settings_df).toLocalIterator()
    while chunk := list(islice(rows, size)):
        yield {
            row.setting_id: LinearRule(**{name: row[name] for name in param_names})
            for row in chunk
        }
