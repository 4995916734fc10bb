"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbrate.plans.demand import queries as demand
from curbrate.plans.ingest import queries as ingest
from curbrate.plans.learning import queries as learning
from curbrate.plans.linear import queries as linear
from curbrate.plans.market import queries as market
from curbrate.plans.quality import queries as quality
from curbrate.plans.reports import queries as reports
from curbrate.plans.streams import queries as streams
from curbrate.plans.usage import queries as usage

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingest,
        linear,
        demand,
        reports,
        quality,
        usage,
        market,
        streams,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.getmodule(query) is module and not name.startswith("_")
}
