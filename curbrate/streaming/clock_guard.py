"""Filter out future-dated readings before they affect a job's watermark or per-lot state."""

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame

from curbrate.operators.clock_faults import MAX_CLOCK_SKEW, is_future_dated
from curbrate.operators.features import parse_raw_timestamp
from curbrate.streaming.runtime import StreamJob, append_to_table


def guard_clock(
    raw: DataFrame,
    folder: str,
    start: Callable[[DataFrame, str], StreamJob],
    max_lead: timedelta = MAX_CLOCK_SKEW,
) -> StreamJob:
    """Start a job on the raw readings whose event time is at most `max_lead` after their arrival.

    A second query rereads the source and appends the other readings unchanged to `<folder>/ahead`.
    The check depends only on the row, so restarts and backlogs don't change its result.
    """
    is_future = is_future_dated(parse_raw_timestamp(), max_lead)
    with ExitStack() as cleanup_on_error:
        job = cleanup_on_error.enter_context(start(raw.filter(~is_future), folder))
        combined_job = job.alongside(
            append_to_table(raw.filter(is_future), folder, "ahead")
        )
        cleanup_on_error.pop_all()
    return combined_job
