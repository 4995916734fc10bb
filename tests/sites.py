"""Test harness for running and restarting streaming jobs."""

from itertools import count

import pyarrow.parquet as pq

from curbrate.sources.inbox import csv_line_stream, table_stream
from curbrate.sources.tables import SCHEMAS
from tests.builders import make_arrow_table, feed_line, march, collect_sorted_rows


class JobHarness:
    """Inbox and output directories that persist across runs of a streaming job."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = str(root / "output")
        self.inbox.mkdir()
        self.files = (self.inbox / str(number) for number in count())
        self.stream = None
        self.state_rows = None

    def deliver(self, *rows) -> None:
        """Write feed lines (CSV) or raw readings (Parquet) to a new inbox file."""
        if isinstance(rows[0], str):
            (temp_path := self.inbox / ".draft").write_text("\n".join(rows))
            temp_path.rename(next(self.files))
            self.stream = csv_line_stream(self.spark, str(self.inbox))
        else:
            pq.write_table(
                make_arrow_table("lot_readings", list(rows)), next(self.files)
            )
            self.stream = table_stream(
                self.spark, str(self.inbox), SCHEMAS["lot_readings"]
            )

    def runner(self, start, *columns: str):
        """Return a function that writes rows to the inbox, reruns the job and collects its output."""

        def run(*rows) -> list[tuple]:
            if rows:
                self.deliver(*rows)
            job = start(self.stream, self.folder)
            result = collect_sorted_rows(job.finish(), *columns)
            self.state_rows = [
                s.numRowsTotal for s in job.queries[0].lastProgress.stateOperators
            ]
            return result

        return run


def lines(*times: tuple[int, str]) -> list[str]:
    return [feed_line(march(*time)) for time in times]
