"""Process an inbox backlog with the same results as if the data had arrived live."""

from collections.abc import Callable

from curbrate.sources.inbox import Inbox
from curbrate.streaming.runtime import StreamJob


def process_backlog(
    inbox: Inbox,
    start: Callable[[], StreamJob],
    batch_size: int = 1,
    leave: int = 0,
    await_more: Callable[[StreamJob], bool | None] = lambda job: False,
) -> StreamJob:
    """Run a job on the `inbox` stream, admitting each delivery once the previous one is archived.

    A delivery is archived only after every query of the job has committed it. A delivery left in
    flight by an interrupted run is finished first; the checkpoint records whether it was read.

    Args:
        inbox: The source of deliveries.
        start: Starts the job. The job is stopped before it is returned.
        batch_size: Number of deliveries to admit together, for jobs whose result doesn't depend on
            batch boundaries.
        leave: Number of deliveries that may remain pending.
        await_more: Called whenever the backlog is drained. Processing continues if it returns true.
    """
    while True:
        inbox.admit(batch_size)
        with start() as job:
            while True:
                job.drain()
                inbox.archive()
                while len(inbox.waiting()) <= leave:
                    if not await_more(job):
                        return job
                # Stop the job if admission isn't atomic, or it could read a partial delivery.
                if not inbox.admits_at_once:
                    break
                inbox.admit(batch_size)
