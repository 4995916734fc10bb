"""Fault injection helpers that simulate job failures at critical points."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest

from curbrate.files import Location


@contextmanager
def stops_before(action: str, pattern: str) -> Iterator[None]:
    """Make `Location.<action>` raise for paths matching `pattern`, and expect the block to fail."""
    original_method = getattr(Location, action)

    def fail_on_match(location: Location, *args) -> None:
        if re.search(pattern, location.path):
            raise OSError("stopped by the test")
        original_method(location, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, action, fail_on_match)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def expect_failure_before_marker(
    table: str, batch_id: int
) -> AbstractContextManager[None]:
    """Inject and expect a failure between writing a batch of `table` and its `_done` marker."""
    return stops_before("write_text", f"{table}/batch={batch_id}/_done")


@contextmanager
def stops_before_commit(folder: str, *records: str) -> Iterator[None]:
    """After the block, delete the last micro-batch's checkpoint `records` to simulate a failure."""
    yield
    for path in (Path(folder, record) for record in records):
        assert not path.with_name(str(int(path.name) + 1)).exists()
        path.unlink()
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
