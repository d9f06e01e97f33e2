"""Fault injection that simulates a job crashing at a chosen write."""

from contextlib import contextmanager

import pytest

from basketwatch.sources.files import Location


@contextmanager
def stopped_while_writing(table: str, after_writes: int = 0):
    """Inject a failure between writing and publishing the files of ``table``, and assert that the block raises."""
    original_move_to = Location.move_to
    allowed_writes = iter(range(after_writes))

    def move_or_fail(location: Location, path: str) -> None:
        if f"/{table}/_versions/" in path and next(allowed_writes, None) is None:
            raise InterruptedError("stopped by the test")
        original_move_to(location, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        yield
