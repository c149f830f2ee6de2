"""Fault injection that fails a job after it writes a batch but before it commits that batch."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyhouse.sources import batch_tables
from tallyhouse.sources.filesystem import write_marker


@contextmanager
def stopped_before_commit_of(table_folder: str) -> Iterator[None]:
    """Inject a commit failure in any folder whose path ends with `table_folder`, and assert the block triggers it."""

    def write_marker_or_fail(spark, path):
        if f"{table_folder}/_commits/" in path:
            raise RuntimeError("stopped by the test")
        write_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(batch_tables, "write_marker", write_marker_or_fail)
        yield
