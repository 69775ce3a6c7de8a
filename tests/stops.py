"""Fault injection helpers that simulate a job crashing just before or after a commit."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from lastro.sources.table import Table


@contextmanager
def stopped_at(table_name: str, committed: bool = False) -> Iterator[None]:
    """Fail the first commit to the table whose root ends in ``table_name``; expect it to raise."""
    original_commit = Table.commit

    def failing_commit(table: Table, *args, **kwargs) -> Table:
        is_target = table.root.endswith(table_name)
        result = (
            original_commit(table, *args, **kwargs)
            if committed or not is_target
            else None
        )
        if is_target:
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def inject_failure_after_call(
    n_calls: int, target: object, attr_name: str, job: Callable[[], object]
) -> bool:
    """Run a job, failing after ``n_calls`` calls to a function. Return whether it was interrupted."""
    original_func = getattr(target, attr_name)
    calls = []

    def failing_wrapper(*args, **kwargs):
        result = original_func(*args, **kwargs)
        calls.append(attr_name)
        if len(calls) >= n_calls:
            raise KeyboardInterrupt
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, attr_name, failing_wrapper)
        try:
            job()
        except KeyboardInterrupt:
            return True
    return False
