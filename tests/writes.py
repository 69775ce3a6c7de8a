"""Test helper for capturing the physical plans of DataFrame writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

SHUFFLE_PLAN_NODE = "Exchange hashpartitioning"


@contextmanager
def written_plans() -> Iterator[Callable[[str], list[str]]]:
    """Capture write plans in the block and yield a function that filters them by path substring."""
    plans = []

    def with_plan_capture(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, path: str | None = None, **options):
            plans.append(
                (str(path), writer._df._jdf.queryExecution().executedPlan().toString())
            )
            return write_method(writer, path, **options)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_capture(getattr(DataFrameWriter, method_name)),
            )
        yield lambda path_substring: [
            plan for path, plan in plans if path_substring in path
        ]
