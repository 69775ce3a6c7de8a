"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lastro import specs
from lastro.model import feeds
from lastro.sources import export

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class SqlOracle:
    """Runs the SQL specifications against an export in DuckDB to produce expected results."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for table_name in [
            *(feed.name for feed in feeds.ALL_FEEDS),
            export.LANDING_FILES_TABLE,
        ]:
            path = Path(data_dir, f"{table_name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE VIEW {table_name} AS FROM '{pattern}'")

    def relation(self, spec_name: str, query: str = "SELECT * FROM result"):
        return self.connection.sql(
            f"WITH result AS ({specs.get_specification(spec_name)}) {query}"
        )

    def rows(self, spec_name: str, query: str = "SELECT * FROM result") -> list[tuple]:
        return self.relation(spec_name, query).fetchall()

    def check(
        self, actual_df: DataFrame, spec_name: str, query: str = "SELECT * FROM result"
    ) -> None:
        """Assert that ``actual_df`` matches the specification's column names, types and rows."""
        expected = self.relation(spec_name, query)
        duckdb_types = [
            str(data_type).lower().replace(" ", "") for data_type in expected.types
        ]
        spark_types = (
            _SPARK_TYPE_NAMES.get(data_type, data_type) for data_type in duckdb_types
        )
        assert actual_df.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_same, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    exact_keys = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    float_keys = [f"{v + 0.0:.6g}" if isinstance(v, float) else "" for v in row]
    return exact_keys, float_keys


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
