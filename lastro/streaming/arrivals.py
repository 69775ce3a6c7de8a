"""A streaming source that emits a row whenever a landing folder has pending files.

Spark's file source tracks every file name it has seen, and skips hidden files and reused names.
Ingested files are moved out of landing, so this source uses the folder itself as the queue and
does not need to track file names.
"""

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from lastro.sources import files
from lastro.sources.landing import FILE_SUFFIX

# Pickle by value: the source runs in a separate process, where this package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with one micro-batch for each trigger that finds a file ready to ingest."""
    spark.dataSource.register(_ArrivalsDataSource)
    return (
        spark.readStream.format(_ArrivalsDataSource.name())
        .option("folder", folder)
        .load()
    )


class _ArrivalsDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "lastro_arrivals"

    def schema(self) -> str:
        return "folder string"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _ArrivalsStreamReader(self.options["folder"])


class _ArrivalsStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"delivery": ""}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        if any(
            e.is_file and e.base_name.endswith(FILE_SUFFIX)
            for e in files.list_entries(self.folder)
        ):
            return iter([(self.folder,)]), {"delivery": files.unique_name("delivery")}
        return iter([]), start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(self.folder,)])
