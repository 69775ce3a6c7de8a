"""Shared helpers for document tables, which have an integer ``doc_id`` and a ``text`` column.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Operators read no
other columns, so extra columns may have any name.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro import runtime

# Ids take eight bytes each. Above this count, use a shuffle hash join instead of a broadcast.
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_columns``."""
    return documents.select(
        F.col("doc_id").cast("long"), text().alias("text"), *extra_columns
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one full row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    whose text sorts last is kept. Only those duplicate rows are shuffled.
    """
    runtime.apply_default_config(documents.sparkSession)
    with_id = documents.where(F.isnotnull("doc_id"))
    duplicate_counts = with_id.groupBy("doc_id").count().where("count > 1")
    if duplicate_counts.isEmpty():
        return with_id
    duplicate_ids = _ids_with_join_hint(duplicate_counts)
    duplicates = with_id.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), text()).alias("row")
    )
    result = with_id.join(duplicate_ids, "doc_id", "left_anti").union(
        deduplicated.select("row.*")
    )
    return _restore_column_order(documents, result)


def only(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``chosen``."""
    return _restore_column_order(
        documents, documents.join(_ids_with_join_hint(chosen), "doc_id", "left_semi")
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return _restore_column_order(
        documents, documents.join(_ids_with_join_hint(excluded), "doc_id", "left_anti")
    )


def _ids_with_join_hint(df: DataFrame) -> DataFrame:
    ids, (n_ids,) = materialize_with_metrics(df.select("doc_id"), F.count("*"))
    return F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids.hint("shuffle_hash")


def _restore_column_order(documents: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in documents.columns))


def sample_labelled(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, as ``doc_id``, ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label``; labels other than 0 and 1 are ignored. Identical
    texts are deduplicated, keeping the smallest id and the majority label (1 on a tie).
    """
    valid_labels = labels.selectExpr("CAST(doc_id AS long)", "CAST(label AS int)")
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.expr("int(avg(label) >= 0.5) AS label")
    )


def store(df: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    with _shuffle_cleanup(df.sparkSession):
        return runtime.materialize(df, within)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, within: str | None = None
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    with _shuffle_cleanup(df.sparkSession):
        return runtime.materialize_and_measure(df, *metrics, within=within)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which Spark otherwise keeps until the next GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def map_texts(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence[Any]],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Map slices of ``df`` to the columns of ``schema`` with ``compute_columns``, with no shuffle.

    A slice holds whole rows with about ``slice_bytes`` of ``text``, so task memory scales with the
    longest document rather than the partition size. For the same reason, the session's Arrow batch
    size is set to a small value unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, None) or "8m")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator retains freed pages, so numpy and the tokenizer cannot use them.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            slice_starts = np.flatnonzero(
                np.diff((np.cumsum(text_sizes) - text_sizes) // slice_bytes, prepend=-1)
            )
            for start, end in pairwise([*slice_starts, batch.num_rows]):
                columns = compute_columns(batch.slice(start, end - start))
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )
            # The allocator would otherwise retain the worker's peak memory, even while it is idle.
            pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)
