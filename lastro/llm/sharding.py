"""Size-balanced sharding with histogram sort, using only DataFrame functions.

Based on Kale and Krishnan, "A comparison based parallel sorting algorithm" (1993): splitters come
from exact histograms rather than samples, and documents are not shuffled until they are known.
"""

import math
from bisect import bisect_right
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus
from lastro.llm.expressions import array_literal
from lastro.sources.frames import BYTES_PER_TASK

RECORD_OVERHEAD_BYTES = 8
KEY_BITS = 60

_PROBE_BITS = 6
_COPY_BITS = 24
# Boundaries within a shard only balance tasks, so they may be off by this fraction of a task.
_TASK_TOLERANCE = 0.1


class KeyBoundary(NamedTuple):
    """A key boundary, with the exact byte and row counts of all smaller keys."""

    key: int
    n_bytes: int
    n_rows: int


class _SplitTarget(NamedTuple):
    n_bytes: int
    slack: float


class _Bracket(NamedTuple):
    """The key range between two adjacent probes."""

    low: KeyBoundary
    high: KeyBoundary
    divisible: bool


def shuffled_order(seed: int = 0) -> Column:
    """Return a sort key that orders documents pseudo-randomly, deterministic for a given seed."""
    return _hash_bits(KEY_BITS, F.lit(seed), F.col("doc_id"), corpus.text())


def copies_together() -> Column:
    """Return a sort key that co-locates duplicate texts, unless balancing requires a split."""
    text_prefix = F.shiftleft(
        _hash_bits(KEY_BITS - _COPY_BITS, corpus.text()), _COPY_BITS
    )
    return text_prefix + _hash_bits(_COPY_BITS, F.col("doc_id"))


def _hash_bits(n_bits: int, *columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - n_bits)


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    Shards are contiguous ranges of ``key``, a number below ``2 ** KEY_BITS`` that defaults to
    :func:`shuffled_order`. Each boundary is within ``tolerance`` times the shard size of its
    target, or as close as possible when the rows of a single key exceed that margin. A very long
    text or a small table may therefore leave some shards empty.

    A row's size is the UTF-8 length of its text (0 if null) plus ``RECORD_OVERHEAD_BYTES``. Rows
    with a null id and duplicate rows are assigned like any other. A null key is treated as 0, and
    ties are broken by id and text. Existing columns with any of the three new names are replaced.

    Each shard is split further into task-sized partitions. The histograms give each partition's
    row offset, so slots are numbered without any task processing a whole shard.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = shuffled_order() if key is None else key
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        F.pmod(F.coalesce(key.cast("long"), F.lit(0)), F.lit(1 << KEY_BITS)).alias(
            "key"
        ),
        (F.octet_length(corpus.text()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    splitters = _compute_part_boundaries(
        keyed_df.select("key", "size"), n_shards, tolerance
    )
    parts_per_shard = len(splitters) // n_shards
    slot_offsets = [
        splitter.n_rows - splitters[part - part % parts_per_shard].n_rows
        for part, splitter in enumerate(splitters)
    ]
    part_window = Window.partitionBy("part").orderBy("key", "row.doc_id", "row.text")
    slot = (
        array_literal(slot_offsets, "long")[F.col("part")]
        + F.row_number().over(part_window)
        - 1
    )
    passthrough_cols = (
        name
        for name in documents.columns
        if name.lower() not in ("size", "shard", "slot")
    )
    return (
        keyed_df.withColumn(
            "part",
            _search_boundaries([splitter.key for splitter in splitters], F.col("key")),
        )
        .repartitionById(len(splitters), "part")
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            "size",
            F.expr(f"int(part DIV {parts_per_shard}) AS shard"),
            slot.alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as ``shard=N``, sorted by slot."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")


def _compute_part_boundaries(
    sizes_df: DataFrame, n_shards: int, tolerance: float
) -> list[KeyBoundary]:
    """Return each partition's lower boundary. All shards have the same number of partitions."""
    spark = sizes_df.sparkSession
    with runtime.temporary_scratch(spark) as scratch_dir:
        sizes_df, (n_bytes, n_rows) = corpus.materialize_with_metrics(
            sizes_df, F.expr("coalesce(sum(size), 0)"), F.count("*"), within=scratch_dir
        )
        n_tasks = max(runtime.parallelism(spark), n_bytes / BYTES_PER_TASK)
        parts_per_shard = math.ceil(n_tasks / n_shards)
        n_parts = n_shards * parts_per_shard
        shard_slack = tolerance / n_shards
        task_slack = _TASK_TOLERANCE / n_parts
        slacks = (
            task_slack if part % parts_per_shard else shard_slack
            for part in range(n_parts)
        )
        targets = [
            _SplitTarget(n_bytes * part // n_parts, n_bytes * min(slack, task_slack))
            for part, slack in enumerate(slacks)
        ]
        full_range = _Bracket(
            KeyBoundary(0, 0, 0),
            KeyBoundary(1 << KEY_BITS, n_bytes, n_rows),
            n_rows > 1,
        )
        return _find_splitters(sizes_df, targets, full_range)


def _find_splitters(
    sizes_df: DataFrame, targets: list[_SplitTarget], full_range: _Bracket
) -> list[KeyBoundary]:
    """Refine each target's bracket until an endpoint is within tolerance or it cannot be split."""
    splitters = []
    brackets = [full_range]
    width_bits = KEY_BITS
    while True:
        unresolved = []
        for target in targets:
            index = bisect_right(
                brackets, target.n_bytes, key=lambda bracket: bracket.low.n_bytes
            )
            enclosing = brackets[index - 1]
            closest = min(
                enclosing.low,
                enclosing.high,
                key=lambda bound: abs(bound.n_bytes - target.n_bytes),
            )
            if (
                enclosing.divisible
                and abs(closest.n_bytes - target.n_bytes) > target.slack
            ):
                unresolved.append((target, enclosing))
            else:
                splitters.append(closest)
        if not unresolved:
            return sorted(splitters)
        targets = [target for target, _ in unresolved]
        brackets = _subdivide_brackets(
            sizes_df, {enclosing.low for _, enclosing in unresolved}, width_bits
        )
        width_bits -= _PROBE_BITS


def _subdivide_brackets(
    sizes_df: DataFrame, starts: set[KeyBoundary], width_bits: int
) -> list[_Bracket]:
    """Split the brackets at ``starts`` into equal-width bins with exact byte counts.

    At most ``2 ** _PROBE_BITS`` rows per bracket are collected to the driver.
    """
    start_by_prefix = {start.key >> width_bits: start for start in starts}
    cell_bits = width_bits - _PROBE_BITS
    histogram_df = (
        sizes_df.where(
            f"shiftright(key, {width_bits}) IN ({', '.join(map(str, start_by_prefix))})"
        )
        .groupBy(F.shiftright("key", cell_bits).alias("cell"))
        .agg(F.sum("size"), F.count("*"), F.min("key") < F.max("key"))
    )
    brackets = []
    for parent, children in groupby(
        sorted(histogram_df.collect()), lambda row: row.cell >> _PROBE_BITS
    ):
        boundary = start_by_prefix[parent]
        for cell, n_bytes, n_rows, divisible in children:
            low = boundary._replace(key=cell << cell_bits)
            boundary = KeyBoundary(
                (cell + 1) << cell_bits, low.n_bytes + n_bytes, low.n_rows + n_rows
            )
            brackets.append(_Bracket(low, boundary, divisible))
    return brackets


def _search_boundaries(boundaries: list[int], key: Column) -> Column:
    """Binary search the sorted ``boundaries`` for the index of the last one <= ``key``."""
    boundary_array = array_literal(boundaries, "long")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(
        array_literal(steps, "int"),
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundary_array, index + step) <= key, index + step
        ).otherwise(index),
    )
