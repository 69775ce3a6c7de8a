"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

Following Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long
strings" (2011), prefixes are extended until the suffixes under each fit in memory, and each subtree
is then built independently. No task can hold the whole corpus, so each suffix is shuffled with its
text. Three optimisations limit that cost without missing any repeats:

- The tree is sparse. Each window selects one anchor, and only suffixes at anchors become leaves.
- A suffix is truncated at the end of its last window. Longer repeats are found as overlapping
  spans, which are merged into maximal spans per document.
- A suffix whose head (its first words) occurs in no other document cannot share a deep node with
  one, so its text is never extracted.

Boilerplate causes skew: more suffixes share one long prefix than a group can hold. Their windows
are reprocessed in a denser tree, which allows longer prefixes.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, suffix_trees, words
from lastro.operators.joins import lookup_join

_SUFFIXES_PER_BATCH = 10_000
# Each group holds several prefixes, so that hash partitioning produces evenly sized groups.
_MIN_PREFIXES_PER_GROUP = 16
# Growth factors for the length of an oversized prefix and the anchor density of the next tree.
_PREFIX_GROWTH = 4
_DENSITY_GROWTH = 6


class _Shape(NamedTuple):
    """Tree parameters. Every suffix has at least ``head_words`` words in each of its windows."""

    window_words: int
    head_words: int
    group_size: int

    @property
    def reach(self) -> int:
        """The maximum number of windows per anchor."""
        return self.window_words - self.head_words + 1

    def denser(self) -> "_Shape":
        reach = max(self.reach // _DENSITY_GROWTH, 1)
        return self._replace(head_words=self.window_words - reach + 1)


def remove_repeats(
    documents: DataFrame, window_words: int = 50, group_size: int = 12_000
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and details of what was removed.

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a
    document with a smaller id. Words are split on ASCII whitespace and compared without
    normalisation; repeats within a single document are kept. ``n_words`` and ``n_removed`` are the
    original and removed word counts. ``spans`` holds the zero-based word offsets ``start``
    (inclusive) and ``end`` (exclusive) of each removed span. The remaining text keeps its layout.

    Null text is treated as empty, and text shorter than a window is unchanged. Null and duplicate
    ids are handled by :func:`corpus.deduplicate_by_id`; empty input gives empty output. Each task
    builds subtrees of about ``group_size`` leaves at a time, which does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    head_words = math.ceil(window_words / 4)
    texts_df = corpus.select_texts(corpus.deduplicate_by_id(documents))
    with runtime.temporary_scratch(texts_df.sparkSession) as scratch_dir:
        anchors_df = _find_shared_anchors(
            texts_df, window_words, head_words, scratch_dir
        )
        suffixes_df = corpus.store(
            _extract_suffixes(texts_df, anchors_df, window_words), scratch_dir
        )
        spans_df = _find_repeated_spans(
            suffixes_df, _Shape(window_words, head_words, group_size), scratch_dir
        )
        span_aggs = F.collect_list("start").alias("starts"), F.collect_list(
            "end"
        ).alias("ends")
        repeats_df = corpus.store(spans_df.groupBy("doc_id").agg(*span_aggs))
    return _remove_spans(
        texts_df.join(repeats_df.hint("shuffle_hash"), "doc_id", "left")
    )


def _find_shared_anchors(
    texts_df: DataFrame, window_words: int, head_words: int, scratch_dir: str
) -> DataFrame:
    """Return, for each ``doc_id``, the ``anchors`` whose head also occurs in another document."""

    def extract_anchors(batch: pa.RecordBatch) -> list:
        rows, *columns = suffix_trees.anchors(batch["text"], window_words, head_words)
        return [batch["doc_id"].take(rows), *columns]

    schema = "doc_id long, head long, start int, lead int, n_windows int"
    with runtime.temporary_scratch(texts_df.sparkSession) as anchors_dir:
        anchors_df = corpus.store(
            corpus.map_texts(texts_df, extract_anchors, schema), anchors_dir
        )
        heads_df = anchors_df.groupBy("head").agg(
            F.expr("min(doc_id) < max(doc_id) AS contested")
        )
        shared_df = lookup_join(
            anchors_df, heads_df.where("contested"), "head", "left_semi"
        )
        anchors_agg = F.expr("collect_list(struct(start, lead, n_windows)) AS anchors")
        return corpus.store(shared_df.groupBy("doc_id").agg(anchors_agg), scratch_dir)


def _extract_suffixes(
    texts_df: DataFrame, anchors_df: DataFrame, window_words: int
) -> DataFrame:
    """Return each anchor with its ``suffix`` and its windows' left context, ``before``."""
    arrow_types = [
        pa.int64(),
        pa.int32(),
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.string(),
    ]
    arrow_schema = pa.schema(
        zip(("doc_id", "start", "lead", "n_windows", "before", "suffix"), arrow_types)
    )

    def iter_suffix_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        for doc_id, text, anchors in zip(doc_ids, batch["text"], batch["anchors"]):
            tokens = text.as_buffer().to_pybytes().split()
            for start, lead, n_windows in map(dict.values, anchors.as_py()):
                before = b" ".join(tokens[start : start + lead])
                suffix = b" ".join(
                    tokens[start + lead : start + n_windows - 1 + window_words]
                )
                yield doc_id, start, lead, n_windows, before, suffix

    def iter_suffix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_suffix_rows(batch))
        while chunk := list(islice(rows, _SUFFIXES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    schema = (
        "doc_id long, start int, lead int, n_windows int, before string, suffix string"
    )
    anchored_df = corpus.only(texts_df, anchors_df).join(
        anchors_df.hint("shuffle_hash"), "doc_id"
    )
    return _with_leaf_id(anchored_df.mapInArrow(iter_suffix_batches, schema))


def _with_leaf_id(suffixes_df: DataFrame) -> DataFrame:
    """Add a ``leaf`` id: a digest shared by rows with the same suffix and left context."""
    return suffixes_df.withColumn(
        "leaf", F.unhex(F.md5(F.concat_ws(" ", "before", "suffix")))
    )


def _find_repeated_spans(
    suffixes_df: DataFrame, shape: _Shape, scratch_dir: str
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of the spans to remove, which may overlap."""
    by_leaf = suffixes_df.groupBy("leaf", "lead", "n_windows", "before", "suffix")
    leaves_df, (n_leaves,) = corpus.materialize_with_metrics(
        by_leaf.agg(F.min("doc_id").alias("doc_id")), F.count("*"), within=scratch_dir
    )
    leaves_df, any_oversized = _with_prefixes(leaves_df, shape, scratch_dir)
    repeats_df = _search_subtrees(leaves_df.where("NOT oversized"), n_leaves, shape)
    leaf_results_df = leaves_df.selectExpr("leaf", "doc_id earliest", "oversized").join(
        repeats_df, "leaf", "left"
    )
    joined_df = suffixes_df.join(corpus.store(leaf_results_df, scratch_dir), "leaf")
    spans_df = joined_df.selectExpr(
        "doc_id",
        "start + if(doc_id > earliest, 0, first) AS start",
        f"start + if(doc_id > earliest, n_windows - 1, last) + {shape.window_words} AS end",
    ).dropna()
    if not any_oversized:
        return spans_df
    unresolved_df = _reanchor_suffixes(
        joined_df.where("oversized AND doc_id <= earliest"), shape.denser()
    )
    return spans_df.union(
        _find_repeated_spans(
            corpus.store(unresolved_df, scratch_dir), shape.denser(), scratch_dir
        )
    )


def _with_prefixes(
    leaves_df: DataFrame, shape: _Shape, scratch_dir: str
) -> tuple[DataFrame, bool]:
    """Add a low-frequency ``prefix`` hash to each leaf, and return whether any leaf is oversized.

    A prefix starts as one word and is extended while it is too frequent. Extending it past the head
    would separate identical windows, so leaves under a frequent head remain ``oversized``.
    """

    def hash_prefix(n_words: int) -> Column:
        return F.xxhash64(F.substring_index("suffix", " ", n_words))

    n_words, capacity = 1, math.ceil(shape.group_size / _MIN_PREFIXES_PER_GROUP)
    prefixed_df = leaves_df.withColumns(
        {"prefix": hash_prefix(n_words), "oversized": F.lit(True)}
    )
    while True:
        counts_df = prefixed_df.where("oversized").groupBy("prefix").count()
        hot_df = counts_df.where(F.col("count") > capacity).selectExpr(
            "prefix", "true AS full"
        )
        hot_df, (n_hot,) = corpus.materialize_with_metrics(
            hot_df, F.count("*"), within=scratch_dir
        )
        if not n_hot or n_words == shape.window_words:
            return prefixed_df.withColumn("oversized", F.lit(False)), False
        hot_df = F.broadcast(hot_df) if n_hot <= corpus.MAX_BROADCAST_IDS else hot_df
        prefixed_df = prefixed_df.join(hot_df, "prefix", "left")
        prefixed_df = prefixed_df.withColumn("oversized", F.isnotnull("full")).drop(
            "full"
        )
        if n_words == shape.head_words:
            return prefixed_df, True
        n_words = min(_PREFIX_GROWTH * n_words, shape.head_words)
        next_prefix = F.when(F.col("oversized"), hash_prefix(n_words)).otherwise(
            F.col("prefix")
        )
        prefixed_df = prefixed_df.withColumn("prefix", next_prefix)


def _search_subtrees(leaves_df: DataFrame, n_leaves: int, shape: _Shape) -> DataFrame:
    """Return the ``first`` and ``last`` repeated window of each ``leaf`` that has repeats."""

    def search_group(group: pa.Table) -> pa.Table:
        first, last = suffix_trees.find_repeated_windows(group, shape.window_words)
        return pa.table({"leaf": group["leaf"], "first": first, "last": last}).filter(
            last >= 0
        )

    n_tasks = runtime.parallelism(leaves_df.sparkSession)
    n_groups = n_tasks * max(1, math.ceil(n_leaves / shape.group_size / n_tasks))
    grouped = leaves_df.withColumn(
        "group", F.pmod("prefix", F.lit(n_groups)).cast("int")
    )
    grouped = grouped.repartitionById(n_tasks, "group").groupBy("group")
    return grouped.applyInArrow(search_group, "leaf binary, first int, last int")


def _reanchor_suffixes(suffixes_df: DataFrame, shape: _Shape) -> DataFrame:
    """Re-anchor the same windows for a denser tree, moving back by multiples of its reach."""
    reach = shape.reach
    exploded_df = suffixes_df.selectExpr(
        "doc_id",
        "start",
        "n_windows",
        "split(trim(concat_ws(' ', before, suffix)), ' ') AS tokens",
        f"explode(sequence(lead % {reach}, lead, {reach})) AS anchor",
    ).selectExpr(
        "*",
        f"greatest(anchor - {reach} + 1, 0) AS first",
        "least(anchor, n_windows - 1) AS last",
    )
    suffix_length_sql = f"last + {shape.window_words} - anchor"
    return _with_leaf_id(
        exploded_df.where("first <= last").selectExpr(
            "doc_id",
            "start + first AS start",
            "anchor - first AS lead",
            "last - first + 1 AS n_windows",
            "array_join(slice(tokens, first + 1, anchor - first), ' ') AS before",
            f"array_join(slice(tokens, anchor + 1, {suffix_length_sql}), ' ') AS suffix",
        )
    )


def _remove_spans(texts_with_spans_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and remove them with trailing whitespace."""

    def remove_batch_spans(batch: pa.RecordBatch) -> list:
        tokens = words.split(batch["text"])
        texts = batch["text"].to_pylist()
        spans = [[] for _ in range(batch.num_rows)]
        for row in np.flatnonzero(batch["starts"].is_valid()):
            starts, ends = (
                np.sort(batch[name][row].values) for name in ("starts", "ends")
            )
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
            spans[row] = list(zip(starts.tolist(), ends.tolist()))
            text_end = tokens.offsets[row + 1] - 1
            byte_offsets = np.append(
                tokens.starts[tokens.bounds[row] : tokens.bounds[row + 1]], text_end
            )
            retained_ranges = zip(
                [tokens.offsets[row], *byte_offsets[ends]],
                [*byte_offsets[starts], text_end],
            )
            texts[row] = b"".join(
                tokens.data[start:end] for start, end in retained_ranges
            ).decode()
        n_removed = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return [
            batch["doc_id"],
            texts,
            tokens.counts,
            n_removed,
            pa.array(spans, spans_type),
        ]

    spans_field = "spans array<struct<start: long, end: long>>"
    schema = f"doc_id long, text string, n_words long, n_removed long, {spans_field}"
    return corpus.map_texts(texts_with_spans_df, remove_batch_spans, schema)
