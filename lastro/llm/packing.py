"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, packing_plan, ragged
from lastro.llm.encoding import Encoder
from lastro.llm.packing_plan import PlacementRun

# Encoding a slice uses about 20x its size in memory.
_SLICE_BYTES = 1 << 19


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = 2048,
    end_id: int = 0,
    n_groups: int = 512,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only ``end_id``. Documents longer than ``capacity`` are split into chunks: the first holds the
    remainder and the rest are full. The output columns are ``doc_id``, ``piece`` (chunk index),
    ``start`` (within the document), ``length``, ``ids`` (little-endian 32-bit integers),
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null and duplicate ids are handled by
    :func:`corpus.deduplicate_by_id`. Empty input returns an empty DataFrame.

    A single :func:`packing_plan.plan_packing` call plans the whole corpus, using ``n_groups``
    rounded sizes and a length histogram of at most ``capacity`` entries. Chunks of equal length
    are assigned to the planned slots in a deterministic order.
    """
    if min(capacity, n_groups) < 1:
        raise ValueError("capacity and n_groups must be positive")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    chunks = corpus.map_texts(
        texts,
        partial(_tokenize_and_chunk, encoder, capacity, end_id),
        schema,
        _SLICE_BYTES,
    )
    chunks = corpus.store(chunks.withColumn("ids_crc32", F.crc32("ids")))

    histogram = dict(chunks.groupBy("length").count().collect())
    runs = list(
        packing_plan.iter_placement_runs(
            packing_plan.plan_packing(histogram, capacity, n_groups)
        )
    )
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    placements = texts.sparkSession.createDataFrame(
        pa.table(list(columns), names=PlacementRun._fields)
    )
    return (
        _with_rank_per_length(chunks)
        .join(F.broadcast(placements), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output by sequence into ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_chunk(
    encoder: Encoder, capacity: int, end_id: int, batch: pa.RecordBatch
) -> list:
    ids, bounds = encoder.encode(batch["text"])
    ids = np.insert(ids, bounds[1:], end_id)
    n_ids = np.diff(bounds) + 1
    n_chunks = -(-n_ids // capacity)
    row_indices = ragged.parent_indices(n_chunks)
    chunk_indices = ragged.concat_ranges(0, n_chunks)
    ends = n_ids[row_indices] - (n_chunks[row_indices] - 1 - chunk_indices) * capacity
    lengths = np.minimum(ends, capacity)
    serialized_ids = ragged.to_binary_array(ids, ragged.lengths_to_bounds(lengths))
    return [
        batch["doc_id"].take(row_indices),
        chunk_indices,
        ends - lengths,
        lengths,
        serialized_ids,
    ]


def _with_rank_per_length(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``rank`` among chunks of the same length, salting the key to avoid skew."""
    n_salts = runtime.parallelism(chunks.sparkSession)
    salted = chunks.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    joined = salted.join(salt_offsets.hint("merge"), ["length", "salt"])
    return joined.withColumn("rank", F.col("earlier") + local_rank - 1)
