"""Tests for operators and pipeline stages on edge-case rows, column conflicts and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lastro.llm import (
    corpus,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    packing,
    substring_dedup,
)
from lastro.llm.queries import TOKENIZER
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    generate_prose,
)

LONG_TEXT = generate_prose(random.Random(0), 200_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, "a repeated row")] * 2,
    *[(21, "one text"), (21, "under the same id"), (21, None)],
    *[(None, "no id"), (None, None)],
    *[(22, LONG_TEXT), (23, f"{LONG_TEXT} more"), (24, "9" * 100_000)],
    *[(25, "to be corrupted"), (2**63 - 1, "greatest id"), (-(2**63), "least id")],
]
CONFLICTING_COLUMN_NAMES = (
    "count key size shard slot part row score label length prefix digest rank group node root item "
    "start end ids kept spans value draw tile dotted.name"
).split()


def create_labels_for(documents):
    labels = [(0, 0), (3, 1), (3, 0), (20, 1), (22, 0), (8, None)]
    return create_labels_df(documents.sparkSession, labels)


def contamination_of(documents):
    benchmark_df = create_documents_df(
        documents.sparkSession, {1: LONG_TEXT[:300], 2: "again " * 9}, "item_id"
    )
    leaks = decontamination.find_leaks(documents, benchmark_df)
    return decontamination.contamination(documents, leaks).drop("item_id")


def first_pieces_of(documents):
    return packing.pack_documents(
        documents, packing.get_tokenizer_path(TOKENIZER)
    ).where("piece = 0")


PER_ID_OPERATIONS = {
    "jaccard": jaccard_join.similarity_classes,
    "packing": first_pieces_of,
    "exact": exact_dedup.duplicate_groups,
    "contamination": contamination_of,
    "substrings": substring_dedup.remove_repeats,
    "language model": lambda df: language_model.score(df, language_model.fit(df)),
}
STAGES = {f"{name} stage": stage for name, stage in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> dict:
    def round_trip_parquet(rows):
        path = str(tmp_path_factory.mktemp("documents") / "table")
        extra_columns = (
            F.expr(f"nullif({len(name) % 2}, 0)").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        )
        # Deliberately corrupt one text by appending invalid UTF-8 bytes.
        text = F.expr("if(doc_id = 25, text || string(X'20FF20E280'), text)")
        create_documents_df(spark, rows).withColumn("text", text).select(
            *extra_columns, "*"
        ).write.parquet(path)
        return spark.read.parquet(path)

    return {
        "odd": round_trip_parquet(ROWS),
        "empty": round_trip_parquet([]),
        "no plan": create_documents_df(spark, []),
    }


def test_deduplicate_by_id_keeps_row_whose_text_sorts_last(tables):
    deduplicated_df = (
        corpus.deduplicate_by_id(tables["odd"])
        .where("doc_id IN (20, 21)")
        .select("doc_id", "text")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (20, "a repeated row"),
        (21, "under the same id"),
    ]
