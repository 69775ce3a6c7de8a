"""Tests for the corpus queries and pipeline on the sample corpora."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lastro.llm import corpus, queries, sql
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_prose


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "exact_duplicates", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, small_export, name):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_export}/documents.parquet'"
    )
    expected = connection.sql(getattr(sql, name.upper()))
    actual = getattr(queries, name)(spark, small_export)
    assert actual.columns == expected.columns
    assert_same_rows(collect_sorted_rows(actual), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_is_accurate_on_held_out_labels(
    spark, medium_export, tmp_path, query, label
):
    scored = collect_by_doc_id(query(spark, medium_export))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    labels_df = corpus.read(spark, medium_export, "labels")
    held_out = [row for row in labels_df.collect() if scored[row.doc_id].held_out]
    n_correct = sum(scored[row.doc_id].predicted == row[label] for row in held_out)
    assert n_correct >= 0.95 * len(held_out)

    flipped_label = F.expr(
        f"if({queries.HELD_OUT_OF_CLASSIFIERS}, 1 - {label}, {label})"
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    repartitioned_df = corpus.read(spark, medium_export).repartition(3)
    repartitioned_df.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_by_doc_id(query(spark, str(tmp_path)))
    assert all(
        rescored[doc_id].score == pytest.approx(row.score)
        for doc_id, row in scored.items()
    )


def test_shard_report_includes_size_and_checksum_per_document(spark, small_export):
    texts = {
        row.doc_id: row.text.encode()
        for row in corpus.read(spark, small_export).collect()
    }
    report_df = queries.balanced_shards(spark, small_export).select(
        "doc_id", "size", "text_crc32"
    )
    assert collect_sorted_rows(report_df) == sorted(
        (doc_id, len(t) + 8, zlib.crc32(t)) for doc_id, t in texts.items()
    )


def test_packed_sequence_count_is_close_to_lower_bound(spark, medium_export):
    pieces_df = queries.packed_sequences(spark, medium_export)
    n_sequences, n_tokens = pieces_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert n_tokens / 2048 <= n_sequences <= 1.005 * n_tokens / 2048


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, medium_export):
    held_out_df = queries.language_model_scores(spark, medium_export).where("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert 0.97 * base_score < score < 0


def test_pipeline_drops_injected_bad_documents_and_packs_the_rest(
    spark, medium_export, tmp_path, chance
):
    documents_df = corpus.read(spark, medium_export).select("doc_id", "text")
    clean_texts = [generate_prose(chance, 300) for _ in range(3)]
    benchmark_text = corpus.read(spark, medium_export, "benchmark").first().text
    injected = {
        -1: clean_texts[0],
        -2: clean_texts[0].replace(" ", "  "),
        -3: f"{clean_texts[1]} edited",
        -4: clean_texts[1],
        -5: f"{generate_prose(chance, 200)} {benchmark_text}",
        # Synthetic toxic text for this test.
        -6: f"{generate_prose(chance, 100)} stupid idiot",
        -7: clean_texts[2],
    }
    documents_df.union(create_documents_df(spark, injected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels", "benchmark"):
        corpus.read(spark, medium_export, table).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids & set(injected) == {-2, -4, -7}
    assert 0.6 * documents_df.count() < len(packed_ids) < 0.9 * documents_df.count()
