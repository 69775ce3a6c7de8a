"""Queries that run each operator with its production settings on the full corpus in a folder.

The folder contains ``documents.parquet`` and, for the queries that need them, ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Where an
operator returns text or token ids, its query reports a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import (
    corpus,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from lastro.llm.words import WHITESPACE_PATTERN

TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 24
GOOD_FROM = 0.5
TOXIC_FROM = 0.7

# Predicates selecting the documents held out of training for evaluation.
HELD_OUT_OF_CLASSIFIERS = "crc32(string(doc_id)) % 3 <=> 1"
HELD_OUT_OF_LANGUAGE_MODEL = "crc32(string(doc_id)) % 7 <=> 2"


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.similarity_classes(corpus.read(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packing.pack_documents(
        corpus.read(spark, folder), packing.get_tokenizer_path(TOKENIZER)
    ).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label from the line-level model."""
    documents = corpus.read(spark, folder)
    model = quality.fit(documents, training_labels(spark, folder, "quality"))
    scored = quality.score(documents, model)
    return scored.select(
        *_prediction_columns(GOOD_FROM), F.size("bad_lines").alias("n_bad_lines")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and digest after whitespace normalization."""
    documents = corpus.deduplicate_by_id(corpus.read(spark, folder))
    digest = F.sha2(exact_dedup.normalise_text(corpus.text()), 256)
    digests = documents.select("doc_id", digest.alias("text_sha256"))
    return exact_dedup.duplicate_groups(documents).join(digests, "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    documents = corpus.read(spark, folder)
    leaks = decontamination.find_leaks(
        documents, corpus.read(spark, folder, "benchmark")
    )
    return decontamination.contamination(documents, leaks)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, prediction and nearest-neighbor cosine similarity."""
    documents = corpus.read(spark, folder)
    model = toxicity.fit(documents, training_labels(spark, folder, "toxic"))
    nearest_similarity = F.expr(
        "coalesce(array_max(evidence.similarity), 0) AS nearest_similarity"
    )
    return toxicity.score(documents, model).select(
        *_prediction_columns(TOXIC_FROM), nearest_similarity
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 50-word passages; return word counts and a digest of the result."""
    deduplicated = substring_dedup.remove_repeats(corpus.read(spark, folder))
    normalized_text = F.trim(F.regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 24 shards balanced by bytes, keeping identical texts adjacent."""
    documents = corpus.select_texts(corpus.read(spark, folder))
    return sharding.assign_shards(
        documents, N_SHARDS, sharding.copies_together()
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(text) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the GRU model and the unigram baseline."""
    documents = corpus.read(spark, folder)
    model = language_model.fit(documents.where(f"NOT ({HELD_OUT_OF_LANGUAGE_MODEL})"))
    return language_model.score(documents, model).selectExpr(
        "doc_id",
        f"{HELD_OUT_OF_LANGUAGE_MODEL} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def training_labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` labels as ``label``, excluding held-out documents."""
    labels = corpus.read(spark, folder, "labels").where(
        f"NOT ({HELD_OUT_OF_CLASSIFIERS})"
    )
    return labels.select("doc_id", F.col(kind).alias("label"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = F.expr(HELD_OUT_OF_CLASSIFIERS).alias("held_out")
    return [F.col("doc_id"), held_out, F.col("score"), predicted]
