"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm import corpus
from lastro.llm.words import WHITESPACE_PATTERN
from lastro.operators.joins import lookup_join


def normalise_text(text: Column | str) -> Column:
    """Normalise text for comparison by removing all ASCII whitespace."""
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def duplicate_groups(documents: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are duplicates if they are equal after :func:`normalise_text`. Each group keeps the text
    with the most code points, with ties broken by smallest id. Null, empty and blank texts form one
    group. Missing and duplicate ids are handled by :func:`corpus.deduplicate_by_id`. Empty input
    gives an empty result.

    The first pass records each text's length and the hash of its first ``prefix_length`` characters.
    A document with a unique length, or a unique prefix for its length, has no duplicates. Only the
    rest are read again to compute their SHA-256. Groups are aggregated before the shuffle and joined
    back with a join that Spark can split under skew, so they can be of any size.
    """
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    blocking_keys = corpus.store(
        texts.select("doc_id", normalise_text("text").alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_length)).alias("prefix"),
        )
    )
    same_length = corpus.store(_filter_duplicate_keys(blocking_keys, ["length"]))
    same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
    digests = corpus.store(
        corpus.only(texts, same_prefix).select(
            "doc_id",
            F.length("text").alias("n_chars"),
            F.unhex(F.sha2(normalise_text("text"), 256)).alias("digest"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.expr("min_by(doc_id, struct(-n_chars, doc_id)) AS keep_id"),
        F.count("*").alias("group_size"),
    )
    return blocking_keys.join(
        lookup_join(digests, groups, "digest"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`duplicate_groups` keeps, with all their columns."""
    documents = corpus.deduplicate_by_id(documents)
    return corpus.exclude_documents(
        documents, duplicate_groups(documents).where("NOT kept")
    )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().where("count > 1")
    return lookup_join(df, duplicate_keys, keys, "left_semi")
