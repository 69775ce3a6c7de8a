"""Tests for shared shingles against reference counts computed in plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa

from lastro.llm import shingles
from tests.llm.corpora import (
    collect_by_doc_id,
    edited,
    create_documents_df,
    generate_words,
    assign_random_ids,
)


def test_shingle_order_is_preserved_when_buckets_exceed_shuffle_partitions(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(shingles, "_MAX_COUNTING_TASKS", 11)
    original = generate_words(chance, 80)
    texts = assign_random_ids(" ".join(edited(chance, original, 6)) for _ in range(12))
    hashes, bounds = shingles.compute_shingle_sets(pa.array(texts.values()), 5)
    counts = Counter(hashes.tolist())

    no_hot_shingles = np.empty(0, np.int64)
    actual = collect_by_doc_id(
        shingles.find_shared_shingles(
            create_documents_df(spark, texts), 5, no_hot_shingles, 2 * 10**13
        )
    )
    for doc_id, doc_hashes in zip(texts, np.split(hashes, bounds[1:-1])):
        ranked = sorted((counts[shingle], shingle) for shingle in doc_hashes.tolist())
        assert actual[doc_id].shared == [
            shingle for count, shingle in ranked if count > 1
        ]
