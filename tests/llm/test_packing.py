"""Tests for sequence packing: exact token ID round trips and sequence counts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastro.llm import encoding, packing, packing_plan
from lastro.llm.encoding import Encoder
from lastro.llm.queries import TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_prose,
)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(chance, name):
    path = packing.get_tokenizer_path(name)
    parts = [
        "a",
        "the",
        " ",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "é",
        " ",
        " ",
        "\x85",
        "😀",
        "7",
    ]
    parts += ["!", "<|endoftext|>", "\x1f"]
    texts = [
        "".join(chance.choices(parts, k=chance.randrange(30))) for _ in range(2_000)
    ]
    encoder = Encoder(path.read_text("utf-8"))
    for _ in range(2):
        encoder.encode(pa.array(texts[:500]))
    ids, bounds = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        encoded.ids for encoded in expected
    ]


def test_encoder_handles_hash_collisions_and_full_cache(chance, monkeypatch):
    original_hashes = encoding._hashes
    monkeypatch.setattr(encoding, "_hashes", lambda words: original_hashes(words) % 64)
    monkeypatch.setattr(encoding, "_MAX_KNOWN_WORDS", 300)
    path = packing.get_tokenizer_path(TOKENIZER)
    encoder = Encoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    texts = ["", *(generate_prose(chance, 200) for _ in range(6))]
    for text in texts * 2:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_sequences_round_trip_every_document_without_gaps(spark, chance):
    path = packing.get_tokenizer_path(TOKENIZER)
    capacity = 128
    boundary_texts = [" a" * n_ids for n_ids in (126, 127, 128, 255)]
    random_texts = [generate_prose(chance, chance.randrange(90)) for _ in range(300)]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *random_texts, *["same length"] * 150]
    )
    packed_df = packing.pack_documents(
        create_documents_df(spark, texts), path, capacity
    )
    rows = packing.assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in rows}
    restored = {doc_id: [] for doc_id in texts}
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == capacity or piece.piece == 0
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(ids)
        restored[piece.doc_id] += ids.tolist()

    encode = Tokenizer.from_file(str(path)).encode
    assert restored == {
        doc_id: [*encode(text or "").ids, 0] for doc_id, text in texts.items()
    }
    lengths = [len(ids) for ids in sequences.values()]
    assert sum(lengths) == sum(map(len, restored.values())) and max(lengths) <= capacity
    assert len(sequences) <= 1.01 * sum(lengths) / capacity + 1


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**11)), st.integers(1, 40))
def test_plan_places_every_piece_once_within_capacity(histogram, n_groups):
    patterns = packing_plan.plan_packing(histogram, 60, n_groups)
    placed_counts = Counter()
    for run in packing_plan.iter_placement_runs(patterns):
        assert run.first_rank == placed_counts[run.length] < run.end_rank
        assert run.first_offset + run.per_sequence * run.length <= 60
        placed_counts[run.length] = run.end_rank
    assert placed_counts == Counter(histogram)


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = {40: 6_000, 30: 12_000}
    assert (
        packing_plan.n_sequences(packing_plan.best_fit_decreasing([], histogram, 100))
        == 7_000
    )
    assert (
        packing_plan.n_sequences(packing_plan.plan_packing(histogram, 100, 3)) == 6_000
    )


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = packing_plan.build_linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, n_groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }
