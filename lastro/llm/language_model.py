"""Scoring whole documents with a gated recurrent language model that learns from a whole corpus.

Tokens are the words between ASCII whitespace, with A-Z in lower case, and then one end of text. The
network predicts the commonest tokens and one that stands for all others. Those share its chance in
proportion to their counts plus one, so the model covers the same events as the add-one unigram
model that it starts from, and their scores can be compared.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, gru, ragged, words
from lastro.llm.gru import GRUNetwork

# Maximum number of additional token counts broadcast to every task. The rest are joined.
MAX_BROADCAST_COUNTS = 500_000

_END, _OTHER = 0, 1
_ID_TYPE = np.dtype("<u2")
# Documents are hashed into 16 buckets, and replicas are averaged at these bucket boundaries.
# Early phases are shorter because that is when replicas tend to diverge.
_PHASE_BOUNDS = (0, 1, 4, 10, 16)
_UPDATES_PER_REPLICA = 200
_MIN_LANES = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. A replica trains on one task's shard of a phase."""

    vocabulary_size: int = 4096
    n_classes: int = 32
    n_units: int = 16
    window: int = 16
    learning_rate: float = 0.02
    tokens_per_replica: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.vocabulary_size <= np.iinfo(_ID_TYPE).max:
            raise ValueError(f"invalid vocabulary size: {self.vocabulary_size}")


class Lexicon(NamedTuple):
    """Hashes and counts of frequent tokens. The first ``n_predicted`` are the network's vocabulary."""

    tokens: pd.Index
    counts: np.ndarray
    n_predicted: int

    def ids(self, indices: np.ndarray) -> np.ndarray:
        """Map lexicon indices to network token ids. An index of -1 marks a token not in the lexicon."""
        in_vocabulary = (indices >= 0) & (indices < self.n_predicted)
        return np.where(in_vocabulary, indices, self.tokens.get_loc(_OTHER)).astype(
            _ID_TYPE
        )


class LanguageModel(NamedTuple):
    """A trained network and all training token counts, held in either ``lexicon`` or ``rare``."""

    network: GRUNetwork
    weights: np.ndarray
    lexicon: Lexicon
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    other_frequency: int


def fit(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in all rows and train for one epoch.

    Training runs in phases. In each phase, replicas start from the same weights, train on their own
    shard with truncated backpropagation, and are then averaged. Documents are sharded by hash, so
    the model is independent of the input partitioning, up to rounding error. Null text is treated
    as empty. With empty input, the model remains the unigram baseline.
    """
    runtime.apply_default_config(documents.sparkSession)
    texts = corpus.select_texts(documents)
    counts, (n_tokens, n_distinct, n_texts) = corpus.materialize_with_metrics(
        _count_tokens(texts),
        F.expr("coalesce(sum(count), 0)"),
        F.count("*"),
        F.expr(f"coalesce(max(if(token = {_END}, count, 0)), 0)"),
    )
    lexicon, rare_counts = _build_lexicon(counts, n_texts, config.vocabulary_size)
    frequencies = lexicon.counts[: lexicon.n_predicted] + 1
    oov_id = lexicon.tokens.get_loc(_OTHER)
    frequencies[oov_id] += max(n_tokens + n_distinct + 1 - frequencies.sum(), 0)
    classes = gru.compute_frequency_classes(frequencies, config.n_classes)
    network = GRUNetwork(config.n_units, classes, lexicon.tokens.get_loc(_END))
    weights = _train(
        texts, lexicon, network, network.initial(frequencies, config.seed), config
    )
    totals = n_tokens, n_distinct, int(frequencies[oov_id])
    return LanguageModel(network, weights, lexicon, rare_counts, *totals)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id`` and the log10 probability of its full text as ``score``.

    ``base_score`` is the log10 probability under the add-one unigram model. ``n_tokens`` is the
    token count, and ``n_known`` counts the tokens seen in training. The hidden state is carried
    through the whole text regardless of length. Null or empty text is scored as just the
    end-of-text token. Null and duplicate ids are handled by :func:`corpus.deduplicate_by_id`.
    Empty input returns an empty DataFrame.
    """
    network = model.network
    weights = model.weights
    lexicon = model.lexicon
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    log_oov_frequency = math.log10(model.other_frequency)

    def score_batch(batch: pa.RecordBatch) -> list:
        tokens, bounds = _hash_tokens(batch["text"])
        indices = lexicon.tokens.get_indexer(tokens)
        token_log_counts = log_counts[indices]
        missing = np.flatnonzero(indices < 0)
        log_probs = network.log_likelihoods(
            weights, lexicon.ids(indices), bounds
        ) / math.log(10)
        is_oov = (indices < 0) | (indices >= lexicon.n_predicted)
        return [
            batch["doc_id"],
            np.diff(bounds),
            ragged.segment_sums(token_log_counts > 0, bounds, np.int64),
            ragged.segment_sums(token_log_counts, bounds),
            log_probs
            + ragged.segment_sums(
                is_oov * (token_log_counts - log_oov_frequency), bounds
            ),
            ragged.to_list_array(tokens[missing], np.searchsorted(missing, bounds)),
        ]

    score_fields = "n_tokens long, n_known long, base_score double, score double"
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    partial_scores = corpus.map_texts(
        texts, score_batch, f"doc_id long, {score_fields}, missing array<long>", 8 << 20
    )
    partial_scores = corpus.store(partial_scores)
    rare_stats = (
        partial_scores.select("doc_id", F.explode("missing").alias("token"))
        .join(model.rare.hint("shuffle_hash"), "token")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rare"), F.expr("sum(log10(count + 1)) AS rare_logs"))
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return partial_scores.join(rare_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"base_score + coalesce(rare_logs, 0) - n_tokens * {log_total!r}D AS base_score",
        "score + coalesce(rare_logs, 0) AS score",
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the 64-bit token hashes and per-text bounds."""
    tokenized = words.split(pc.ascii_lower(texts))
    return np.insert(
        tokenized.hashes(), tokenized.bounds[1:], _END
    ), ragged.lengths_to_bounds(tokenized.counts + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> tuple:
        return np.unique(_hash_tokens(batch["text"])[0], return_counts=True)

    partial_counts = corpus.map_texts(
        texts, count_batch, "token long, count long", 8 << 20
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, n_texts: int, vocabulary_size: int
) -> tuple[Lexicon, DataFrame]:
    """Return the lexicon and the counts of rare tokens that may be missing from it."""
    counts = counts.where(F.col("token") != _END)
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct count values.
    count_histogram = np.array(
        sorted(counts.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    )
    count_values, n_tokens = count_histogram.reshape(-1, 2).T
    max_rare_count = int(
        count_values[np.cumsum(n_tokens) > MAX_BROADCAST_COUNTS].max(initial=0)
    )
    vocabulary = (
        counts.orderBy(F.desc("count"), "token").limit(vocabulary_size - 2).toArrow()
    )
    frequent = counts.where(F.col("count") > max_rare_count).toArrow()
    tokens = np.concatenate([[_OTHER], vocabulary["token"], [_END], frequent["token"]])
    token_counts = np.concatenate(
        [[0], vocabulary["count"], [n_texts], frequent["count"]]
    )
    is_first = ~pd.Index(tokens).duplicated()
    lexicon = Lexicon(
        pd.Index(tokens[is_first]), token_counts[is_first], len(vocabulary) + 2
    )
    return lexicon, counts.where(F.col("count") <= max_rare_count)


def _train(
    texts: DataFrame,
    lexicon: Lexicon,
    network: GRUNetwork,
    weights: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    def encode_batch(batch: pa.RecordBatch) -> list:
        tokens, bounds = _hash_tokens(batch["text"])
        ids = lexicon.ids(lexicon.tokens.get_indexer(tokens))
        return [batch["doc_id"], ragged.to_binary_array(ids, bounds)]

    n_buckets = _PHASE_BOUNDS[-1]
    phases = list(pairwise(_PHASE_BOUNDS))
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "ids"), 1)
    encoded = corpus.map_texts(texts, encode_batch, "doc_id long, ids binary")
    phase_filters = [
        (F.col("draw") % n_buckets).between(start, end - 1) for start, end in phases
    ]
    phase_sizes = (
        F.sum(F.when(in_phase, F.length("ids") / _ID_TYPE.itemsize))
        for in_phase in phase_filters
    )
    with runtime.temporary_scratch(texts.sparkSession) as scratch:
        encoded, phase_sizes = corpus.materialize_with_metrics(
            encoded.select(doc_hash.alias("draw"), "ids"), *phase_sizes, within=scratch
        )
        for bucket_bounds, in_phase, n_tokens in zip(
            phases, phase_filters, phase_sizes
        ):
            if n_tokens:
                n_replicas = math.ceil(n_tokens / config.tokens_per_replica)
                replica = F.expr(f"int((draw DIV {n_buckets}) % {n_replicas})")
                shards = encoded.where(in_phase).withColumn("replica", replica)
                shards = shards.repartitionById(n_replicas, "replica")
                learning_rates = tuple(
                    config.learning_rate * (1 - bucket / n_buckets)
                    for bucket in bucket_bounds
                )
                weights = _train_phase(
                    shards, network, weights, config.window, learning_rates
                )
    return weights


def _train_phase(
    shards: DataFrame,
    network: GRUNetwork,
    weights: np.ndarray,
    window: int,
    learning_rates: tuple,
) -> np.ndarray:
    """Train one replica per task, then aggregate their weights into a token-weighted average."""

    def train_replica(shard: pa.Table) -> pa.Table:
        ids, _ = ragged.from_binary_array(shard.sort_by("draw")["ids"], _ID_TYPE)
        batch_size = max(_MIN_LANES, len(ids) // (window * _UPDATES_PER_REPLICA))
        replica_weights = network.trained(
            weights, ids, batch_size, window, learning_rates
        )
        weights_row = ragged.to_list_array(
            replica_weights, np.array([0, len(replica_weights)])
        )
        return pa.table({"n_tokens": [len(ids)], "weights": weights_row})

    averaged = (
        shards.groupBy("replica")
        .applyInArrow(train_replica, "n_tokens long, weights array<float>")
        .selectExpr("n_tokens", "posexplode(weights) AS (position, weight)")
        .groupBy("position")
        .agg(F.expr("float(sum(double(weight) * n_tokens) / sum(n_tokens)) AS weight"))
    )
    return averaged.toArrow().sort_by("position")["weight"].to_numpy()
