"""Scores texts with a log-bilinear language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words followed by an end token. A token's last two bytes determine its
class. The most frequent tokens in a class each get their own network symbol. The rest share the class's last symbol
and split its probability in proportion to their smoothed counts, with one extra outcome for unseen tokens. This keeps
the network size fixed while probabilities sum to one over a vocabulary of any size.

The full token counts are stored in a table. Only the most frequent are broadcast; the rest are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_utf8_bytes,
    segment_positions,
    segment_sums,
)
from pulselake.llm.batches import annotate, map_batches, iter_slices, sanitise_text
from pulselake.llm.log_bilinear import Hyperparameters, Network, Trainer
from pulselake.operators.joins import lookup_join
from pulselake.storage.scratch import materialize

SMOOTHING = 0.1

_MAX_BROADCAST_TOKEN_LENGTH = 64
_SLICE_BYTES = 3 * 2**20
_COUNTING_SLICE_BYTES = 8 * 2**20


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text.

    The end token is the empty string, which cannot collide with a word.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    terminated = pc.binary_join_element_wise(
        trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), ""
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy()


def _assign_token_classes(tokens: pa.Array, shape: Hyperparameters) -> np.ndarray:
    token_bytes, lengths = flatten_utf8_bytes(tokens)
    padded = np.concatenate([np.zeros(2, np.uint8), token_bytes])
    ends = np.cumsum(lengths)
    suffixes = (padded[ends] * (lengths > 1)).astype(np.uint64) * np.uint64(
        256
    ) + padded[ends + 1] * (lengths > 0)
    return (
        (suffixes * GOLDEN_RATIO_64 >> np.uint64(32)) * np.uint64(shape.classes)
        >> np.uint64(32)
    ).astype(np.int32)


@dataclass(frozen=True)
class Lexicon:
    """Holds the frequent tokens with their counts and symbols, and the total smoothed count per symbol."""

    shape: Hyperparameters
    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def find(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in the lexicon (-1 if absent) and its symbol."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        symbols = np.append(self.symbols, np.int32(0))[indices]
        is_rare = indices < 0
        symbols[is_rare] = (
            _assign_token_classes(tokens.filter(is_rare), self.shape) + 1
        ) * self.shape.slots - 1
        return indices, symbols


@dataclass(frozen=True)
class ScoringModel:
    """A trained scoring model.

    `counts` stores the `token` and `count` of every token, `total` is the sum of those counts, and `distinct` is
    the vocabulary size.
    """

    counts: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    network: Network


def _count_tokens(texts_df: DataFrame, shape: Hyperparameters) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for batch_slice in iter_slices(batch["text"], _COUNTING_SLICE_BYTES):
                tokens, counts = pc.value_counts(
                    _tokenise(batch["text"][batch_slice])[0]
                ).flatten()
                yield tokens, _assign_token_classes(tokens, shape), counts

    partial_df = map_batches(
        texts_df,
        {"token": "string", "class": "int", "count": "bigint"},
        count_partition,
    )
    return partial_df.groupBy("token", "class").agg(F.sum("count").alias("count"))


def _get_top_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to `max_tokens` of the most frequent short tokens, using a histogram cutoff to avoid a global sort."""
    short_tokens_df = counts_df.filter(
        F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    frequency_bin = F.floor(F.log2("count") * 8)
    cumulative_size, cutoff_bin = 0, -1
    for bin_id, bin_size in sorted(
        short_tokens_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_size += bin_size
        if cumulative_size > max_tokens:
            cutoff_bin = bin_id
            break
    sort_keys = [
        ("class", "ascending"),
        ("count", "descending"),
        ("token", "ascending"),
    ]
    return (
        short_tokens_df.filter(frequency_bin > cutoff_bin).toArrow().sort_by(sort_keys)
    )


def _build_lexicon(
    top_tokens: pa.Table, class_masses: np.ndarray, shape: Hyperparameters
) -> Lexicon:
    classes = top_tokens["class"].to_numpy()
    counts = top_tokens["count"].to_numpy()
    slots = np.minimum(
        segment_positions(np.bincount(classes, minlength=shape.classes)),
        shape.slots - 1,
    )
    symbols = (classes * shape.slots + slots).astype(np.int32)
    masses = (
        np.bincount(symbols, counts + SMOOTHING, shape.symbols)
        .astype(float)
        .reshape(shape.classes, -1)
    )
    masses[:, -1] = class_masses - masses[:, :-1].sum(axis=1) + SMOOTHING
    return Lexicon(
        shape,
        top_tokens["token"].combine_chunks().cast(pa.string()),
        counts,
        symbols,
        masses.ravel(),
    )


def _train_round(
    texts_df: DataFrame, lexicon_bc: Broadcast, network: Network
) -> Network:
    """Train one network replica per partition and average their parameters, weighted by token count."""
    network_bc = texts_df.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trainer = Trainer(network_bc.value, TaskContext.get().partitionId())
        for batch in batches:
            for batch_slice in iter_slices(batch["text"], _SLICE_BYTES):
                tokens, lengths = _tokenise(batch["text"][batch_slice])
                trainer.learn(lexicon_bc.value.find(tokens)[1], lengths)
        if trainer.tokens:
            num_rows, num_dims = trainer.network.table.shape
            vectors = to_list_array(
                trainer.network.table.ravel(), np.full(num_rows, num_dims)
            )
            yield np.arange(num_rows), np.full(num_rows, float(trainer.tokens)), vectors

    replicas_df = map_batches(
        texts_df,
        {"row": "int", "tokens": "double", "vector": "array<float>"},
        train_partition,
    )
    mean_exprs = [
        F.expr(f"sum(vector[{i}] * tokens) / sum(tokens) AS v{i}")
        for i in range(network.shape.dimensions)
    ]
    averaged = (
        replicas_df.groupBy("row")
        .agg(*mean_exprs)
        .toArrow()
        .sort_by("row")
        .drop_columns("row")
    )
    network_bc.destroy()
    if not averaged.num_rows:
        return network
    return Network(
        network.shape,
        network.priors,
        np.column_stack([column.to_numpy() for column in averaged.columns]),
    )


def train_scoring_model(
    docs_df: DataFrame,
    *,
    text: str = "text",
    shape: Hyperparameters = Hyperparameters(),
    round_shares: Sequence[int] = (1, 7),
    broadcast_tokens: int = 100_000,
) -> ScoringModel:
    """Count all tokens in the corpus and train the network for one epoch.

    Texts are assigned by hash to rounds with the relative sizes in `round_shares`. In each round, every task trains
    on its own partition and the results are averaged. The short first round gives all tasks a common starting point.
    `broadcast_tokens` limits the number of token counts that are broadcast.

    A null text is treated as empty and yields only the end token. Duplicate rows are each counted. If the input is
    empty, the model treats all tokens as unseen.
    """
    texts_df = docs_df.select(sanitise_text(text).alias("text"))
    counts_df = materialize(_count_tokens(texts_df, shape))
    class_totals = np.zeros((shape.classes, 2), np.int64)
    for class_id, *class_counts in (
        counts_df.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[class_id] = class_counts
    lexicon = _build_lexicon(
        _get_top_tokens(counts_df, broadcast_tokens),
        class_totals @ [1, SMOOTHING],
        shape,
    )

    lexicon_bc = docs_df.sparkSession.sparkContext.broadcast(lexicon)
    network = Network(shape, lexicon.masses / lexicon.masses.sum())
    hash_bucket = F.pmod(F.xxhash64(text), F.lit(sum(round_shares)))
    for start, end in pairwise(np.cumsum([0, *round_shares]).tolist()):
        round_df = docs_df.filter(hash_bucket.between(start, end - 1)).select(
            sanitise_text(text).alias("text")
        )
        network = _train_round(round_df, lexicon_bc, network)
    lexicon_bc.destroy()
    total_tokens, vocab_size = class_totals.sum(axis=0).tolist()
    return ScoringModel(counts_df, total_tokens, vocab_size, lexicon, network)


def _score_with_broadcast_lexicon(
    texts_df: DataFrame, model: ScoringModel
) -> DataFrame:
    """Compute both scores using a count of 0 for non-broadcast tokens, and return those tokens in `rare`."""
    model_bc = texts_df.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )
    log_total = log10(model.total + SMOOTHING * (model.distinct + 1))

    def score(texts: pa.Array) -> tuple:
        lexicon, network = model_bc.value
        tokens, lengths = _tokenise(texts)
        indices, symbols = lexicon.find(tokens)
        log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[indices]
        log_probs_given_symbol = (
            log_counts - np.log10(np.maximum(lexicon.masses, SMOOTHING))[symbols]
        )
        log_probs = (
            network.log_probabilities(symbols, lengths) / np.log(10)
            + log_probs_given_symbol
        )
        num_known = segment_sums(indices >= 0, lengths).astype(np.int64)
        rare = to_list_array(tokens.filter(indices < 0), lengths - num_known)
        return (
            lengths,
            num_known,
            segment_sums(log_counts - log_total, lengths),
            segment_sums(log_probs, lengths),
            rare,
        )

    schema = {
        "n_tokens": "bigint",
        "n_known": "bigint",
        "base_score": "double",
        "score": "double",
    }
    return annotate(
        texts_df, F.col("text"), schema | {"rare": "array<string>"}, score, _SLICE_BYTES
    ).drop("text")


def score_texts(
    docs_df: DataFrame, model: ScoringModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per input row with its `key` and the token counts and scores of its full text.

    `n_tokens` is the number of tokens and `n_known` is the number seen in training. `score` is the text's log10
    probability under the model, and `base_score` is that under a unigram model with additive `SMOOTHING`.

    A null or empty text yields only the end token. Duplicate rows and null keys are preserved. No other columns
    are read or returned.
    """
    texts_df = docs_df.select(
        F.col(key).alias("key"), sanitise_text(text).alias("text")
    )
    scored_df = materialize(
        _score_with_broadcast_lexicon(texts_df, model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_tokens_df = lookup_join(
        scored_df.select("row", F.explode("rare").alias("token")),
        model.counts,
        ["token"],
    )
    corrections_df = rare_tokens_df.groupBy("row").agg(
        F.count("*").alias("seen"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    return scored_df.join(corrections_df, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("seen")).alias("n_known"),
        *(
            (F.col(name) + F.zeroifnull("gain")).alias(name)
            for name in ("base_score", "score")
        ),
    )
