"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A network is trained to predict a masked word from its left and right context. A document's score
is the sum of the log-probabilities that the model assigns to its words. Both the vocabulary and
the weights are learned from the whole corpus.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.lexicon import (
    Lexicon,
    build_lexicon,
    split_into_blocks,
    text_key,
    unpack_tokens,
)
from tallyboard.llm.window_network import NetworkShape, WindowNetwork
from tallyboard.sources.scratch import materialize, materialize_and_release

_LEARNING_RATE = 0.1
_STEP_WORDS = 2048
_SCORE_BATCH_SIZE = 2048
_UPDATE_BATCH_SIZE = 1 << 15
_WEIGHTS_PER_ROW = 4096
_BATCH_WORDS = 1 << 19
_SHARD_WORDS = 1 << 19
_STATE_SCHEMA = "start long, state binary, n_masked long"
_SCORES_SCHEMA = "n_words long, pseudo_log_likelihood double, pseudo_perplexity double"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a lexicon and a network trained on its tokens.

    A word's probability is P(token | context tokens) * P(word | token) (Brown et al., 1992). The
    lexicon is stored in scratch space and is only valid until that is cleaned up.
    """

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray

    @property
    def vocabulary(self) -> pa.Array:
        """The words that have a dedicated token, starting at token 1."""
        return self.lexicon.frequent


def fit_masked_model(
    documents: DataFrame,
    text_column: str = "text",
    min_documents: int = 2,
    shape: NetworkShape = NetworkShape(),
    stages: int = 6,
    seed: int = 0,
) -> MaskedModel:
    """Build the lexicon and train for one epoch, masking every word once.

    The model knows every word that occurs in at least ``min_documents`` documents. Rarer words are
    treated as unknown in training and scored by their spelling, so gibberish does not score well
    just because the model was trained on it.

    Texts are hashed into shards of about half a million words, and the shards are split across
    ``stages``. Each stage trains one network replica per shard and averages the replicas, so the
    weights do not depend on the input partitioning. The network is collected and broadcast, while
    the lexicon grows with the corpus and remains a table. If the corpus has no words, the model
    treats every word as unknown.
    """
    return _fit(documents, text_column, min_documents, shape, stages, seed)[0]


def score_pseudo_likelihood(
    documents: DataFrame, model: MaskedModel, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``pseudo_log_likelihood`` and per-word ``pseudo_perplexity`` columns.

    A text without words has a log-likelihood of 0 and a null perplexity. Perplexity is capped at
    about 1e304 to avoid overflowing a double. The documents are read twice.
    """
    encoded_df = model.lexicon.code(split_into_blocks(documents, text_column))
    return _with_scores(
        documents, text_column, model, encoded_df.dropDuplicates(["key"])
    )


def fit_and_score(
    documents: DataFrame,
    text_column: str = "text",
    min_documents: int = 2,
    shape: NetworkShape = NetworkShape(),
    stages: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Fit a model as in ``fit_masked_model`` and score the same documents, encoding them once."""
    model, encoded_df = _fit(documents, text_column, min_documents, shape, stages, seed)
    return _with_scores(documents, text_column, model, encoded_df)


class _Examples:
    """Masked-word examples from a batch of encoded texts, with padding between the texts."""

    def __init__(self, network: WindowNetwork, encoded_batch: pa.RecordBatch):
        tokens, self.offsets = unpack_tokens(encoded_batch)
        self.counts = np.diff(self.offsets)
        self._radius = network.shape.radius
        self._starts = np.arange(len(tokens)) + self._radius * arrays.parent_indices(
            self.counts
        )
        padded_size = len(tokens) + self._radius * (len(encoded_batch) + 1)
        self._padded = np.full(padded_size, network.padding, tokens.dtype)
        self._padded[self._radius :][self._starts] = tokens

    def __len__(self) -> int:
        return len(self._starts)

    def shuffle(self, rng: np.random.Generator) -> None:
        """Shuffle the examples in place, preserving each word's context."""
        rng.shuffle(self._starts)

    def masked(self, batch_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context tokens and target tokens for a slice of the examples."""
        radius = self._radius
        window_offsets = np.array(
            [radius, *range(radius), *range(radius + 1, 2 * radius + 1)]
        )
        windows = self._padded.take(window_offsets[:, None] + self._starts[batch_slice])
        return windows[1:].T, windows[0]


def _split_batches_by_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``_BATCH_WORDS`` words, excluding its last text."""
    for batch in batches:
        for start, stop in pairwise(
            arrays.run_offsets(unpack_tokens(batch)[1][:-1] // _BATCH_WORDS)
        ):
            yield batch[start:stop]


def _fit(
    documents: DataFrame,
    text_column: str,
    min_documents: int,
    shape: NetworkShape,
    stages: int,
    seed: int,
) -> tuple[MaskedModel, DataFrame]:
    """Fit the model and return it with the deduplicated, encoded training texts."""
    blocks = split_into_blocks(documents, text_column)
    lexicon = build_lexicon(blocks, min_documents)
    grouped = lexicon.code(blocks).groupBy("key")
    agg_exprs = (F.any_value(name).alias(name) for name in ("tokens", "log_share"))
    encoded_df = materialize_and_release(
        grouped.agg(*agg_exprs, F.count("*").alias("copies"))
    )

    network = WindowNetwork(lexicon.token_counts, shape)
    weights = network.initial_weights(seed)
    # Adagrad's squared-gradient sums are averaged and carried between stages with the weights.
    state = np.stack((weights, np.ones_like(weights)))
    shards_per_stage = ceil((lexicon.token_counts.sum() + 1) / _SHARD_WORDS / stages)
    sharded_df = _assign_shards(encoded_df, stages * shards_per_stage)
    # Shards are small but expensive to train, so avoid size-based coalescing and hash partitioning.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_args = min(shuffle_partitions, shards_per_stage), F.expr(
        f"int(shard DIV {stages})"
    )
    for stage in range(stages):
        stage_df = sharded_df.filter(
            f"shard % {stages} = {stage} AND length(tokens) > 0"
        )
        state = _train(network, state, stage_df.repartitionById(*partition_args), seed)
    return MaskedModel(lexicon, network, state[0]), encoded_df


def _assign_shards(encoded_df: DataFrame, n_shards: int) -> DataFrame:
    """Distribute each text's ``copies`` round-robin across the shards to avoid skew."""
    exploded_df = encoded_df.withColumn(
        "lot", F.expr(f"explode(sequence(0, least(copies, {n_shards}) - 1))")
    )
    return exploded_df.selectExpr(
        f"(pmod(xxhash64(key), {n_shards}) + lot) % {n_shards} AS shard",
        f"(copies - lot - 1) DIV {n_shards} + 1 AS copies",
        "key",
        "tokens",
    )


def _with_scores(
    documents: DataFrame, text_column: str, model: MaskedModel, encoded_df: DataFrame
) -> DataFrame:
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.network, model.weights)
    )
    scores_df = frames.map_batches(
        encoded_df, partial(_score, model_broadcast), f"key binary, {_SCORES_SCHEMA}"
    )
    scores_df = materialize(scores_df)
    score_columns = scores_df.columns[1:]
    join_key, result_column = (
        frames.unique_column_name(documents, prefix) for prefix in ("key", "result")
    )
    return (
        documents.withColumn(join_key, text_key(text_column))
        .join(
            scores_df.select(
                F.col("key").alias(join_key),
                F.struct(*score_columns).alias(result_column),
            ),
            join_key,
            "left",
        )
        .withColumns({name: F.col(result_column)[name] for name in score_columns})
        .drop(join_key, result_column)
    )


def _score(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    network, weights = shared.value
    for batch in _split_batches_by_words(batches):
        examples = _Examples(network, batch)
        log_probs = np.zeros(len(examples))
        for start in range(0, len(examples), _SCORE_BATCH_SIZE):
            batch_slice = slice(start, start + _SCORE_BATCH_SIZE)
            log_probs[batch_slice] = network.log_probabilities(
                weights, *examples.masked(batch_slice)
            )
        log_likelihoods = (
            arrays.segment_sums(log_probs, examples.offsets)
            + batch["log_share"].to_numpy()
        )
        perplexities = np.exp(
            np.minimum(-log_likelihoods / np.maximum(examples.counts, 1), 700)
        )
        yield {
            "key": batch["key"],
            "n_words": examples.counts,
            "pseudo_log_likelihood": log_likelihoods,
            "pseudo_perplexity": pa.array(perplexities, mask=examples.counts == 0),
        }


def _train(
    network: WindowNetwork, state: np.ndarray, shards_df: DataFrame, seed: int
) -> np.ndarray:
    """Train on each shard and return the average of the resulting states, weighted by word count.

    Each task pre-aggregates its shards, so it shuffles one state however many shards it trains.
    """
    model_broadcast = shards_df.sparkSession.sparkContext.broadcast((network, state))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _average_states(
            _train_shard(*model_broadcast.value, shard, seed)
            for shard in _iter_shards(batches)
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _average_states(batch.to_pydict() for batch in batches)

    trained_df = frames.map_batches(
        shards_df.sortWithinPartitions("shard"), train_partition, _STATE_SCHEMA
    )
    merged_df = frames.map_batches(
        trained_df.repartition("start"), merge_states, _STATE_SCHEMA
    )
    state_chunks = (
        materialize_and_release(merged_df)
        .toArrow()
        .sort_by("start")["state"]
        .to_pylist()
    )
    return (
        np.frombuffer(b"".join(state_chunks), state.dtype).reshape(state.shape)
        if state_chunks
        else state
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(arrays.run_offsets(batch["shard"].to_numpy()))
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        yield pa.Table.from_batches(shard_chunks)


def _average_states(states: Iterable[ColumnBatch]) -> Iterator[ColumnBatch]:
    """Average the state chunks for each ``start`` offset, weighted by ``n_masked``."""
    sums, counts = {}, Counter()
    for batch in states:
        for start, state, count in zip(
            batch["start"], batch["state"], batch["n_masked"], strict=True
        ):
            sums[start] = sums.get(start, 0) + np.frombuffer(
                state, np.float32
            ) * np.float64(count)
            counts[start] += count
    if counts:
        means = [
            (sums[start] / counts[start]).astype(np.float32).tobytes()
            for start in counts
        ]
        yield {"start": list(counts), "state": means, "n_masked": list(counts.values())}


def _train_shard(
    network: WindowNetwork, initial: np.ndarray, shard: pa.Table, seed: int
) -> ColumnBatch:
    """Run Adagrad on one shard. The example order depends only on its texts and the seed."""
    shard = shard.sort_by("key").combine_chunks()
    (texts,) = shard.take(
        arrays.parent_indices(shard["copies"].to_numpy())
    ).to_batches()
    examples = _Examples(network, texts)
    state = initial.copy()
    examples.shuffle(np.random.default_rng([seed, len(examples)]))
    gradient = np.zeros_like(state[0])
    # Update the weights in chunks that fit in the CPU cache.
    n_chunks = ceil(len(gradient) / _UPDATE_BATCH_SIZE)
    update_chunks = list(
        zip(*(np.array_split(row, n_chunks) for row in (*state, gradient)), strict=True)
    )
    for start in range(0, len(examples), _STEP_WORDS):
        contexts, targets = examples.masked(slice(start, start + _STEP_WORDS))
        network.log_probabilities(state[0], contexts, targets, gradient)
        for weights, squared_grad_sums, grads in update_chunks:
            buffer = np.square(grads)
            squared_grad_sums += buffer
            grads *= _LEARNING_RATE
            grads /= np.sqrt(squared_grad_sums, out=buffer)
            weights -= grads
            grads.fill(0)
    starts = range(0, state.size, _WEIGHTS_PER_ROW)
    state_chunks = np.split(state.ravel(), starts[1:])
    return {
        "start": starts,
        "state": state_chunks,
        "n_masked": [len(examples)] * len(state_chunks),
    }
