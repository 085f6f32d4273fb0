"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is factored into a class and a token within
the class (Goodman, 2001), which gives exact probabilities with only two small softmaxes. All
weights are stored in one flat vector for Spark to broadcast and average.

Activations have shape (units, examples). The layers are narrow, so this layout keeps NumPy's inner
loops on the long axis.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyboard.llm import arrays

# A softmax denominator within this factor of 1 has neither overflowed nor lost precision.
_MAX_SAFE_TOTAL = 1e26


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context window covers ``radius`` tokens on each side."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 32


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    # The last column is the bias, which is multiplied by a hidden unit fixed at 1.
    output: np.ndarray


class WindowNetwork:
    """A context window language model built from corpus token counts.

    Token 0 is the unknown token and has its own class. The others should be sorted by descending
    count. The id after the last token is the padding id, used for contexts at text boundaries.
    """

    def __init__(self, counts: np.ndarray, shape: NetworkShape):
        self.shape, self.padding = shape, len(counts)
        self._counts = counts + 1.0
        mass = np.sqrt(self._counts[1:])
        cumulative_mass = (np.cumsum(mass) - mass) / max(mass.sum(), 1)
        self._class_offsets = arrays.run_offsets(
            np.append(-1, cumulative_mass * (shape.classes - 1) // 1)
        )
        token_classes = arrays.parent_indices(np.diff(self._class_offsets))
        self._class_of = token_classes.astype(np.min_scalar_type(shape.classes))
        num_outputs = len(counts) + len(self._class_offsets) - 1
        self._shapes = _Layers(
            (len(counts) + 1, shape.embedding),
            (2 * shape.radius * shape.embedding, shape.hidden),
            (shape.hidden,),
            (num_outputs, shape.hidden + 1),
        )
        self._layer_offsets = arrays.lengths_to_offsets(
            list(map(np.prod, self._shapes))
        ).tolist()

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(self._layer_offsets[-1], dtype=np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        class_counts = arrays.segment_sums(self._counts, self._class_offsets)
        layers.output[:, -1] = np.log(np.append(self._counts, class_counts))
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its row of context tokens.

        If ``gradient`` is provided, it must be zero-initialized and receives the gradient of the
        total negative log-likelihood.
        """
        layers = self._layers(weights)
        order = np.argsort(self._class_of.take(targets), kind="stable")
        contexts = contexts.take(order, axis=0).astype(np.intp)
        targets = targets.take(order)
        classes = self._class_of.take(targets).astype(np.intp)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.empty((self.shape.hidden + 1, len(targets)), weights.dtype)
        activations = np.matmul(layers.hidden.T, inputs.T, out=hidden[:-1])
        activations += layers.hidden_bias[:, None]
        relu_mask = activations > 0
        activations *= relu_mask
        hidden[-1] = 1

        grads = None if gradient is None else self._layers(gradient)
        softmax = partial(_softmax, hidden, layers.output, grads and grads.output)
        class_unit_offsets = np.array([self.padding, len(layers.output)])
        class_log_probs, hidden_grad = softmax(
            np.array([0, len(targets)]), class_unit_offsets, classes + self.padding
        )
        example_offsets = np.searchsorted(classes, np.arange(len(self._class_offsets)))
        token_log_probs, token_hidden_grad = softmax(
            example_offsets, self._class_offsets, targets
        )
        log_probs = np.empty(len(targets))
        log_probs[order] = class_log_probs + token_log_probs

        if grads is not None:
            hidden_grad += token_hidden_grad
            hidden_grad *= relu_mask
            np.matmul(inputs.T, hidden_grad.T, out=grads.hidden)
            hidden_grad.sum(axis=1, out=grads.hidden_bias)
            np.matmul(hidden_grad.T, layers.hidden.T, out=inputs)
            _scatter_add(
                grads.embeddings, contexts.ravel(), inputs.reshape(contexts.size, -1)
            )
        return log_probs

    def _layers(self, weights: np.ndarray) -> _Layers:
        layer_specs = zip(pairwise(self._layer_offsets), self._shapes, strict=True)
        return _Layers(
            *(
                weights[start:stop].reshape(shape)
                for (start, stop), shape in layer_specs
            )
        )


def _softmax(
    hidden: np.ndarray,
    output: np.ndarray,
    output_slopes: np.ndarray | None,
    example_offsets: np.ndarray,
    unit_offsets: np.ndarray,
    wanted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each target unit in ``wanted`` and the hidden layer gradient.

    The offsets map consecutive ranges of examples to their candidate output units. All logits are
    stored in one contiguous array, so only the matrix multiplications need a loop.
    """
    example_counts = np.diff(example_offsets)
    unit_counts = np.diff(unit_offsets)
    logit_offsets = arrays.lengths_to_offsets(example_counts * unit_counts)
    scores = np.empty(logit_offsets[-1], hidden.dtype)
    exp_sums = np.empty(len(wanted), hidden.dtype)
    bounds = (
        pairwise(offsets.tolist())
        for offsets in (example_offsets, unit_offsets, logit_offsets)
    )
    blocks = [
        (
            slice(first, last),
            slice(*units),
            scores[start:stop].reshape(-1, last - first),
        )
        for (first, last), units, (start, stop) in zip(*bounds, strict=True)
        if first < last
    ]
    base_indices = (
        logit_offsets[:-1] - unit_offsets[:-1] * example_counts - example_offsets[:-1]
    )
    target_indices = (
        base_indices.repeat(example_counts)
        + wanted * example_counts.repeat(example_counts)
        + np.arange(len(wanted))
    )
    ones = np.ones(unit_counts.max(), hidden.dtype)
    for subtract_max in (False, True):
        for examples, units, block in blocks:
            np.matmul(output[units], hidden[:, examples], out=block)
            if subtract_max:
                block -= block.max(axis=0)
        target_logits = scores.take(target_indices)
        with np.errstate(over="ignore", invalid="ignore"):
            np.exp(scores, out=scores)
            for examples, _, block in blocks:
                np.dot(ones[: len(block)], block, out=exp_sums[examples])
        if 1 / _MAX_SAFE_TOTAL < exp_sums.min() and exp_sums.max() < _MAX_SAFE_TOTAL:
            break
    log_probs = target_logits - np.log(exp_sums)
    if output_slopes is None:
        return log_probs, None

    # Logit gradients scaled by each example's softmax denominator, which is divided out below.
    scores[target_indices] -= exp_sums
    scaled_hidden = hidden / exp_sums
    hidden_grad = np.empty_like(hidden[:-1])
    for examples, units, block in blocks:
        np.matmul(block, scaled_hidden[:, examples].T, out=output_slopes[units])
        np.matmul(output[units, :-1].T, block, out=hidden_grad[:, examples])
    hidden_grad /= exp_sums
    return log_probs, hidden_grad


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the rows of ``table`` at ``indices``, accumulating duplicate indices."""
    if table.shape[1] % 2 == 0:
        # View column pairs as complex numbers so that each scatter-add updates two columns.
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    for column, values in zip(table.T, updates.T, strict=True):
        np.add.at(column, indices, values)
