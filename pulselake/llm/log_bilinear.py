"""A log-bilinear language model over symbols, trained by noise-contrastive estimation (NCE).

The model follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012), with diagonal context weights. Symbols are grouped into classes with equal numbers of slots, and
P(symbol) = P(class) * P(slot | class). Both factors are exact softmaxes, so normalising takes
`classes + slots` dot products per token instead of `classes * slots`.
"""

from dataclasses import dataclass

import numpy as np

from pulselake.llm.arrays import segment_offsets, segment_positions

_TOKENS_PER_NOISE_DRAW = 32
_TOKENS_PER_PRODUCT = 1024
_TOKENS_PER_SORT = 2**17


@dataclass(frozen=True)
class Hyperparameters:
    """Network size and training settings. One of the `dimensions` is reserved for the bias."""

    classes: int = 128
    slots: int = 64
    dimensions: int = 16
    context: int = 3
    noise_samples: int = 8
    batch_tokens: int = 4096
    learning_rate: float = 0.15
    seed: int = 0

    @property
    def symbols(self) -> int:
        return self.classes * self.slots


class Network:
    """A log-bilinear network that stores all weights in one `table`, so tasks can average them row by row.

    The rows are, in order: symbol target embeddings, class target embeddings, symbol context embeddings, the
    start-of-text context embedding, and the weights for each context position. Scores are relative to `priors`,
    the symbols' unigram probabilities, so an untrained network is exactly the unigram model.
    """

    def __init__(
        self,
        shape: Hyperparameters,
        priors: np.ndarray,
        table: np.ndarray | None = None,
    ) -> None:
        self.shape, self.priors = shape, priors
        self._first_class = shape.symbols
        self._first_context = shape.symbols + shape.classes
        if table is None:
            table_shape = (
                self._first_context + shape.symbols + 1 + shape.context,
                shape.dimensions,
            )
            table = np.random.default_rng(shape.seed).normal(0, 0.05, table_shape)
            table[: self._first_context] = 0
            table[-shape.context :] = 1
        self.table = table.astype(np.float32)

    def contexts(self, symbols: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the table indices of each token's preceding symbols, with one row per context position.

        `token_counts` holds the number of tokens in each text.
        """
        positions = segment_positions(token_counts)
        lags = range(1, self.shape.context + 1)
        lagged_symbols = [
            np.where(positions >= lag, np.roll(symbols, lag), self.shape.symbols)
            for lag in lags
        ]
        return np.stack(lagged_symbols).astype(np.int32) + self._first_context

    def _predicted(self, context_vectors: np.ndarray) -> np.ndarray:
        """Predict the next token's embedding from `context_vectors`."""
        predicted = np.einsum(
            "pnd,pd->nd", context_vectors, self.table[-self.shape.context :]
        )
        predicted[:, 0] = 1
        return predicted

    def log_probabilities(
        self, symbols: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's probability, given the preceding symbols in its text."""
        config = self.shape
        contexts = self.contexts(symbols, token_counts)
        targets = self.table[: self._first_context].copy()
        priors = np.concatenate(
            [self.priors, self.priors.reshape(config.classes, -1).sum(axis=1)]
        )
        targets[:, 0] += np.log(np.maximum(priors, 1e-30))
        targets_by_class = targets[: self._first_class].reshape(
            config.classes, config.slots, -1
        )
        log_probs = np.empty(len(symbols))
        for offset in range(0, len(symbols), _TOKENS_PER_SORT):
            batch_classes = symbols[offset : offset + _TOKENS_PER_SORT] // config.slots
            order = offset + np.argsort(
                batch_classes.astype(np.min_scalar_type(config.classes)), kind="stable"
            )
            classes, slots = np.divmod(symbols[order], config.slots)
            predicted = self._predicted(self.table.take(contexts[:, order], axis=0))
            scores = _log_softmax(targets[self._first_class :], predicted, classes)
            class_offsets = segment_offsets(
                np.bincount(classes, minlength=config.classes)
            )
            for slot_targets, start, end in zip(
                targets_by_class, class_offsets[:-1], class_offsets[1:], strict=True
            ):
                scores[start:end] += _log_softmax(
                    slot_targets, predicted[start:end], slots[start:end]
                )
            log_probs[order] = scores
        return log_probs

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood for `symbols` and their classes against unigram `noise`.

        Tokens are split into equal-sized groups, and the tokens in each group share one row of `noise`.
        """
        num_groups, num_samples = noise.shape
        embedding_dim = self.shape.dimensions
        gradient = np.zeros_like(self.table)
        context_vectors = self.table.take(contexts, axis=0)
        predicted = self._predicted(context_vectors)
        predicted_by_group = predicted.reshape(num_groups, -1, embedding_dim)
        upstream_grad = np.zeros_like(predicted)
        for symbols_per_row, row_offset in (1, 0), (
            self.shape.slots,
            self._first_class,
        ):
            true_rows = symbols // symbols_per_row + row_offset
            noise_rows = noise // symbols_per_row + row_offset
            true_vecs = self.table.take(true_rows, axis=0)
            noise_vecs = self.table.take(noise_rows, axis=0)
            true_grad = (
                1
                - _nce_data_probability(
                    np.einsum("nd,nd->n", predicted, true_vecs), num_samples
                )
            )[:, None]
            noise_grad = -_nce_data_probability(
                predicted_by_group @ noise_vecs.transpose(0, 2, 1), num_samples
            )
            upstream_grad += true_grad * true_vecs + (noise_grad @ noise_vecs).reshape(
                -1, embedding_dim
            )
            _add_rows(gradient, true_rows, true_grad * predicted)
            _add_rows(
                gradient, noise_rows, noise_grad.transpose(0, 2, 1) @ predicted_by_group
            )
        upstream_grad[:, 0] = 0
        for position, context_rows in enumerate(contexts, -self.shape.context):
            _add_rows(gradient, context_rows, upstream_grad * self.table[position])
            gradient[position] = np.einsum(
                "nd,nd->d", upstream_grad, context_vectors[position]
            )
        return gradient


class Trainer:
    """Trains a copy of a network with AdaGrad and tracks the number of tokens processed."""

    def __init__(self, start: Network, seed: int) -> None:
        self.network = Network(start.shape, start.priors, start.table)
        self.tokens = 0
        self._random = np.random.default_rng([start.shape.seed, seed])
        self._noise_edges = np.cumsum(start.priors)[:-1]
        # A positive initial accumulator value dampens the first updates for rare symbols.
        self._squares = np.full_like(self.network.table, 10)

    def learn(self, symbols: np.ndarray, token_counts: np.ndarray) -> None:
        """Train for one shuffled pass over `symbols`. `token_counts` holds the number of tokens in each text."""
        network, config = self.network, self.network.shape
        contexts = network.contexts(symbols, token_counts)
        draws = -(-len(symbols) // _TOKENS_PER_NOISE_DRAW)
        order = np.resize(
            self._random.permutation(len(symbols)), draws * _TOKENS_PER_NOISE_DRAW
        )
        for batch in np.array_split(
            order.reshape(draws, -1), min(draws, -(-len(order) // config.batch_tokens))
        ):
            noise = np.searchsorted(
                self._noise_edges,
                self._random.random((len(batch), config.noise_samples)),
                "right",
            )
            gradient = network.gradient(
                contexts.take(batch.ravel(), axis=1), symbols[batch.ravel()], noise
            )
            self._squares += gradient * gradient
            gradient /= np.sqrt(self._squares)
            network.table += config.learning_rate * gradient
        self.tokens += len(symbols)


def _nce_data_probability(scores: np.ndarray, num_samples: int) -> np.ndarray:
    """Return the probability that each scored token came from the data rather than `num_samples` noise draws."""
    return 1 / (1 + num_samples * np.exp(-np.maximum(scores, -50)))


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add `values` into `table[rows]` in place, accumulating over duplicate row indices."""
    flat_indices = (rows.reshape(-1, 1) * table.shape[1]).astype(np.intp) + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _log_softmax(
    targets: np.ndarray, predicted: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each predicted vector's log-softmax over `targets`, evaluated at its index in `labels`."""
    log_probs = np.empty(len(labels))
    for start in range(0, len(labels), _TOKENS_PER_PRODUCT):
        batch = slice(start, start + _TOKENS_PER_PRODUCT)
        logits = targets @ predicted[batch].T
        logits -= logits.max(axis=0)
        label_logits = logits[labels[batch], np.arange(logits.shape[1])]
        log_probs[batch] = label_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs
