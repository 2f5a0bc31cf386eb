"""A byte-level convolutional network in NumPy, with filters of several widths, max pooling and softmax.

A filter has one weight per byte value at each kernel position (Johnson and Zhang, 2015), so
convolution is a sum of table lookups. Windows are the columns of a matrix of byte values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bestiary.llm.arrays import lengths_to_offsets, positions_within_segments

WINDOW = 128
_PADDING = 256
_MIN_TRAINING_WINDOW = 8
# Windows per batch, small enough for their activations to fit in the CPU cache.
_BATCH_SIZE = 64


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN text classifier.

    `filters` holds one (kernel position, byte, filter) array per width. `output` and `bias` map the
    max-pooled features to `labels`.
    """

    labels: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return (text, label) probabilities: the length-weighted mean softmax over each text's overlapping windows."""
        data, offsets = _end_to_end(texts)
        overlap = max(len(bank) for bank in self.filters) - 1
        stride = WINDOW - overlap
        window_counts = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + positions_within_segments(window_counts) * stride
        )
        lengths = np.minimum(np.repeat(offsets[1:], window_counts) - starts, WINDOW)

        features = []
        for i in range(0, len(starts), _BATCH_SIZE):
            windows = _extract_windows(
                data, starts[i : i + _BATCH_SIZE], lengths[i : i + _BATCH_SIZE]
            )
            features.append(
                np.hstack(
                    [_convolve(bank, windows).max(axis=0) for bank in self.filters]
                )
            )
        weighted_probs = (
            self._softmax(np.maximum(np.vstack(features), 0))
            * np.maximum(lengths, 1)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in `parameters()`."""
        activations = [_convolve(bank, windows) for bank in self.filters]
        features = np.maximum(
            np.hstack([activation.max(axis=0) for activation in activations]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(targets)), targets] -= 1
        logit_grads /= len(targets)

        pooled_grads = np.hsplit(
            (logit_grads @ self.output.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for filter_grad, activation, pooled_grad in zip(
            filter_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            window_idx, filter_idx = np.indices(max_positions.shape)
            for kernel_pos, table_grad in enumerate(filter_grad):
                np.add.at(
                    table_grad,
                    (windows[max_positions + kernel_pos, window_idx], filter_idx),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        """Return all weight arrays, which training updates in place."""
        return [*self.filters, self.output, self.bias]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", features, self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts: Sequence[bytes],
    labels: Sequence[str],
    *,
    widths: Sequence[int] = (1, 2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 800,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteCnn:
    """Train a model with Adam on random windows of `texts`. Window lengths vary so that it also handles short texts."""
    rng = np.random.default_rng(seed)
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    banks = tuple(
        init_weights(width, _PADDING + 1, filters_per_width) for width in widths
    )
    model = ByteCnn(
        tuple(classes),
        banks,
        init_weights(len(widths) * filters_per_width, len(classes)),
        init_weights(len(classes)),
    )
    if not texts:
        return model

    data, offsets = _end_to_end(texts)
    text_lengths = np.diff(offsets)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in model.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=_BATCH_SIZE)
        sampled_lengths = np.minimum(
            rng.integers(_MIN_TRAINING_WINDOW, WINDOW * 3 // 2, _BATCH_SIZE), WINDOW
        )
        lengths = np.minimum(sampled_lengths, text_lengths[batch_indices])
        starts = offsets[batch_indices] + rng.integers(
            text_lengths[batch_indices] - lengths + 1
        )
        grads = model.gradients(
            _extract_windows(data, starts, lengths), targets[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            model.parameters(), grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _end_to_end(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `texts` and return (ASCII-lowercased bytes with one trailing padding byte, per-text offsets)."""
    data = np.frombuffer(b"".join([*texts, b" "]).lower(), np.uint8)
    return data, lengths_to_offsets(np.fromiter(map(len, texts), np.int64))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.intp(_PADDING),
    )


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply a filter bank of one width and return activations of shape (position, window, filter)."""
    num_positions = len(windows) - len(bank) + 1
    activations = bank[0].take(windows[:num_positions], axis=0)
    for kernel_pos in range(1, len(bank)):
        activations += bank[kernel_pos].take(
            windows[kernel_pos : kernel_pos + num_positions], axis=0
        )
    return activations
