"""A single-layer causal self-attention model in NumPy, with manual backpropagation.

The output is class-factored (Goodman 2001): the network predicts the class of the next subword, and corpus counts give
the probability of each subword within its class. This keeps the output layer small enough to train on and score every
token of a corpus on CPUs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsieve.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Clip logits to this range for numerical stability; subtracting their maximum costs more than everything else.
_LOGIT_LIMIT = 30.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each window has ``context`` inputs, scores its last ``stride`` tokens and advances that far.

    ``embeddings`` is the number of subword ids, as determined by the tokenizer. Each id has its own embedding of size
    ``width`` and belongs to one of ``classes`` output classes.
    """

    context: int = 16
    stride: int = 12
    width: int = 8
    classes: int = 32
    embeddings: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.context or self.classes < 3:
            raise ValueError(
                "the stride must be from 1 to the context, and there must be three classes or more"
            )

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the parameter shapes. With one head, the key and value matrices fold into the query and output."""
        return {
            "embedding": (self.width, self.embeddings),
            "query": (self.width, self.width),
            "distance_bias": (self.context,),
            "output": (self.classes, 2 * self.width),
            "class_bias": (self.classes,),
        }


@dataclass(frozen=True)
class ContextWindows:
    """Sliding windows over a batch of texts. Each token, including end-of-text, is a target in exactly one window."""

    stream: np.ndarray
    starts: RaggedArray
    targets_left: np.ndarray
    shape: ModelConfig

    @staticmethod
    def over(ids: RaggedArray, eos_id: int, config: ModelConfig) -> ContextWindows:
        """Build windows over token ids. ``eos_id`` terminates each text and left-pads its initial context."""
        num_windows = ids.lengths // config.stride + 1
        left_pad = config.context - config.stride + 1
        offsets = lengths_to_offsets(left_pad + num_windows * config.stride)
        stream = np.full(offsets[-1], eos_id, np.int32)
        run_lengths = np.column_stack(
            [
                np.full_like(num_windows, left_pad),
                ids.lengths,
                num_windows * config.stride - ids.lengths,
            ]
        )
        stream[
            np.repeat(np.tile([False, True, False], len(ids)), run_lengths.ravel())
        ] = ids.values
        window_offsets = config.stride * concat_ranges(
            np.zeros_like(num_windows), num_windows
        )
        starts = RaggedArray(
            np.repeat(offsets[:-1], num_windows) + window_offsets,
            lengths_to_offsets(num_windows),
        )
        return ContextWindows(
            stream,
            starts,
            np.repeat(ids.lengths + 1, num_windows) - window_offsets,
            config,
        )

    def __len__(self) -> int:
        return len(self.starts.values)

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield inputs, targets and a mask of non-padding targets, ``batch_size`` windows at a time."""
        context = self.shape.context
        stride = self.shape.stride
        all_windows = sliding_window_view(self.stream, context + 1)
        for indices in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            ids = all_windows[self.starts.values[indices]]
            yield ids[:, :-1], ids[:, -stride:], np.arange(stride) < self.targets_left[
                indices, None
            ]


class _CausalMask:
    """Attention operations restricted to the (target, input) pairs allowed by the causal mask.

    Vectors have shape (dimension, position, window) and pairs (pair, window), so inner loops run along the batch axis.
    """

    def __init__(self, config: ModelConfig):
        targets, inputs = np.tril_indices(
            config.stride, config.context - config.stride, config.context
        )
        self.targets = targets
        self.distances = targets + config.context - config.stride - inputs
        self._of_target = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(targets)))
        ]
        self._of_input = [
            np.flatnonzero(inputs == position) for position in range(config.context)
        ]

    def dots(self, target_vectors: np.ndarray, input_vectors: np.ndarray) -> np.ndarray:
        scores = np.empty(
            (len(self.targets), input_vectors.shape[-1]), input_vectors.dtype
        )
        for target, span in enumerate(self._of_target):
            np.einsum(
                "dw,diw->iw",
                target_vectors[:, target],
                input_vectors[:, : span.stop - span.start],
                out=scores[span],
            )
        return scores

    def normalize(self, pair_weights: np.ndarray) -> None:
        for span in self._of_target:
            pair_weights[span] *= 1 / pair_weights[span].sum(axis=0)

    def to_targets(
        self, pair_weights: np.ndarray, input_vectors: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """For each target, compute the weighted sum of the input vectors it attends to."""
        for target, span in enumerate(self._of_target):
            np.einsum(
                "iw,diw->dw",
                pair_weights[span],
                input_vectors[:, : span.stop - span.start],
                out=out[:, target],
            )
        return out

    def to_inputs(
        self, pair_weights: np.ndarray, target_vectors: np.ndarray
    ) -> np.ndarray:
        """For each input, compute the weighted sum of the target vectors that attend to it."""
        sums = np.empty(
            (len(target_vectors), len(self._of_input), pair_weights.shape[-1]),
            pair_weights.dtype,
        )
        for position, indices in enumerate(self._of_input):
            np.einsum(
                "tw,dtw->dw",
                pair_weights[indices],
                target_vectors[:, -len(indices) :],
                out=sums[:, position],
            )
        return sums


class AttentionModel:
    """Attention network with one flat ``weights`` vector that tasks exchange and average; ``parts`` are views of it."""

    def __init__(self, config: ModelConfig, weights: np.ndarray):
        self.shape, self.weights, self.parts = (
            config,
            weights,
            self._split(config, weights),
        )
        self._mask = _CausalMask(config)

    @staticmethod
    def _split(config: ModelConfig, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        shapes = config.shapes()
        params = np.split(
            flat_weights,
            np.cumsum([np.prod(dimensions) for dimensions in shapes.values()])[:-1],
        )
        return {
            name: param.reshape(shapes[name]) for name, param in zip(shapes, params)
        }

    @staticmethod
    def initial(
        config: ModelConfig, class_priors: np.ndarray, seed: int = 0
    ) -> AttentionModel:
        """Initialize a model that approximates the class priors and attends mostly to the nearest inputs."""
        num_weights = sum(
            np.prod(dimensions) for dimensions in config.shapes().values()
        )
        model = AttentionModel(
            config,
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32),
        )
        model.parts["distance_bias"][:] = -0.5 * np.arange(config.context)
        model.parts["class_bias"][:] = np.log(class_priors)
        return model

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Return unnormalized class probabilities, one column per target, and the activations for backpropagation."""
        params = self.parts
        config = self.shape
        mask = self._mask
        token_ids = np.ascontiguousarray(inputs.T, np.intp)
        embedded = params["embedding"].take(token_ids, axis=1)
        # The output layer takes each target's last input embedding concatenated with its attention output.
        hidden = np.empty(
            (2 * config.width, config.stride * len(inputs)), embedded.dtype
        )
        last_input, attn_output = hidden.reshape(2, config.width, config.stride, -1)
        last_input[:] = embedded[:, -config.stride :]
        queries = (params["query"] @ hidden[: config.width]).reshape(last_input.shape)
        attention = softmax_numerators(mask.dots(queries, embedded))
        attention *= np.exp(params["distance_bias"])[mask.distances, None]
        mask.normalize(attention)
        mask.to_targets(attention, embedded, out=attn_output)
        logits = params["output"] @ hidden
        logits += params["class_bias"][:, None]
        return softmax_numerators(logits), (
            token_ids,
            embedded,
            hidden,
            queries,
            attention,
        )

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target's class."""
        exp_logits, _ = self._forward(inputs)
        return (
            np.log(exp_logits.take(_cells(classes)) / exp_logits.sum(axis=0))
            .reshape(classes.T.shape)
            .T
        )

    def gradient(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the cross-entropy summed over ``loss_mask``, in the same layout as the weights."""
        params = self.parts
        config = self.shape
        mask = self._mask
        grad_logits, (token_ids, embedded, hidden, queries, attention) = self._forward(
            inputs
        )
        grad_logits *= loss_mask.T.ravel() / grad_logits.sum(axis=0)
        grad_logits.ravel()[_cells(classes)] -= loss_mask.T.ravel()
        grad_last_input, grad_attn_output = (params["output"].T @ grad_logits).reshape(
            2, *queries.shape
        )
        grad_scores = mask.dots(grad_attn_output, embedded)
        grad_scores -= np.einsum(
            "dtw,dtw->tw",
            grad_attn_output,
            hidden[config.width :].reshape(queries.shape),
        )[mask.targets]
        grad_scores *= attention
        grad_queries = mask.to_targets(
            grad_scores, embedded, out=np.empty_like(queries)
        ).reshape(config.width, -1)
        grad_last_input += (params["query"].T @ grad_queries).reshape(queries.shape)
        grad_embedded = mask.to_inputs(attention, grad_attn_output)
        grad_embedded += mask.to_inputs(grad_scores, queries)
        grad_embedded[:, -config.stride :] += grad_last_input
        grads = {
            "embedding": np.array(
                [
                    np.bincount(token_ids.ravel(), grad.ravel(), config.embeddings)
                    for grad in grad_embedded
                ]
            ),
            "query": grad_queries @ hidden[: config.width].T,
            "distance_bias": np.bincount(mask.distances, grad_scores.sum(axis=1)),
            "output": grad_logits @ hidden.T,
            "class_bias": grad_logits.sum(axis=1),
        }
        return np.concatenate(
            [grads[name].ravel() for name in params], dtype=self.weights.dtype
        )


def _cells(classes: np.ndarray) -> np.ndarray:
    """Return the index of each target's class in the flattened (class, target) matrix."""
    return classes.T.ravel() * classes.size + np.arange(classes.size)


def softmax_numerators(logits: np.ndarray) -> np.ndarray:
    """Return ``exp(logits)`` up to a constant factor, overwriting ``logits``.

    NumPy's exponential is not vectorized on every CPU, so float32 results are built directly from their bit patterns
    (Schraudolph 1999), with a quadratic mantissa correction. The error is within 0.3%, and a softmax still sums to one.
    """
    np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    logits *= math.log2(math.e)
    buffer = np.rint(logits)
    buffer -= logits
    buffer *= buffer
    buffer *= 0.34
    logits += buffer
    logits += 127.5 - 0.34 / 4
    logits *= 2**23
    np.copyto(buffer.view(np.int32), logits, casting="unsafe")
    return buffer


class Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
