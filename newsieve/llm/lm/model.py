"""Executor-side language model: encodes words as subword ids, then trains on or scores them."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsieve.llm.lm.attention import Adam, ModelConfig, AttentionModel, ContextWindows
from newsieve.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from newsieve.llm.tokens.byte_bpe import ByteBpe

# Sized so that the logits of one batch fit in a CPU core's cache.
_BATCH_WINDOWS = 384
# First access to newly allocated memory is slow, so expand words in chunks whose temporary buffers can be reused.
_WORDS_PER_BATCH = 2**14
# Small inputs use smaller batches so that training still takes this many optimizer steps.
_MIN_STEPS = 128


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct ASCII-lowercased words, and each text as indices into them."""
    return split_words(pc.ascii_lower(texts))


def encode_subwords(bpe: ByteBpe, words: pa.Array) -> RaggedArray:
    """Encode each word, prefixed with a space, as subword ids by longest match against the vocabulary."""
    symbols = bpe.speculate(
        RaggedArray.of_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    )
    return RaggedArray(bpe.merges.ids[symbols.values], symbols.offsets)


def _assign_alphabetical_classes(
    counts: np.ndarray, token_bytes: RaggedArray, num_classes: int
) -> np.ndarray:
    """Bucket subwords into equal-frequency alphabetical ranges, with a separate class for end-of-text (the last id).

    Context predicts the next subword's prefix better than its frequency.
    """
    order = pc.sort_indices(token_bytes.to_binary()).to_numpy()
    labels = np.full(len(counts), -1)
    labels[order] = (
        (num_classes - 1)
        * (np.cumsum(counts[order]) - counts[order])
        // counts[order].sum()
    )
    return np.unique(labels, return_inverse=True)[1]


@dataclass(frozen=True)
class LanguageModel:
    """Class-factored model over subwords and end-of-text: ``P(id | context) = P(class | context) * P(id | class)``."""

    bpe: ByteBpe
    classes: np.ndarray
    log_within_class: np.ndarray
    shape: ModelConfig
    weights: np.ndarray

    @staticmethod
    def untrained(
        bpe: ByteBpe, id_counts: np.ndarray, config: ModelConfig
    ) -> LanguageModel:
        """Initialize from per-id training counts (end-of-text last). Add-0.5 smoothing avoids zero probabilities."""
        counts = id_counts + 0.5
        classes = _assign_alphabetical_classes(counts, bpe.spellings, config.classes)
        class_counts = np.bincount(classes, counts)
        resolved_config = replace(
            config, classes=len(class_counts), embeddings=len(counts)
        )
        network = AttentionModel.initial(resolved_config, class_counts / counts.sum())
        return LanguageModel(
            bpe,
            classes,
            np.log(counts / class_counts[classes]),
            network.shape,
            network.weights,
        )

    def windows(self, words: pa.Array, texts: RaggedArray) -> ContextWindows:
        subwords = encode_subwords(self.bpe, words)
        lengths = subwords.lengths
        chunks = np.array_split(texts.values, len(texts.values) // _WORDS_PER_BATCH + 1)
        values = np.concatenate(
            [
                subwords.values[concat_ranges(subwords.offsets[chunk], lengths[chunk])]
                for chunk in chunks
            ]
        )
        ids = RaggedArray(
            values, lengths_to_offsets(lengths[texts.values])[texts.offsets]
        )
        return ContextWindows.over(ids, len(self.classes) - 1, self.shape)

    def learn(
        self, windows: ContextWindows, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for one shuffled epoch and return the indices and updated values of the affected weights.

        Training runs on a smaller network that holds embeddings only for the ids present in ``windows``.
        """
        is_present = np.zeros(self.shape.embeddings, bool)
        is_present[windows.stream] = True
        dense_mask = np.ones(
            len(self.weights) - self.shape.width * len(is_present), bool
        )
        weight_indices = np.flatnonzero(
            np.append(np.tile(is_present, self.shape.width), dense_mask)
        )
        network = AttentionModel(
            replace(self.shape, embeddings=np.count_nonzero(is_present)),
            self.weights[weight_indices],
        )
        local_ids = np.cumsum(is_present, dtype=np.int32) - 1
        local_windows = replace(windows, stream=local_ids[windows.stream])
        classes = self.classes[is_present]

        optimizer = Adam(network.weights, learning_rate)
        order = np.random.default_rng(0).permutation(len(windows))
        batch_size = min(_BATCH_WINDOWS, len(windows) // _MIN_STEPS + 8)
        for inputs, targets, loss_mask in local_windows.batches(order, batch_size):
            optimizer.step(network.gradient(inputs, classes.take(targets), loss_mask))
        return weight_indices, network.weights

    def log10_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        network = AttentionModel(self.shape, self.weights)
        scores = []
        for inputs, targets, loss_mask in windows.batches(
            np.arange(len(windows)), _BATCH_WINDOWS
        ):
            log_probs = network.log_probabilities(
                inputs, self.classes.take(targets)
            ) + self.log_within_class.take(targets)
            scores.append(np.einsum("wt,wt->w", log_probs, loss_mask))
        return RaggedArray(
            np.concatenate(scores), windows.starts.offsets
        ).sums() / np.log(10)
