"""Tests for the attention model (numerical gradients, held-out text) and the unigram baseline (reference counts)."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newsieve.llm import reports
from newsieve.llm.lm.attention import (
    ModelConfig,
    AttentionModel,
    ContextWindows,
    softmax_numerators,
)
from newsieve.llm.lm.model import LanguageModel, tokenize_lowercase
from newsieve.llm.lm.scoring import TrainedCorpus, score_texts
from newsieve.llm.ragged import RaggedArray
from newsieve.llm.settings import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import edge_case_rows
from tests.support import assert_rows

TOKENIZER_FILE = resolve_tokenizer_path(BYTE_TOKENIZER)
TINY_ARCHITECTURE = ModelConfig(context=5, stride=3, width=4, classes=3, embeddings=7)


@pytest.fixture
def network():
    num_weights = len(AttentionModel.initial(TINY_ARCHITECTURE, np.ones(3)).weights)
    return AttentionModel(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.7, num_weights)
    )


def unigram_baseline(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(7, size=(6, 5))
    classes = rng.integers(3, size=(6, 3))
    mask = rng.random((6, 3)) < 0.8

    def loss(delta):
        return (
            -AttentionModel(TINY_ARCHITECTURE, network.weights + delta)
            .log_probabilities(inputs, classes)[mask]
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(inputs, classes, mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_fast_exp_approximates_exp_up_to_constant_factor():
    logits = np.linspace(-30, 30, 100_001, dtype=np.float32)
    assert softmax_numerators(logits.copy()) / np.exp(logits) == pytest.approx(
        2**0.5, rel=0.003
    )


def test_predictions_are_normalized_and_causal(network):
    inputs = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 6], [0, 2, 3, 4, 5]])
    class_probs = np.exp(
        [
            network.log_probabilities(inputs, np.full((3, 3), label))
            for label in range(3)
        ]
    )
    assert class_probs.sum(axis=0) == pytest.approx(np.ones((3, 3)))
    original, last_changed, first_changed = class_probs[0]
    assert np.isclose(original, last_changed).tolist() == [True, True, False]
    assert not np.isclose(original, first_changed).any()


def test_overlapping_windows_score_each_token_once():
    texts = [list(range(1, length + 1)) for length in (0, 1, 2, 3, 11)]
    windows = ContextWindows.over(
        RaggedArray.of_lists(pa.array(texts)), 0, TINY_ARCHITECTURE
    )
    ((inputs, targets, mask),) = windows.batches(np.arange(len(windows)), 100)
    assert targets[mask].tolist() == [token for text in texts for token in (*text, 0)]
    assert inputs[-2:].tolist() == [[4, 5, 6, 7, 8], [7, 8, 9, 10, 11]]


def test_scores_match_token_by_token_attention(network):
    params = network.parts
    classes = np.array([0, 1, 0, 1, 1, 0, 2])
    eos_id = 6
    within_class_log_probs = np.log(1 / np.bincount(classes)[classes])

    def log10_probability(text):
        total = 0.0
        padded = [eos_id] * TINY_ARCHITECTURE.context + text
        for pos, token in enumerate([*text, eos_id]):
            num_visible = (
                TINY_ARCHITECTURE.context
                - TINY_ARCHITECTURE.stride
                + 1
                + pos % TINY_ARCHITECTURE.stride
            )
            reversed_context = params["embedding"][
                :, padded[: TINY_ARCHITECTURE.context + pos][::-1][:num_visible]
            ]
            last_embedding = reversed_context[:, 0]
            attention = np.exp(
                params["query"] @ last_embedding @ reversed_context
                + params["distance_bias"][:num_visible]
            )
            state = np.append(
                last_embedding, reversed_context @ attention / attention.sum()
            )
            exp_logits = np.exp(params["output"] @ state + params["class_bias"])
            total += (
                math.log(exp_logits[classes[token]] / exp_logits.sum())
                + within_class_log_probs[token]
            )
        return total / math.log(10)

    texts = [
        np.random.default_rng(length).integers(eos_id, size=length).tolist()
        for length in (0, 1, 3, 20)
    ]
    model = LanguageModel(
        None, classes, within_class_log_probs, TINY_ARCHITECTURE, network.weights
    )
    scores = model.log10_probabilities(
        ContextWindows.over(
            RaggedArray.of_lists(pa.array(texts)), eos_id, TINY_ARCHITECTURE
        )
    )
    assert scores == pytest.approx(list(map(log10_probability, texts)))


def test_training_is_independent_of_row_order_and_partitioning(
    documents, sample_texts, monkeypatch
):
    monkeypatch.setattr("newsieve.llm.lm.scoring._SHARD_BYTES", 60_000)
    input_dfs = documents(sample_texts), documents(sample_texts[::-1]).repartition(32)
    model, repartitioned_model = (
        TrainedCorpus(df, col("doc_id") % 5 == 0, TOKENIZER_FILE).model
        for df in input_dfs
    )
    assert np.array_equal(
        model.weights, repartitioned_model.weights
    ) and model.shape.embeddings == len(model.classes)


def test_report_on_sample_corpus(spark, data_dir, sample_texts, monkeypatch):
    monkeypatch.setattr("newsieve.llm.blocks.BLOCK_BYTES", 30_000)
    expected = unigram_baseline(
        sample_texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_rows(
        reports.lm_scores(spark, data_dir).filter("score < 0").drop("score"), expected
    )


def test_context_improves_held_out_perplexity(documents, sample_texts):
    corpus = TrainedCorpus(
        documents(sample_texts), col("doc_id") % 5 == 0, TOKENIZER_FILE
    )
    held_out = [row for row in sample_texts if row[0] % 5 == 0]
    windows = corpus.model.windows(
        *tokenize_lowercase(pa.array([text for _, text in held_out]))
    )
    ((_, targets, mask),) = windows.batches(np.arange(len(windows)), len(windows))
    # Upper bound for any model that ignores context: the baseline uses the class frequencies of the held-out texts.
    baseline = AttentionModel(corpus.model.shape, np.zeros_like(corpus.model.weights))
    baseline.parts["class_bias"][:] = np.log(
        np.bincount(corpus.model.classes[targets[mask]]) + 1e-3
    )
    scores = corpus.model.log10_probabilities(windows)
    gain = (
        scores.sum()
        - replace(corpus.model, weights=baseline.weights)
        .log10_probabilities(windows)
        .sum()
    )
    assert 10 ** (gain / mask.sum()) > 1.1
    expected = list(zip((doc_id for doc_id, _ in held_out), scores.tolist()))
    for scored_df in (
        corpus.scores().filter("held_out"),
        score_texts(documents(held_out, "score"), corpus.model),
    ):
        assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
            dict(expected), rel=1e-5
        )


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(8, "Only held out")], []],
    ids=["odd", "no training", "empty"],
)
def test_edge_case_inputs(documents, rows):
    scored_df = TrainedCorpus(
        documents(rows, "held_out", "block", "score"),
        col("doc_id") == 8,
        TOKENIZER_FILE,
    ).scores()
    assert_rows(
        scored_df.filter("score between -1e9 and 0").drop("score"),
        unigram_baseline(rows, lambda doc_id: doc_id == 8),
    )
