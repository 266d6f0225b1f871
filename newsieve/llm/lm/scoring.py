"""Train the language model on a corpus and score every document, alongside a word-unigram baseline.

Every training token is counted and trained on once. Training uses iterative parameter mixing (McDonald et al. 2010):
in each phase, every shard updates its own copy of the weights, and the copies are averaged. Shards are hash-partitioned
and sorted, and weights are summed in fixed point, so scores do not depend on the file layout or the cluster. Only the
weights and one count per subword id are collected to the driver.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from newsieve.llm.blocks import (
    KeyCounts,
    TextBlocks,
    sum_bucket_counts,
    counts_in_other_blocks,
)
from newsieve.llm.columns import share, sanitize_utf8, apply_kernel
from newsieve.llm.lm.attention import ModelConfig
from newsieve.llm.lm.model import LanguageModel, tokenize_lowercase, encode_subwords
from newsieve.llm.ragged import RaggedArray
from newsieve.llm.tokens.byte_bpe import ByteBpe, read_tokenizer
from newsieve.scale.scratch import materialize
from newsieve.sources.files import Location

# End-of-text token. It cannot collide with a word because words never contain whitespace.
_END_OF_TEXT = "\n"
# (hash buckets out of 16, learning rate) per phase. Short early phases keep the shards' weights from diverging.
_TRAINING_SCHEDULE = ((range(0, 1), 0.02), (range(1, 4), 0.01), (range(4, 16), 0.005))
_SHARD_BYTES = 6 * 2**20
_FIXED_POINT_SCALE = 2**20


def _tokenize_and_count(block: pa.Table) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return a block's vocabulary (end-of-text last), its tokenized texts, and each word's training count."""
    words, texts = tokenize_lowercase(block["text"].combine_chunks())
    weights = block["copies"].to_numpy() * ~block["held_out"].to_numpy()
    counts = np.bincount(
        texts.values, np.repeat(weights, texts.lengths), len(words) + 1
    ).astype(np.int64)
    counts[-1] = weights.sum()
    return (
        pa.concat_arrays([words, pa.array([_END_OF_TEXT], words.type)]),
        texts,
        counts,
    )


def _count_training_words(block: pa.Table) -> KeyCounts:
    words, _, counts = _tokenize_and_count(block)
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    return words.take(non_empty), counts[non_empty]


def _sum_vectors(vectors: DataFrame, column: str, size: int) -> np.ndarray:
    """Return the element-wise sum of a column of arrays of length ``size``, aggregated in Spark."""
    sums = (
        vectors.select(posexplode(column))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
    )
    return np.bincount(sums["pos"].to_numpy(), sums["sum"].to_numpy(), size)


class TrainedCorpus:
    """A corpus of ``(doc_id, text)`` and the ``model`` trained on the rows that are not ``held_out``.

    A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token. A null or empty text has
    only that token, and long texts are not truncated. Duplicate rows are counted and scored once per occurrence. Rows
    where ``held_out`` is null are used for training. Without training data, the subword distribution is roughly
    uniform. Empty input produces no scores. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column,
        tokenizer: Location,
        config: ModelConfig = ModelConfig(),
    ):
        held_out = coalesce(held_out, lit(False))
        self._texts = docs.select(
            "doc_id", sanitize_utf8().alias("text"), held_out.alias("held_out")
        )
        blocks = TextBlocks.deal(self._texts, "doc_id", "text")
        distinct_rows = (
            blocks.rows.repartition("block")
            .groupBy(*blocks.rows.columns)
            .agg(count("*").alias("copies"))
        )
        self._blocks = replace(blocks, rows=distinct_rows)
        self._tallies = materialize(
            self._blocks.tally(_count_training_words, "string", bytes_per_key=16)
        )
        bpe = ByteBpe(read_tokenizer(tokenizer))
        self.train_tokens, self.train_vocabulary, id_counts = self._totals(bpe)
        self.model = LanguageModel.untrained(bpe, id_counts, config)
        for hash_buckets, learning_rate in _TRAINING_SCHEDULE:
            self.model = self._trained_on(hash_buckets, learning_rate)

    def _totals(self, bpe: ByteBpe) -> tuple[int, int, np.ndarray]:
        """Return the training token count, the vocabulary size, and the count of each subword id."""
        get_bpe = share(self._texts.sparkSession, bpe)
        num_ids = len(bpe.spellings) + 1

        def summarize_bucket(bucket_counts: pa.Table) -> pa.Table:
            words, totals, _ = sum_bucket_counts(bucket_counts)
            is_end = pc.equal(words, _END_OF_TEXT).to_numpy(zero_copy_only=False)
            subwords = encode_subwords(get_bpe(), words)
            counts = np.bincount(
                subwords.values, np.repeat(totals * ~is_end, subwords.lengths), num_ids
            )
            counts[-1] = totals[is_end].sum()
            return pa.table(
                {
                    "tokens": [totals.sum()],
                    "different": [np.count_nonzero(totals)],
                    "ids": [counts],
                }
            )

        schema = "tokens long, different long, ids array<double>"
        bucket_stats = materialize(
            self._blocks.by_bucket(self._tallies).applyInArrow(summarize_bucket, schema)
        )
        num_tokens, vocab_size = bucket_stats.agg(
            F.sum("tokens"), F.sum("different")
        ).first()
        return (
            num_tokens or 0,
            vocab_size or 0,
            _sum_vectors(bucket_stats, "ids", num_ids),
        )

    def _trained_on(self, hash_buckets: range, learning_rate: float) -> LanguageModel:
        """Return the model after one phase. Each subword embedding is averaged over the shards containing it."""
        get_model = share(self._texts.sparkSession, self.model)

        def train_shard(shard: pa.Table) -> pa.Table:
            model = get_model()
            texts = shard.sort_by("text")["text"].combine_chunks()
            indices, weights = model.learn(
                model.windows(*tokenize_lowercase(texts)), learning_rate
            )
            return pa.table(
                {
                    "place": indices,
                    "vote": np.rint(weights * _FIXED_POINT_SCALE).astype(np.int64),
                }
            )

        row_hash = xxhash64("doc_id", "text")
        num_shards = self._blocks.size * len(hash_buckets) // 16 // _SHARD_BYTES + 1
        train_df = self._texts.filter(
            pmod(row_hash, lit(16)).isin(*hash_buckets) & ~col("held_out")
        )
        shards = train_df.select(
            pmod(shiftright(row_hash, 4), lit(num_shards)).alias("shard"), "text"
        ).groupBy("shard")
        shard_weights = shards.applyInArrow(
            train_shard, "place long, vote long"
        ).groupBy("place")
        means = materialize(
            shard_weights.agg(
                (F.sum("vote") / count("*") / _FIXED_POINT_SCALE).alias("mean")
            )
        ).toArrow()
        weights = self.model.weights.copy()
        weights[means["place"].to_numpy()] = means["mean"].to_numpy()
        return replace(self.model, weights=weights)

    def scores(self) -> DataFrame:
        """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

        ``score`` is the model's log10 probability of the text. ``base_score`` is its log10 probability under a
        word-unigram model with add-0.5 smoothing, and ``n_known`` counts the tokens seen in training.
        """
        get_model = share(self._texts.sparkSession, self.model)
        train_tokens = self.train_tokens
        smoothed_total = train_tokens + 0.5 * (self.train_vocabulary + 1)

        def score_block(block: pa.Table, count_lookup: pa.Table) -> pa.Table:
            model, (words, texts, counts) = get_model(), _tokenize_and_count(block)
            counts += counts_in_other_blocks(words, count_lookup)

            def sum_per_text(word_values: np.ndarray) -> np.ndarray:
                return (
                    RaggedArray(word_values[texts.values], texts.offsets).sums()
                    + word_values[-1]
                )

            return pa.table(
                {name: block[name] for name in ("doc_id", "held_out", "copies")}
                | {
                    "n_tokens": texts.lengths + 1,
                    "n_known": sum_per_text(counts > 0).astype(np.int64),
                    "train_tokens": np.full(len(texts), train_tokens),
                    "base_score": sum_per_text(
                        np.log10((counts + 0.5) / smoothed_total)
                    ),
                    "score": model.log10_probabilities(model.windows(words, texts)),
                }
            )

        schema = f"""doc_id {dict(self._texts.dtypes)["doc_id"]}, held_out boolean, copies long,
            n_tokens long, n_known long, train_tokens long, base_score double, score double"""
        scored = self._blocks.revisit(self._tallies, score_block, schema)
        return scored.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
            "copies"
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the log10 probability of ``text`` as ``score``, without a shuffle. The model may come from any corpus.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Every row is scored,
    including duplicates, and empty input returns no rows. An existing ``score`` column is overwritten.
    """

    def score_batch(
        local_model: LanguageModel, texts: pa.Array
    ) -> dict[str, np.ndarray]:
        return {
            "score": local_model.log10_probabilities(
                local_model.windows(*tokenize_lowercase(texts))
            )
        }

    return apply_kernel(
        docs, score_batch, model, sanitize_utf8(), returns="score double"
    )
