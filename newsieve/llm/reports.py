"""Reports that run each operator on a full table with production settings, as functions of ``(spark, data_dir)``.

Large operator outputs, such as token ids or raw bytes, are reported as a size and a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from newsieve.llm.columns import text_or_empty
from newsieve.llm.conversations.trie import build_prefix_trie
from newsieve.llm.lexical.search import rank_documents
from newsieve.llm.lm.scoring import TrainedCorpus
from newsieve.llm.multi_index import nearest_neighbours
from newsieve.llm.packing.first_fit import pack_documents
from newsieve.llm.packing.sequences import split_into_pieces, pack_pieces
from newsieve.llm.pii.replacement import replace_personal_data
from newsieve.llm.quality import assess_quality
from newsieve.llm.settings import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    get_surrogate_secret,
    resolve_tokenizer_path,
)
from newsieve.llm.simhash import near_duplicate_groups
from newsieve.llm.suffixes.repeats import bytes_outside_spans, with_repeated_spans
from newsieve.llm.tokens.coding import encode_texts
from newsieve.llm.tokens.counting import count_tokens
from newsieve.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, whether it exceeds 1,024, and how much text fits within that limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER), TOKEN_LIMIT
    )
    return counts_df.select(
        "doc_id", _n_bytes(), "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with PII replaced by surrogates, and the PII types that were replaced."""
    masked_df = replace_personal_data(
        read_table(spark, data_dir), get_surrogate_secret(spark)
    )
    return masked_df.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), "replaced"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's likelihood under a self-attention model and a word unigram model, with a 20% holdout."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return TrainedCorpus(
        read_table(spark, data_dir), held_out, resolve_tokenizer_path(BYTE_TOKENIZER)
    ).scores()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule. Unmatched pages are allowed."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, whether it is kept, and the rules it fails."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return assess_quality(read_table(spark, data_dir)).select(
        "doc_id", *metrics, "base_failed", "kept", failed_rules
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SHA-256 digests of each document's token ids and decoded text."""
    return encode_texts(
        read_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        round_trip=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five nearest neighbours by cosine, excluding self, of each embedding whose id is a multiple of 50."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 50 == 0, k=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 2,048-token sequence that each document piece is packed into, with its position and checksum."""
    pieces = split_into_pieces(
        read_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, and a digest of the rest."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_repeated_spans(read_table(spark, data_dir), length=50).select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(col("spans")), 256).alias("kept_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, the conversations sharing it, and the bytes saved in its subtree."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).summary()


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 50 documents by BM25 score for each benchmark item, to detect benchmark contamination."""
    return rank_documents(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=50
    )


def first_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 4,096-token sequence that first-fit assigns to each document piece, with its position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        capacity=4096,
        end_id=2,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


REPORTS = (
    quality_verdicts,
    url_verdicts,
    simhash_groups,
    suffix_dedup,
    pii_surrogates,
    bpe_round_trip,
    token_counts,
    lm_scores,
    packed_pieces,
    first_fit_pieces,
    embedding_neighbours,
    benchmark_matches,
    conversation_prefixes,
)
