"""Production settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from newsieve.sources.files import Location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
SECRET_CONFIG_KEY = "spark.newsieve.surrogates.secret"


def resolve_tokenizer_path(name: str, directory: Location | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret used to generate PII surrogates from the Spark session config.

    If it is unset, fall back to a publicly known default, which lets anyone test guesses of the original values.
    """
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set, so surrogates are made with a public key", SECRET_CONFIG_KEY
    )
    return "public trial key"
