"""Encode text columns to token ids and decode them back. No shuffle is needed, and only the vocabulary is broadcast."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from newsieve.llm.columns import sanitize_utf8, apply_kernel
from newsieve.llm.ragged import RaggedArray
from newsieve.llm.tokens.byte_bpe import ByteBpe, read_tokenizer
from newsieve.sources.files import Location


def encode_texts(
    docs: DataFrame, tokenizer: Location, round_trip: bool = False
) -> DataFrame:
    """Encode ``text`` with a byte-level BPE tokenizer file and add the result as ``ids``.

    With ``round_trip``, also decode the ids into ``decoded``. Special tokens are not added, but are recognised in the
    text. Null and empty texts have no ids, and long texts are not truncated. Rows are encoded independently, including
    duplicates. Existing columns with the same names are replaced. Empty input gives empty output.
    """

    def encode_batch(bpe: ByteBpe, texts: pa.Array) -> dict[str, pa.Array]:
        ids = bpe.encode(texts)
        return {"ids": ids.to_lists()} | (
            {"decoded": bpe.decode(ids)} if round_trip else {}
        )

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return apply_kernel(
        docs,
        encode_batch,
        ByteBpe(read_tokenizer(tokenizer)),
        sanitize_utf8(),
        returns=output_schema,
    )


def decode_ids(df: DataFrame, tokenizer: Location) -> DataFrame:
    """Decode ``ids``, including special tokens, and add the text as ``decoded``.

    Null or empty arrays decode to an empty string. Null and unknown ids are skipped. Invalid UTF-8, e.g. from an array
    truncated mid-character, is replaced with U+FFFD.
    """

    def decode_batch(bpe: ByteBpe, ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": bpe.decode(RaggedArray.of_lists(ids))}

    model = ByteBpe(read_tokenizer(tokenizer))
    return apply_kernel(
        df, decode_batch, model, array_compact("ids"), returns="decoded string"
    )
