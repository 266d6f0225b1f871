"""Block-max posting lists, which let a search server skip blocks based on their maximum score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, col, collect_list, sort_array, struct

from newsieve.operators.corpus import Corpus
from newsieve.operators.scoring import score_postings
from newsieve.scale.ordering import add_row_numbers


def build_posting_blocks(corpus: Corpus, block_size: int = 128) -> DataFrame:
    """Split each term's postings, sorted by ``doc_id``, into blocks with ``doc_ids``, ``tfs`` and the maximum DPH.

    Row numbers are assigned across partitions, so even a term found in every document never lands in a single one.
    """
    scored = score_postings(corpus).select("term", "doc_id", "tf", "score")
    numbered = add_row_numbers(scored, ["term"], [asc("doc_id")], "place")
    blocks = numbered.groupBy(
        "term", ceil(col("place") / block_size).cast("int").alias("block_no")
    ).agg(
        sort_array(collect_list(struct("doc_id", "tf"))).alias("block"),
        F.max("score").alias("max_score"),
    )
    doc_ids = col("block.doc_id").alias("doc_ids")
    tfs = col("block.tf").alias("tfs")
    return blocks.select("term", "block_no", doc_ids, tfs, "max_score")
