"""A persistent trigram index (Cox, 2012) for wildcard substring search over the full raw text of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_like,
    size,
    struct,
)

from newsieve.functions.wildcards import (
    TRIGRAM_POSTINGS_SCHEMA,
    lower_ascii,
    wildcard_to_regex,
    required_trigrams,
    trigram_postings,
)
from newsieve.jobs.index import IncompleteIndexError
from newsieve.operators.queries import build_in_predicate
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize, materialize_counting
from newsieve.scale.sizing import spread
from newsieve.sources.files import Location
from newsieve.sources.lines import read_query_lines
from newsieve.sources.store import Append, Replace, TableStore, Upsert
from newsieve.sources.tables import write_table

# Use only a pattern's rarest trigrams: longer posting lists cost more to read than they save in regex verification.
_TRIGRAMS_PER_PATTERN = 8
_MAX_LISTED_TRIGRAMS = 10_000
_SORT_KEYS = ("trigram", "first_field")


def _build_inverted_index(
    articles: DataFrame, first_field_id: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized fields (numbered from ``first_field_id``), their postings and the next unused ID."""
    texts = concat(array("title"), coalesce("contents.content", array())).alias("texts")
    documents = spread(articles.select("doc_id", texts))
    exploded = documents.select("doc_id", posexplode("texts").alias("field_no", "raw"))
    field_columns = {
        "field": monotonically_increasing_id() + first_field_id,
        "text": lower_ascii(make_valid_utf8("raw")),
    }
    fields = materialize(
        exploded.dropna(subset="raw").withColumns(field_columns).drop("raw")
    )
    binary_fields = fields.select("field", col("text").cast("binary"))
    postings = materialize(
        binary_fields.mapInArrow(trigram_postings, TRIGRAM_POSTINGS_SCHEMA)
    )
    return fields, postings, fields.agg(F.max("field") + 1).first()[0] or first_field_id


def _document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("trigram").agg(F.sum(size("slots")).alias("holders"))


class TrigramIndex:
    """A trigram index stored as ``fields``, ``postings`` and ``trigrams`` tables in one directory.

    The tables are committed atomically. A field is an article's title (``field_no`` 0) or one of its content blocks,
    stored in lowercase. Posting lists are split into bounded blocks, range-partitioned and sorted, so a common trigram
    spans many files and a search reads only the row groups containing its trigrams.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.store = TableStore(spark, path)
        if "trigrams" not in self.store:
            raise IncompleteIndexError(f"{path} holds no complete trigram index")

    @classmethod
    def build(cls, articles: DataFrame, path: Location) -> TrigramIndex:
        """Index the full text of every non-null field, including markup, overwriting any trigram index at ``path``."""
        fields, postings, next_field_id = _build_inverted_index(articles, 0)
        tables = {
            "fields": fields,
            "postings": postings.orderBy(*_SORT_KEYS),
            "trigrams": _document_frequencies(postings),
        }
        table_changes = {name: Replace(df) for name, df in tables.items()}
        TableStore(articles.sparkSession, path).commit(
            table_changes, next_field=next_field_id
        )
        return cls(articles.sparkSession, path)

    def update(self, articles: DataFrame) -> None:
        """Upsert articles by ``doc_id``. Upserting an article with no text deletes it from the index.

        Only the given articles are indexed. Field IDs are never reused, so the postings of a replaced field remain as
        harmless orphans until the next build. Applying the same articles twice does not change search results.
        """
        fields, postings, next_field_id = _build_inverted_index(
            articles, self.store.properties["next_field"]
        )
        frequencies = self.store.read("trigrams").union(_document_frequencies(postings))
        table_changes = {
            "fields": Upsert(fields, articles.select("doc_id")),
            "postings": Append(postings.orderBy(*_SORT_KEYS)),
            "trigrams": Replace(
                frequencies.groupBy("trigram").agg(F.sum("holders").alias("holders"))
            ),
        }
        self.store.commit(table_changes, next_field=next_field_id)

    def _conditions(self, patterns: DataFrame) -> DataFrame:
        """Materialize each pattern's rarest trigrams, with their count as ``needed``. All of them must match."""
        required = patterns.select("number", explode("trigrams").alias("trigram"))
        frequencies = skew_aware_join(
            required, self.store.read("trigrams"), "trigram", "left", salt_by="number"
        )
        rarest = top_n_per_group(
            frequencies,
            ["number"],
            [asc("holders"), asc("trigram")],
            _TRIGRAMS_PER_PATTERN,
        )
        required_count = count("*").over(Window.partitionBy("number"))
        return materialize(
            rarest.select("number", "trigram", required_count.alias("needed"))
        )

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Intersect posting lists to get ``(number, field)`` candidates for materialized ``(number, trigrams)`` rows."""
        conditions = self._conditions(patterns)
        postings = self.store.read("postings")
        trigrams = [
            row.trigram
            for row in conditions.select("trigram")
            .distinct()
            .take(_MAX_LISTED_TRIGRAMS + 1)
        ]
        if len(trigrams) <= _MAX_LISTED_TRIGRAMS:
            postings = postings.filter(build_in_predicate("trigram", trigrams))
        matched_postings = skew_aware_join(
            postings, conditions, "trigram", salt_by="first_field"
        )
        blocks = matched_postings.groupBy("number", "first_field", "needed")
        slot_lists = col("lists")
        matched_blocks = blocks.agg(collect_list("slots").alias("lists")).filter(
            size(slot_lists) == col("needed")
        )
        intersection = aggregate(
            slot_lists, slot_lists[0], lambda acc, slots: array_intersect(slots, acc)
        )
        slots = matched_blocks.select(
            "number", "first_field", explode_outer(intersection).alias("slot")
        ).dropna()
        return slots.select("number", (col("first_field") + col("slot")).alias("field"))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query row once per ``doc_id`` matching its ``pattern``, with the count of matching ``fields``
        and the lowest matching ``field_no`` as ``first_field``.

        A pattern can match any substring of a field, ignoring ASCII case. Wildcards also match line breaks. Only
        candidate fields are verified, except for patterns without three consecutive literal bytes, which share one
        full scan of the fields. A null pattern matches nothing and an empty pattern matches every field.
        """
        input_row = struct(*queries.columns).alias("given")
        pattern = lower_ascii("pattern")
        parsed = queries.select(
            input_row,
            wildcard_to_regex(pattern).alias("regex"),
            required_trigrams(pattern).alias("trigrams"),
        )
        distinct_patterns = (
            parsed.drop("given")
            .dropna()
            .distinct()
            .withColumn("number", monotonically_increasing_id())
        )
        needs_full_scan = size("trigrams") == 0
        patterns, (full_scan_count,) = materialize_counting(
            distinct_patterns, needs_full_scan
        )

        fields = self.store.read("fields")
        regexes = patterns.drop("trigrams")
        candidates = skew_aware_join(
            join_large_table(self.candidates(patterns), fields, "field"),
            regexes,
            "number",
            salt_by="field",
        )
        if full_scan_count:
            cross_join_inputs = (
                df.withColumn("_all", lit(0))
                for df in (fields, patterns.filter(needs_full_scan))
            )
            candidates = candidates.unionByName(
                skew_aware_join(*cross_join_inputs, "_all", salt_by="field").select(
                    candidates.columns
                )
            )
        matches = candidates.filter(regexp_like("text", "regex")).groupBy(
            "number", "doc_id"
        )
        doc_matches = matches.agg(
            count("*").cast("int").alias("fields"),
            F.min("field_no").alias("first_field"),
        )
        query_lookup = materialize(
            parsed.join(regexes, "regex").select("given", "number")
        )
        return skew_aware_join(
            doc_matches, query_lookup, "number", salt_by="doc_id"
        ).select("given.*", "doc_id", "fields", "first_field")


def search_wildcards(
    spark: SparkSession, index_path: Location, pattern_file: Location, output: Location
) -> DataFrame:
    """Match a file with one pattern per line against a trigram index, write the matches as a table and return them."""
    patterns = read_query_lines(spark, pattern_file).withColumnRenamed(
        "query_text", "pattern"
    )
    return write_table(
        TrigramIndex(spark, index_path).search(patterns.filter(col("pattern") != "")),
        output,
    )
