"""Boolean search: evaluate any number of expressions with AND, OR, NOT and parentheses in one pass over the postings.

The posting lists of an expression's terms divide the corpus into the regions of a Venn diagram, and any intersection,
union or difference of those lists is a set of regions. Each region is therefore counted and truncated to its top
documents once, and expressions are evaluated per region rather than per document. Expressions with the same terms
share a diagram. The region outside all lists, which NOT can select, is counted by subtraction and never fully
enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bit_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    getbit,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from newsieve.functions.arrays import collect_in_order, term_counts
from newsieve.functions.boolean import (
    compile_postfix,
    evaluate_postfix,
    parse_expression,
)
from newsieve.functions.text import Analyzer
from newsieve.operators.corpus import Corpus
from newsieve.operators.full_order import tails
from newsieve.operators.queries import collect_terms_if_small
from newsieve.operators.scoring import Scorer, hit_order, score_postings
from newsieve.operators.search import RESULTS_PER_QUERY
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize, materialize_counting

_WORD_BITS = 64
_REGION_KEYS = ["query_id", "held"]


def _evaluate_program() -> Column:
    """Evaluate ``program`` for a region. ``held`` is a bitmask over ``terms``, and is null for the outer region."""

    def has_term(term: Column) -> Column:
        index = (array_position("terms", term) - 1).cast("int")
        return getbit(
            get("held", floor(index / _WORD_BITS).cast("int")), index % _WORD_BITS
        ).eqNullSafe(1)

    return evaluate_postfix("program", has_term)


def _iter_unmatched_documents(
    scorer: Scorer, pending: DataFrame, documents: DataFrame, limit: int
) -> Iterator[DataFrame]:
    """Yield the highest-ID documents matching no term for each ``(query_id, size)`` row, scanning growing ID ranges."""
    for tail in tails(documents):
        hits = (
            scorer if tail.whole else scorer.among(col("doc_id") >= tail.floor)
        ).matches()
        unmatched = tail.offer_to(pending).join(
            hits, ["query_id", "doc_id"], "left_anti"
        )
        top_unmatched = materialize(
            top_n_per_group(unmatched, ["query_id"], [desc("doc_id")], limit).join(
                pending, "query_id"
            )
        )
        completed = top_unmatched.filter(
            col("rank") == least("size", lit(limit))
        ).select("query_id")
        yield top_unmatched.join(completed, "query_id", "left_semi").withColumn(
            "score", lit(0.0)
        )
        pending, (pending_count,) = materialize_counting(
            pending.join(completed, "query_id", "left_anti"), col("size") > 0
        )
        if not pending_count:
            return
        scorer = scorer.only(pending)


@dataclass(frozen=True)
class BooleanQueries:
    """Materialized ``expressions`` and a query table, ``diagrams``, with one row per Venn diagram they require."""

    expressions: DataFrame
    diagrams: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, analyzer: Analyzer, ranked_by: str | None = None
    ) -> BooleanQueries:
        """Parse and compile the ``expression`` column of each row.

        Matches are ranked as for a regular query, using the text in the ``ranked_by`` column or, by default, all
        terms in the expression.
        """
        input_row = struct(*df.columns).alias("given")
        parsed = df.select(
            input_row, parse_expression("expression").alias("read")
        ).select("given", "read.*")
        compiled = parsed.withColumn(
            "program", compile_postfix("steps", analyzer)
        ).drop("steps")
        expression_terms = flatten("program.terms")
        ranking_terms = (
            expression_terms
            if ranked_by is None
            else analyzer.terms(col("given")[ranked_by])
        )
        numbered = compiled.withColumns(
            {
                "ranking": sort_array(ranking_terms),
                "number": monotonically_increasing_id(),
            }
        )
        expressions = materialize(
            numbered.withColumn(
                "terms", sort_array(array_union(expression_terms, "ranking"))
            )
        )
        by_diagram = expressions.filter(col("problem").isNull()).groupBy(
            "terms", "ranking"
        )
        return cls(
            expressions, materialize(by_diagram.agg(F.min("number").alias("query_id")))
        )

    def _scorer(self, corpus: Corpus) -> Scorer:
        """Build a scorer over a materialized copy of the required postings, so the corpus postings are read once."""
        exploded_counts = posexplode(term_counts(concat("terms", "ranking"))).alias(
            "number", "counted"
        )
        diagram_terms = self.diagrams.select(
            "query_id", size("ranking").alias("size"), exploded_counts
        )
        weight = try_divide(col("counted.tf") - 1, "size").alias("weight")
        terms = materialize(
            diagram_terms.select("query_id", "counted.term", "number", weight)
        )
        postings = score_postings(corpus, terms).select(
            "term", "doc_id", "tf", col("score").alias("impact")
        )
        return Scorer(materialize(postings), terms, col("impact"))

    def _inner_regions(self, scorer: Scorer, limit: int) -> DataFrame:
        """Materialize the top documents and the ``size`` of each region that matches at least one term."""
        num_words = -(
            -(self.diagrams.agg(F.max(size("terms"))).first()[0] or 1) // _WORD_BITS
        )
        bit = expr(f"shiftleft(1L, number % {_WORD_BITS})")
        word_index = floor(col("number") / _WORD_BITS)
        bitmask = array(
            *(bit_or(when(word_index == i, bit).otherwise(0)) for i in range(num_words))
        )
        hits = scorer.hits(measures={"held": bitmask})
        # Referencing the score here gives both sides of the join the same shuffle, so Spark reuses the exchange.
        sizes = hits.groupBy(*_REGION_KEYS).agg(count_if(~isnan("score")).alias("size"))
        return materialize(
            top_n_per_group(hits, _REGION_KEYS, hit_order(), limit)
            .drop("matched_terms")
            .join(sizes, _REGION_KEYS)
        )

    def answer(self, corpus: Corpus, limit: int = RESULTS_PER_QUERY) -> DataFrame:
        """Return the input rows with their ``matches`` count, top ``limit`` ``doc_ids`` and any parse ``problem``.

        All documents are eligible. Those without a ranking term score 0, and ties are broken by descending ``doc_id``.
        Rows that fail to parse have ``problem`` set and null results.
        """
        scorer = self._scorer(corpus)
        diagram_keys = ["terms", "ranking"]
        inner_regions = self._inner_regions(scorer, limit)
        valid_expressions = self.expressions.filter(col("problem").isNull()).select(
            "number", "program", *diagram_keys
        )
        programs = materialize(
            skew_aware_join(
                valid_expressions, self.diagrams, diagram_keys, salt_by="number"
            ).drop("ranking")
        )

        total_size = F.sum(when(col("rank") == 1, col("size")))
        outer_programs = programs.withColumn(
            "held", lit(None).cast("array<long>")
        ).filter(_evaluate_program())
        hit_counts = inner_regions.groupBy("query_id").agg(total_size.alias("hits"))
        outer_queries = (
            outer_programs.select("query_id")
            .distinct()
            .join(hit_counts, "query_id", "left")
            .fillna(0, "hits")
        )
        outer_sizes = outer_queries.select(
            "query_id", (corpus.documents.count() - col("hits")).alias("size")
        )
        outer_batches = _iter_unmatched_documents(
            scorer, materialize(outer_sizes.filter("size > 0")), corpus.documents, limit
        )
        regions = inner_regions.unionByName(
            reduce(DataFrame.unionByName, outer_batches), allowMissingColumns=True
        )

        matched = skew_aware_join(
            regions, programs, "query_id", salt_by="doc_id"
        ).filter(_evaluate_program())
        matched = materialize(
            matched.select("number", "rank", "size", "doc_id", "score")
        )
        top_hits = top_n_per_group(
            matched, ["number"], hit_order(), limit, rank="place"
        ).groupBy("number")
        top_doc_ids = top_hits.agg(collect_in_order("place", "doc_id").alias("doc_ids"))
        results = top_doc_ids.join(
            matched.groupBy("number").agg(total_size.alias("matches")), "number"
        )
        is_valid = col("problem").isNull()
        return self.expressions.join(results, "number", "left").select(
            "given.*",
            when(is_valid, coalesce("matches", lit(0))).alias("matches"),
            when(is_valid, coalesce("doc_ids", array())).alias("doc_ids"),
            "problem",
        )


def search_articles(
    articles: DataFrame,
    expressions: DataFrame,
    analyzer: Analyzer,
    ranked_by: str | None = None,
    limit: int = RESULTS_PER_QUERY,
) -> DataFrame:
    """Run :meth:`BooleanQueries.answer` without an index, analyzing the articles for the query terms only."""
    queries = BooleanQueries.of(expressions, analyzer, ranked_by)
    return queries.answer(
        Corpus.of_articles(
            articles, analyzer, collect_terms_if_small(queries.diagrams), carry=()
        ),
        limit,
    )
