"""Pseudonymize a corpus by assigning each entity a unique surrogate and rewriting the texts.

The corpus is scanned once for PII candidates and once more to learn which words are names. Surrogates are assigned to
distinct entities, so even an entity found in a third of all documents is a single row until it is joined back with a
salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    flatten,
    get,
    inline,
    inline_outer,
    lead,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from newsieve.functions.arrays import collect_in_order, let
from newsieve.llm.columns import temp_column_name, text_or_empty
from newsieve.llm.pii.detection import (
    CANDIDATE_PATTERN,
    NAME,
    candidates,
    parse_mention,
    is_name_candidate,
)
from newsieve.llm.pii.generation import (
    STRICT_ATTEMPTS,
    build_given_name_mapping,
    apply_original_format,
    keyed_hash,
    split_mention,
    generate_surrogate,
)
from newsieve.llm.pii.people import (
    learn_names,
    resolve_person_names,
    extract_name_candidates,
)
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize, materialize_with_cleanup
from newsieve.scale.sizing import spread

_ENTITY_KEYS = ["kind", "entity"]
_SURROGATE_KEYS = ["kind", "surrogate"]
# Each attempt after the strict ones grows the value space at least fivefold, except for dates and IPv4 addresses.
_MAX_ATTEMPTS = 4 * STRICT_ATTEMPTS


def _row_key() -> Column:
    """Build a hash key that identifies a text. ``doc_id`` is included only to avoid skew from duplicate texts."""
    return unhex(
        sha2(concat(F.hex(xxhash64("doc_id")), lit(" "), text_or_empty()), 256)
    )


def _scan_for_candidates(docs: DataFrame) -> DataFrame:
    """Return ``(row, sighted, candidates)`` for each distinct document that may contain PII."""

    def collect_candidates(name_candidates: Column) -> Column:
        indexed_matches = transform(
            candidates(text),
            lambda match, index: struct(index.alias("place"), match.alias("found")),
        )
        possible_pii = F.filter(
            indexed_matches,
            lambda candidate: (size(name_candidates) > 0)
            | ~is_name_candidate(candidate["found"]),
        )
        return array(
            struct(name_candidates.alias("sighted"), possible_pii.alias("candidates"))
        )

    text = col("text")
    # The generator blocks filter pushdown, which would run the regex on every text a second time.
    scanned_df = spread(docs.select("doc_id", "text")).select(
        "*", inline_outer(let(extract_name_candidates(text), collect_candidates))
    )
    matched_df = scanned_df.filter(size("candidates") > 0).select(
        _row_key().alias("row"), "sighted", "candidates"
    )
    return matched_df.dropDuplicates(["row"])


def find_mentions(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the PII mentions in ``(doc_id, text)`` and the materialized output of :func:`learn_names`.

    Each mention has its document's ``row`` key, its index among the document's candidates (``place``), and the parsed
    ``mention`` struct.
    """
    scanned_df = materialize(_scan_for_candidates(docs))
    name_candidates_df = scanned_df.select("row", inline("sighted")).withColumn(
        "word", lower("word")
    )
    lexicon_df = materialize(learn_names(docs, name_candidates_df))
    candidates_df = scanned_df.select("row", inline("candidates"))
    is_possible_name = is_name_candidate(col("found"))
    words_df = candidates_df.filter(is_possible_name).withColumn("word", lower("found"))
    names_df = words_df.join(
        resolve_person_names(name_candidates_df, lexicon_df).hint("merge"),
        ["row", "word"],
        "left_semi",
    ).drop("word")
    mentions_df = candidates_df.filter(~is_possible_name).unionByName(names_df)
    return (
        mentions_df.select(
            "row", "place", parse_mention(col("found")).alias("mention")
        ),
        lexicon_df,
    )


def _permute_dates(pending_df: DataFrame, secret: str) -> DataFrame:
    """Assign surrogates to pending dates using a keyed cyclic permutation within each date format.

    Each format has fewer than a million dates, which bounds the window partition size. The dates are real entities, so
    they are not already in use as surrogates and cannot collide. A date that is the only one in its format is omitted.
    """
    date_format = regexp_replace(
        regexp_replace("entity", r"\b(?:1[3-9]|[23]\d)\b", "dd"), r"\d", "0"
    )
    format_window = Window.partitionBy(date_format).orderBy(
        keyed_hash(secret, col("entity"))
    )
    next_date = coalesce(
        lead("entity").over(format_window), first("entity").over(format_window)
    )
    dates_df = pending_df.filter("kind = 'birth_date'").select(
        *_ENTITY_KEYS, next_date.alias("surrogate")
    )
    return dates_df.filter("surrogate <> entity")


def assign_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Return ``(kind, entity, surrogate)`` for each distinct ``(kind, entity)``. A name may have a single ``gender``.

    A proposed surrogate is rejected if it collides with a real entity in the corpus or an assigned surrogate. If several
    entities get the same proposal, the one that sorts first keeps it. Rejected entities are retried. Known given names
    skip the collision check because they are permuted among themselves, and no other entity may map to one of them.
    Dates still unassigned after the strict attempts are also permuted among themselves, to keep their years plausible.
    """
    given_names = list(build_given_name_mapping(secret))
    spark = entities_df.sparkSession
    gender = (
        col("gender") if "gender" in entities_df.columns else lit(None).cast("string")
    )
    pending_df = materialize(
        entities_df.select(*_ENTITY_KEYS, gender.alias("gender")).distinct()
    )
    reserved_df = pending_df.select(*_ENTITY_KEYS).toDF(*_SURROGATE_KEYS)
    assigned_df = None
    entity_is_given_name, surrogate_is_given_name = (
        (col("kind") == NAME) & col(name).isin(given_names)
        for name in ("entity", "surrogate")
    )
    is_first = (
        row_number().over(Window.partitionBy(*_SURROGATE_KEYS).orderBy("entity")) == 1
    )
    is_accepted = entity_is_given_name | (
        is_first & col("taken").isNull() & ~surrogate_is_given_name
    )
    proposal = generate_surrogate(
        col("kind"), col("entity"), col("gender"), col("attempt"), secret
    )
    for attempt in range(_MAX_ATTEMPTS):
        proposals_df = pending_df.withColumn("attempt", lit(attempt)).withColumn(
            "surrogate", proposal
        )
        checked_df = proposals_df.join(
            reserved_df.withColumn("taken", lit(True)), _SURROGATE_KEYS, "left"
        )
        results_df = materialize(
            checked_df.select(
                *pending_df.columns, "surrogate", is_accepted.alias("granted")
            ),
            spark,
        )
        accepted_df = results_df.filter("granted").select(*_ENTITY_KEYS, "surrogate")
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.union(accepted_df)
        )
        pending_df = results_df.filter("not granted").select(*pending_df.columns)
        reserved_df = reserved_df.union(accepted_df.select(*_SURROGATE_KEYS))
        if attempt == STRICT_ATTEMPTS - 1:
            permuted_df = materialize(_permute_dates(pending_df, secret))
            assigned_df = assigned_df.union(permuted_df)
            pending_df = pending_df.join(permuted_df, _ENTITY_KEYS, "left_anti")
        if pending_df.isEmpty():
            return assigned_df
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _build_replacement_plans(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``(row, plan)`` per document with mentions. ``plan`` lists their index, kind and replacement, in order."""
    mentions_df, lexicon_df = find_mentions(docs)
    exploded_parts = posexplode_outer(split_mention(col("mention"), secret)).alias(
        "part", "piece"
    )
    parts_df = mentions_df.select(
        "row", "place", col("mention.kind").alias("reported"), exploded_parts
    )
    parts_df = materialize(
        parts_df.select("row", "place", "reported", "part", "piece.*")
    )
    genders_df = (
        lexicon_df.filter("gender is not null")
        .select(lit(NAME), "word", "gender")
        .toDF(*_ENTITY_KEYS, "gender")
    )
    entities_df = (
        parts_df.select(*_ENTITY_KEYS)
        .distinct()
        .join(genders_df.hint("merge"), _ENTITY_KEYS, "left")
    )
    joined_df = skew_aware_join(
        parts_df,
        materialize(assign_surrogates(entities_df, secret)),
        _ENTITY_KEYS,
        salt_by="row",
    )
    part_replacement = concat(
        "lead", apply_original_format(col("kind"), col("value"), col("surrogate"))
    )
    formatted_df = joined_df.select(
        "row",
        "place",
        col("reported").alias("kind"),
        "part",
        part_replacement.alias("wording"),
    )
    mention_replacement = concat_ws("", collect_in_order("part", "wording")).alias(
        "wording"
    )
    replacements_df = (
        formatted_df.repartition("row")
        .groupBy("row", "place", "kind")
        .agg(mention_replacement)
    )
    return replacements_df.groupBy("row").agg(
        sort_array(collect_list(struct("place", "kind", "wording"))).alias("plan")
    )


def _apply_replacement_plan(text: Column, plan: Column) -> Column:
    """Replace the candidates listed in ``plan``, leaving all other candidates unchanged."""

    def pad_with_nulls(mention: Column, index: Column) -> Column:
        skipped_count = mention["place"] - coalesce(
            get(plan, index - 1)["place"] + 1, lit(0)
        )
        return array_append(
            array_repeat(lit(None).cast("string"), skipped_count), mention["wording"]
        )

    aligned_replacements = flatten(transform(plan, pad_with_nulls))
    output_values = zip_with(
        aligned_replacements,
        candidates(text),
        lambda replacement, original: coalesce(replacement, original),
    )
    return concat_ws(
        "",
        zip_with(
            split(text, CANDIDATE_PATTERN),
            output_values,
            lambda segment, value: concat_ws("", segment, value),
        ),
    )


def replace_personal_data(
    docs: DataFrame, secret: str, report: str | None = "replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list the replaced kinds, in order, in the column named by ``report``.

    Covers names, dates of birth, street, email and network addresses, phone, card, bank account and social security
    numbers, and credentials.

    An entity gets the same surrogate everywhere, regardless of case or digit spacing, and no two entities share one. A
    name keeps its surrogate in the local part of an email address. The same date in another format is a separate entity.
    The output depends only on the corpus and ``secret``. Note that ``secret`` appears in query plans and therefore in
    event logs.

    Null and empty texts and texts without mentions are unchanged, and long texts are not truncated. Duplicate rows and
    rows with a null ``doc_id`` are processed normally. Empty input produces empty output. All other columns pass
    through, except that an existing ``report`` column is overwritten.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    row_key_col = temp_column_name()
    plan_col = temp_column_name()
    plans_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_replacement_plans(docs, secret).toDF(row_key_col, plan_col),
    )
    # The plans grow with the corpus, so force a sort-merge join instead of a broadcast.
    joined_df = docs.join(
        plans_df.hint("merge"), _row_key() == col(row_key_col), "left"
    )
    plan, text = col(plan_col), col("text")
    updated_columns = {
        "text": when(plan.isNotNull(), _apply_replacement_plan(text, plan)).otherwise(
            text
        )
    }
    if report:
        updated_columns[report] = coalesce(plan["kind"], array())
    return joined_df.withColumns(updated_columns).drop(row_key_col, plan_col)
