"""Extract all paths and types from JSON of unknown schema by a per-row, breadth-first traversal of a VARIANT."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    flatten,
    get,
    least,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from newsieve.functions.arrays import let

ROOT = "$"
INVALID = "invalid"

_SENTINEL = uuid4().hex
# Spark's JSON parser rejects deeper nesting.
_MAX_DEPTH = 1000
_TRAVERSAL_STATE_SCHEMA = (
    "struct<seen: array<string>, waiting: array<struct<path: string, value: variant>>>"
)


def parse_strict_json(text: Column | str) -> Column:
    """Parse a string to a VARIANT, or return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array that
    must end with a random sentinel, which the input cannot predict.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))).try_cast(
        "array<variant>"
    )
    return let(
        wrapped,
        lambda items: when(get(items, 1).try_cast("string") == _SENTINEL, items[0]),
    )


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _expand_node(place: Column) -> Column:
    """Add ``members`` (non-null for an object) and ``items`` (non-null for an array) fields to a node."""
    members, items = (
        place["value"].try_cast(data_type)
        for data_type in ("map<string, variant>", "array<variant>")
    )
    return place.withField("members", map_entries(members)).withField("items", items)


def _format_typed_path(opened: Column) -> Column:
    type_names = create_map(
        *map(lit, ["VOID", "null", "STRING", "string", "BOOLEAN", "boolean"])
    )
    scalar_type = coalesce(
        type_names[schema_of_variant(opened["value"])], lit("number")
    )
    json_type = (
        when(opened["members"].isNotNull(), "object")
        .when(opened["items"].isNotNull(), "array")
        .otherwise(scalar_type)
    )
    return concat(json_type, opened["path"])


def _children(opened: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        escaped_key = regexp_replace(entry["key"], r"[.\[\\]", r"\\$0")
        return _make_node(concat(opened["path"], lit("."), escaped_key), entry["value"])

    item_nodes = transform(
        opened["items"],
        lambda item: _make_node(concat(opened["path"], lit("[]")), item),
    )
    return coalesce(transform(opened["members"], make_member_node), item_nodes, array())


def extract_typed_paths(text: Column | str) -> Column:
    """Return the concatenated type and path of every JSON value at any depth, such as ``number$.a[]``.

    An object member appends a dot and its key, with dots, ``[`` and backslashes escaped by a backslash. An array
    element appends ``[]``. Invalid JSON yields only ``invalid$``.
    """

    def visit_level(state: Column, _level: Column) -> Column:
        def next_state(opened: Column) -> Column:
            typed_paths = concat(state["seen"], transform(opened, _format_typed_path))
            return struct(
                typed_paths.alias("seen"),
                flatten(transform(opened, _children)).alias("waiting"),
            )

        return when(
            size(state["waiting"]) > 0,
            let(transform(state["waiting"], _expand_node), next_state),
        ).otherwise(state)

    def traverse(root: Column) -> Column:
        initial_state = struct(
            array().cast("array<string>"), array(_make_node(lit(ROOT), root))
        ).cast(_TRAVERSAL_STATE_SCHEMA)
        # The number of opening brackets and braces is an upper bound on the nesting depth.
        levels = sequence(
            lit(0), least(regexp_count(text, lit(r"[{\[]")), lit(_MAX_DEPTH))
        )
        typed_paths = aggregate(levels, initial_state, visit_level)["seen"]
        return when(root.isNull(), array(lit(INVALID + ROOT))).otherwise(typed_paths)

    return let(parse_strict_json(text), traverse)


def schema_paths(data_type: DataType, path: str = ROOT) -> Iterator[str]:
    """Yield the JSON paths covered by a schema. Assumes that field names need no escaping."""
    yield path
    if isinstance(data_type, ArrayType):
        yield from schema_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from schema_paths(field.dataType, f"{path}.{field.name}")
