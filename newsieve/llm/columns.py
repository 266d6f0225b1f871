"""Spark helpers shared by the operators: word splitting, column utilities, and NumPy kernels on bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsieve.functions.arrays import let, term_positions
from newsieve.llm.ragged import batch_slices
from newsieve.scale.sizing import spread

# Limit per kernel call, in bytes of text or list elements. A kernel's working arrays are about 30 times as large.
MAX_KERNEL_INPUT_SIZE = 4 * 2**20

_Value = TypeVar("_Value")


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe for Arrow: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(r"\S+"), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def window_starts(word_array: Column, width: int) -> Column:
    """Return the first word of each sliding window of ``width`` words."""
    return F.slice(word_array, 1, greatest(size(word_array) - (width - 1), lit(0)))


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to ``limit``, in descending order down to 1."""
    exponents = sequence(length(F.bin(limit)) - 1, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes (Hillis and Steele 1986)."""

    def scan_step(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return let(
        numbers.cast("array<long>"),
        lambda values: aggregate(_powers_of_two(size(values)), values, scan_step),
    )


def partition_point(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate`` by binary search. They must precede all other elements."""

    def search_step(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(_powers_of_two(size(values)), lit(0), search_step)


def find_matching_indices(keys: Column, targets: Column) -> Column:
    """Return the ascending zero-based indices of the ``keys`` that occur in ``targets``, matched with one sort."""

    def find_indices(target_keys: Column) -> Column:
        matches = F.filter(
            term_positions(concat(target_keys, keys)),
            lambda entry: entry["positions"][0] <= size(target_keys),
        )
        indices = transform(
            flatten(matches["positions"]),
            lambda position: position - size(target_keys) - 1,
        )
        return sort_array(F.filter(indices, lambda index: index >= 0))

    return let(targets, find_indices)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct)
    return with_struct.withColumns(
        {
            field: with_struct[temp_name][field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def share(spark: SparkSession, value: _Value) -> Callable[[], _Value]:
    """Broadcast a bounded-size value along with its classes. Tasks call the returned function to load their copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def iter_kernel_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array that are small enough for one kernel call."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return batch_slices(
        length_func(values).fill_null(0).to_numpy(), MAX_KERNEL_INPUT_SIZE
    )


def apply_kernel(
    df: DataFrame,
    kernel: Callable[..., Mapping[str, Any]],
    model: Any,
    *inputs: Column,
    returns: str,
) -> DataFrame:
    """Add the columns computed by ``kernel(model, *arrays)``, with the DDL schema ``returns``, without a shuffle.

    The model is broadcast. Only ``inputs`` are sent to Python, in batches bounded by the size of the first input.
    """
    schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)
    load_model = share(df.sparkSession, model)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = load_model()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_kernel_slices(arrays[0]):
                outputs = kernel(local_model, *(array[row_slice] for array in arrays))
                yield pa.record_batch(
                    dict(outputs), schema=arrow_schema
                ).to_struct_array()

    kernel_udf = arrow_udf(run_kernel, schema)
    return with_struct_fields(
        spread(df),
        kernel_udf(
            F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
        ),
    )
