"""Read and write ranking files: one small text file per query, plus a completion marker once all are published."""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    when,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import repartition_for_compute
from newsieve.sources.files import Location, ManagedFolder, SharedPath

# File names and line format expected by downstream consumers.
FILE_NAME_FORMAT = "result.%s.documentranking"
RESULT_LINE_FORMAT = "  %s:%s %s %s"  # rank, doc_id, score, title
DONE_MARKER = "SPARK.DONE"

# The manifest listing the latest run's files, and the archive folder for superseded files.
_RECORD, _SUPERSEDED = ".delivered", "_superseded"
_RANKING_FILE_PATTERN = re.compile(r"^result\.[\w.-]*\.documentranking$", re.MULTILINE)
_MAX_CONCURRENT_RENAMES = 8
_MAX_LABEL_CHARS = 100
_RESULT_PATTERN = r"(?s)^  (\d+):(\S+) (\S+) (.*)"


class IncompleteRankingsError(RuntimeError):
    """Raised when the latest run did not finish publishing its files to the output folder."""


def _replace_line_breaks(col_name: str) -> Column:
    return translate(col_name, "\r\n", "  ")


def _build_file_names(queries_df: DataFrame) -> DataFrame:
    """Build a sanitized file name for each query, appending the query id to resolve label collisions."""
    label = substring(
        regexp_replace("query_text", r"[^\p{Alnum}-]", "_"), 1, _MAX_LABEL_CHARS
    )
    labelled_df = queries_df.select("query_id", "query_text", label.alias("label"))
    min_ids_df = materialize(
        labelled_df.groupBy("label").agg(F.min("query_id").alias("owner"))
    )
    unique_label = concat_ws(
        ".", "label", when(col("query_id") != col("owner"), col("query_id"))
    )
    joined_df = skew_aware_join(labelled_df, min_ids_df, "label", salt_by="query_id")
    return joined_df.select(
        "query_id",
        "query_text",
        format_string(FILE_NAME_FORMAT, unique_label).alias("file_name"),
    )


def format_rankings(queries_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return ``(query_id, file_name, text)`` for each query.

    ``text`` contains the query followed by one line per result, with no trailing newline.
    """
    line = format_string(
        RESULT_LINE_FORMAT,
        "rank",
        "doc_id",
        col("score").cast("string"),
        _replace_line_breaks("title"),
    )
    lines_df = results_df.groupBy("query_id").agg(
        collect_in_order("rank", line).alias("lines")
    )
    text = concat_ws("\n", _replace_line_breaks("query_text"), "lines")
    return (
        _build_file_names(queries_df)
        .join(lines_df, "query_id", "left")
        .select("query_id", "file_name", text.alias("text"))
    )


def _read_manifest(folder: SharedPath) -> list[str] | None:
    """Return the file names in the manifest, or None if this library has not written to the folder."""
    manifest = folder / _RECORD
    return (
        _RANKING_FILE_PATTERN.findall(manifest.read_text())
        if manifest.exists()
        else None
    )


def write_rankings(
    queries_df: DataFrame, results_df: DataFrame, folder: Location
) -> None:
    """Write one ranking file per query, replacing the previous run's output, then write the completion marker.

    Executors write to a staging folder, so a failed job leaves the existing output intact. The old marker and any files
    from the previous run that are not overwritten are then archived in ``_superseded``. Other files are left untouched.
    """
    spark = queries_df.sparkSession
    target = SharedPath(spark, folder)
    files_df = repartition_for_compute(
        format_rankings(queries_df, results_df).select("file_name", "text"), "file_name"
    )
    with ManagedFolder(spark, folder, "_staging") as staging, ThreadPoolExecutor(
        _MAX_CONCURRENT_RENAMES
    ) as pool:
        files_df.write.partitionBy("file_name").text(staging.uri, compression="none")
        part_files = {
            str(path).split("/")[-2].partition("=")[2]: path
            for path in staging.path.glob("file_name=*/part-*")
        }
        archive = target / _SUPERSEDED / uuid4().hex
        for name in (
            DONE_MARKER,
            *set(_read_manifest(target) or ()) - part_files.keys(),
        ):
            if (target / name).exists():
                archive.make_folder()
                (target / name).move_to(archive / name)
        (target / _RECORD).write_text("".join(f"{name}\n" for name in part_files))
        list(pool.map(lambda name: part_files[name].move_to(target / name), part_files))
    mark_done(spark, folder)


def mark_done(spark: SparkSession, folder: Location) -> None:
    """Write the completion marker, which contains the current time in epoch milliseconds."""
    (SharedPath(spark, folder) / DONE_MARKER).write_text(
        str(time.time_ns() // 1_000_000)
    )


def read_rankings(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the latest run's result lines as ``(file_name, header, rank, doc_id, score, title)``.

    If the folder has no manifest because it was written by another tool, all ranking files in it are read.
    """
    target = SharedPath(spark, folder)
    files_df = spark.read.text(
        str(folder), wholetext=True, pathGlobFilter=FILE_NAME_FORMAT % "*"
    )
    if (file_names := _read_manifest(target)) is not None:
        if not (target / DONE_MARKER).exists():
            raise IncompleteRankingsError(f"the last run into {folder} did not finish")
        files_df = files_df.filter(
            array_contains(
                split(lit("/".join(file_names)), "/"), col("_metadata.file_name")
            )
        )
    lines_df = files_df.select(
        col("_metadata.file_name").alias("file_name"),
        substring_index("value", "\n", 1).alias("header"),
        posexplode(split("value", "\n")).alias("at", "line"),
    )
    field_types = {
        "rank": "int",
        "doc_id": "long",
        "score": "double",
        "title": "string",
    }
    result_cols = [
        regexp_extract("line", _RESULT_PATTERN, group).cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(field_types.items(), 1)
    ]
    return lines_df.filter((col("at") > 0) & (col("line") != "")).select(
        "file_name", "header", *result_cols
    )
