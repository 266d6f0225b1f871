"""Exact substring deduplication (Lee et al. 2022) using a sparse suffix array that is refined only where needed.

Sorting every suffix would shuffle 40 times the corpus size. Three steps give the same result at a fraction of the cost.

1. Keep only anchored suffixes whose seed fingerprint occurs in at least two texts. This is the duplicate detection
   step of prefix-doubling merge sort. False positives only add work.
2. Sort these suffixes, each truncated at the end of its anchored segment, using the bytes before the anchor as a
   tie-breaker. Equal adjacent keys are identical segments, which are removed from all documents but the first. A
   segment is resolved if no different adjacent segment shares its seed.
3. The remaining segments contain the boundaries of repeats. Sort all suffixes of their first occurrences, and again
   remove equal adjacent keys from all documents but the first. Equal suffixes share a seed, so a task that holds all
   segments of a seed does this locally. Only seeds that span several tasks need a second distributed sort.

Every merge drops later occurrences immediately, so even a passage found in a third of all documents is shuffled only
once per sorted run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    explode_outer,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from newsieve.functions.arrays import let
from newsieve.llm.blocks import KeyCounts, TextBlocks, counts_in_other_blocks
from newsieve.llm.columns import (
    partition_point,
    find_matching_indices,
    temp_column_name,
    text_or_empty,
)
from newsieve.llm.ragged import RaggedArray, distinct, concat_ranges
from newsieve.llm.suffixes.anchors import AnchoredSegments, seed_length
from newsieve.llm.suffixes.merge_sort import SortSpec, SortedStrings, merge_sorted_runs
from newsieve.scale.scratch import materialize_with_cleanup

# Long texts are split into overlapping segments so that block size does not depend on the longest text.
SEGMENT_BYTES = 2**20
_SEGMENTS_PER_BATCH = 20_000

# Appended to every sort key so that equal keys are ordered by doc_id. The text checksum distinguishes rows with the
# same doc_id. In periodic text, one record also represents its overlapping repeats up to ``extent`` bytes later.
_ORIGIN_DTYPE = np.dtype(
    [("doc", ">u8"), ("checksum", ">u4"), ("start", ">u4"), ("extent", ">u4")]
)
_SIGN_BIT = np.uint64(2**63)
_MATCH_SCHEMA = "doc_id long, checksum long, start long, end long, unsettled binary"


def _extract_origins(records: np.ndarray) -> np.ndarray:
    return records[:, -_ORIGIN_DTYPE.itemsize :].view(_ORIGIN_DTYPE)[:, 0]


def _build_span_table(origins: np.ndarray, lengths: np.ndarray | int) -> pa.Table:
    """Build a table of the byte spans to remove, merging spans that overlap or are adjacent."""
    order = np.lexsort((origins["start"], origins["checksum"], origins["doc"]))
    ends = (origins["start"].astype(np.int64) + origins["extent"] + lengths)[order]
    doc_ids, checksums, starts = (
        origins[field][order] for field in ("doc", "checksum", "start")
    )
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (
        (doc_ids[1:] != doc_ids[:-1])
        | (checksums[1:] != checksums[:-1])
        | (starts[1:] > ends[:-1])
    )
    return pa.table(
        {
            "doc_id": (doc_ids[is_span_start] ^ _SIGN_BIT).view(np.int64),
            "checksum": checksums[is_span_start].astype(np.int64),
            "start": starts[is_span_start].astype(np.int64),
            "end": np.maximum.reduceat(ends, np.flatnonzero(is_span_start)),
            "unsettled": pa.nulls(is_span_start.sum(), pa.binary()),
        }
    )


def _group_equal_keys(sorted_run: SortedStrings) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of groups of equal keys, and a mask of the records in each group's first document."""
    is_boundary = sorted_run.lcps < sorted_run.strings.shape[1] - _ORIGIN_DTYPE.itemsize
    is_boundary[0] = is_boundary[-1] = True
    bounds = np.flatnonzero(is_boundary)
    doc_ids = _extract_origins(sorted_run.strings)["doc"]
    return bounds, doc_ids == np.repeat(doc_ids[bounds[:-1]], np.diff(bounds))


@dataclass(frozen=True)
class _RepeatSorts:
    """Builds the records for the sparse and dense sorts and extracts repeated ``length``-byte windows from them.

    The sort key of an anchored segment is its bytes from the anchor onward, then the bytes before the anchor (both
    zero-padded), then the anchor offset and the window count.
    """

    length: int

    @property
    def lead(self) -> int:
        """The maximum number of bytes before the anchor in a segment."""
        return self.length - seed_length(self.length)

    @property
    def sparse(self) -> SortSpec:
        key_width = self.length + self.lead + 2
        return SortSpec(
            key_width + _ORIGIN_DTYPE.itemsize,
            key_width,
            self._sift_stretches,
            _MATCH_SCHEMA,
        )

    @property
    def dense(self) -> SortSpec:
        return SortSpec(
            self.length + _ORIGIN_DTYPE.itemsize,
            self.length,
            self._sift_windows,
            _MATCH_SCHEMA,
        )

    def _seeds(
        self, block: pa.Table
    ) -> tuple[RaggedArray, AnchoredSegments, np.ndarray, KeyCounts]:
        """Return the texts, their segments, each segment's seed index, and the text count per seed, capped at 2."""
        texts = RaggedArray.of_bytes(block["text"].combine_chunks())
        segments = AnchoredSegments.of(texts, self.length)
        seeds, seed_indices = distinct(
            pa.array(segments.seed_prints(texts.values, self.length))
        )
        sample_rows = np.empty(len(seeds), np.int64)
        counts = np.ones(len(seeds), np.int64)
        sample_rows[seed_indices] = segments.rows
        counts[seed_indices[sample_rows[seed_indices] != segments.rows]] = 2
        return texts, segments, seed_indices, (seeds, counts)

    def count_seeds(self, block: pa.Table) -> KeyCounts:
        return self._seeds(block)[-1]

    def sparse_run(self, block: pa.Table, seed_counts: pa.Table) -> pa.Table:
        texts, segments, seed_indices, (seeds, counts) = self._seeds(block)
        candidates = np.flatnonzero(
            (counts + counts_in_other_blocks(seeds, seed_counts) > 1)[seed_indices]
        )
        padded = np.pad(texts.values, (self.lead, self.length))
        text_origins = np.zeros(len(texts), _ORIGIN_DTYPE)
        text_origins["doc"] = block["doc_id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        text_origins["checksum"], text_origins["start"] = (
            block["checksum"].to_numpy(),
            block["offset"].to_numpy(),
        )
        records = []
        for batch in map(
            segments.keep,
            np.array_split(candidates, len(candidates) // _SEGMENTS_PER_BATCH + 1),
        ):
            origins = text_origins[batch.rows]
            origins["start"] += (batch.starts - texts.starts[batch.rows]).astype(
                np.uint32
            )
            records.append(self._strings_of(batch, origins, padded))
        return self.sparse.rows_of(
            SortedStrings.of(np.concatenate(records)), block["block"][0].as_py()
        )

    def _strings_of(
        self, segments: AnchoredSegments, origins: np.ndarray, padded: np.ndarray
    ) -> np.ndarray:
        """Build one record per run of equal segments, so periodic text (e.g. dashes) costs no more than prose."""
        (rows, anchors, starts, stops), length, lead = segments, self.length, self.lead
        layout = np.column_stack([anchors - starts, stops - starts]).astype(np.uint8)
        suffixes = sliding_window_view(padded, length)[anchors + lead]
        suffixes *= np.arange(length) < (stops - 1 + length - anchors)[:, None]
        prefixes = sliding_window_view(padded, lead)[anchors] * (
            np.arange(lead) >= lead - layout[:, :1]
        )
        keys = np.hstack([suffixes, prefixes, layout])
        is_run_start = np.ones(len(rows), bool)
        is_run_start[1:] = (starts[1:] != stops[:-1]) | (keys[1:] != keys[:-1]).any(
            axis=1
        )
        run_origins = origins[is_run_start]
        run_origins["extent"] = starts[np.roll(is_run_start, -1)] - starts[is_run_start]
        return np.hstack(
            [
                keys[is_run_start],
                run_origins.view(np.uint8).reshape(-1, _ORIGIN_DTYPE.itemsize),
            ]
        )

    def _sift_stretches(
        self, sorted_run: SortedStrings, is_final: bool
    ) -> tuple[np.ndarray, pa.Table]:
        bounds, in_first_doc = _group_equal_keys(sorted_run)
        duplicates = sorted_run.strings[~in_first_doc]
        matches = [
            _build_span_table(
                _extract_origins(duplicates),
                duplicates[:, -_ORIGIN_DTYPE.itemsize - 1].astype(np.int64)
                + self.length
                - 1,
            )
        ]
        if is_final:
            matches += self._refine(sorted_run, bounds, in_first_doc)
        return in_first_doc, pa.concat_tables(matches, promote_options="default")

    def _refine(
        self, sorted_run: SortedStrings, bounds: np.ndarray, in_first_doc: np.ndarray
    ) -> list[pa.Table]:
        """Resolve the seeds fully contained in this batch, and defer the remaining segments to the dense sort."""
        seed_ids = np.cumsum(sorted_run.lcps < seed_length(self.length))
        crosses_batch = (seed_ids[:-1] == 0) | (seed_ids[:-1] == seed_ids[-1])
        max_lcps = np.repeat(
            np.maximum(sorted_run.lcps[bounds[:-1]], sorted_run.lcps[bounds[1:]]),
            np.diff(bounds),
        )
        windows = self._windows_of(
            sorted_run.strings[in_first_doc & ~crosses_batch],
            max_lcps[in_first_doc & ~crosses_batch].astype(np.int64),
        )
        deferred = pa.table(
            {"unsettled": [sorted_run.strings[in_first_doc & crosses_batch].tobytes()]}
        )
        return [self._sift_windows(SortedStrings.of(windows), True)[1], deferred]

    def _windows_of(
        self, segments: np.ndarray, max_distance: np.ndarray | int
    ) -> np.ndarray:
        """Build a record for each window that ends within ``max_distance`` bytes of its segment's anchor."""
        suffixes, prefixes, layout, origins = np.split(
            segments, np.cumsum([self.length, self.lead, 2]), axis=1
        )
        offsets, counts = layout.astype(np.int64).T
        counts = np.clip(max_distance + offsets - self.length + 1, 0, counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        windows = sliding_window_view(
            np.hstack([prefixes, suffixes]), self.length, axis=1
        )
        records = np.hstack(
            [windows[rows, self.lead - offsets[rows] + shifts], origins[rows]]
        )
        _extract_origins(records)["start"] += shifts.astype(np.uint32)
        return records

    def dense_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_id = TaskContext.get().partitionId() << 32
        width = self.sparse.width
        for batch in batches:
            segments = RaggedArray.of_bytes(batch["unsettled"]).values.reshape(
                -1, width
            )
            for chunk in np.array_split(
                segments, len(segments) // _SEGMENTS_PER_BATCH + 1
            ):
                windows = SortedStrings.of(self._windows_of(chunk, self.length))
                yield from self.dense.rows_of(
                    windows, run_id := run_id + 1
                ).to_batches()

    def _sift_windows(
        self, sorted_run: SortedStrings, _is_final: bool
    ) -> tuple[np.ndarray, pa.Table]:
        _, in_first_doc = _group_equal_keys(sorted_run)
        return in_first_doc, _build_span_table(
            _extract_origins(sorted_run.strings[~in_first_doc]), self.length
        )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _blocks(docs: DataFrame, length: int) -> TextBlocks:
    def split_into_segments(data: Column) -> Column:
        def extract_segment(offset: Column) -> Column:
            text = substring(data, offset + 1, SEGMENT_BYTES + length - 1)
            return struct(offset.alias("offset"), text.alias("text"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(SEGMENT_BYTES)),
            extract_segment,
        )

    eligible_df = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= length)
    )
    keyed_df = eligible_df.select(
        col("doc_id").cast("long"), crc32(_text_bytes()).alias("checksum"), "text"
    )
    key_cols = ["doc_id", "checksum", "offset"]
    blocks = TextBlocks.deal(
        keyed_df.select(
            "doc_id", "checksum", inline(let(_text_bytes(), split_into_segments))
        ),
        *key_cols,
    )
    return replace(
        blocks,
        rows=blocks.rows.repartition("block").dropDuplicates(["block", *key_cols]),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends separately and splitting at the gaps."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return zip_with(
        array(sort_array(spans["start"])),
        array(sort_array(spans["end"])),
        merge_intervals,
    )[0]


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    sorts = _RepeatSorts(length)
    blocks = _blocks(docs, length)
    seed_counts = blocks.tally(sorts.count_seeds, "long", bytes_per_key=length // 4)
    runs_df = blocks.revisit(
        seed_counts,
        lambda block, counts: sorts.sparse_run(block, counts),
        sorts.sparse.columns,
    )
    sparse_df = merge_sorted_runs(sorts.sparse, runs_df)
    unresolved_df = sparse_df.select("unsettled").dropna()
    dense_df = merge_sorted_runs(
        sorts.dense, unresolved_df.mapInArrow(sorts.dense_runs, sorts.dense.columns)
    )
    matches_df = sparse_df.union(dense_df).filter(col("doc_id").isNotNull())
    return matches_df.groupBy("doc_id", "checksum").agg(
        _merge_spans(collect_list(struct("start", "end")))
    )


def with_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``spans``: the maximal ``(start, end)`` UTF-8 byte ranges of ``text`` that also occur in earlier documents.

    A byte is in a span if it lies in a ``length``-byte window that also occurs in an input document with a smaller
    ``doc_id``. Null, empty and short texts have no spans, and long texts are not truncated. Rows with the same
    ``doc_id`` never match each other, even if they are duplicates, and rows with a null ``doc_id`` are excluded from
    matching. Empty input gives empty output. An existing ``spans`` column is replaced.
    """
    if not 16 <= length <= 150:
        raise ValueError("the length must be from 16 to 150 bytes")
    doc_id_col = temp_column_name()
    checksum_col = temp_column_name()
    spans_col = temp_column_name()
    spans_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(docs, length).toDF(
            doc_id_col, checksum_col, spans_col
        ),
    )
    join_condition = [
        col("doc_id").cast("long") == col(doc_id_col),
        crc32(_text_bytes()) == col(checksum_col),
    ]
    joined_df = docs.join(spans_df.hint("merge"), join_condition, "left")
    return joined_df.withColumn("spans", coalesce(spans_col, array())).drop(
        doc_id_col, checksum_col, spans_col
    )


def bytes_outside_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, also drop partial characters."""

    def align_boundary(data: Column, position: Column, step: int) -> Column:
        candidates = [
            position + step * distance
            for distance in range(4 if whole_characters else 0)
        ]
        char_boundaries = (
            when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return coalesce(*char_boundaries, position)

    def extract_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_boundary(data, start, 1)
            end = align_boundary(data, coalesce(end, F.length(data)), -1)
            return substring(data, start + 1, end - start).cast("string")

        return zip_with(
            array_prepend(spans["end"], lit(0).cast("long")),
            spans["start"],
            extract_gap,
        )

    return concat_ws("", let(_text_bytes(), extract_gaps)).cast("binary")


def _expand_spans_to_units(spans: Column, units: Column) -> Column:
    """Extend the spans to cover every unit that shares a label with a unit overlapping or adjacent to a span."""

    def touches_span(unit: Column) -> Column:
        next_span = get(
            spans, partition_point(spans, lambda span: span["end"] < unit["start"])
        )
        return next_span["start"] <= unit["end"]

    def merge_with_units(doc_units: Column) -> Column:
        indices = find_matching_indices(
            doc_units["label"], F.filter(doc_units, touches_span)["label"]
        )
        return let(
            concat(
                spans, transform(indices, lambda i: doc_units[i].dropFields("label"))
            ),
            _merge_spans,
        )

    return when(size(spans) > 0, let(units, merge_with_units)).otherwise(spans)


def remove_repeats(
    docs: DataFrame, length: int = 50, units: Column | None = None, least_words: int = 0
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, keeping the same columns.

    A character is removed entirely if any of its bytes is in a span. ``units`` is an expression that yields
    ``(start, end, label)`` byte ranges of ``text``. A unit that a span overlaps or touches is also removed entirely,
    along with all other units with its label. Null text stays null, and a fully removed text becomes empty. A row is
    dropped only if removing spans leaves it with fewer than ``least_words`` words.
    """
    row_col = temp_column_name()
    spans = col("spans")
    row_struct = struct("*").withField("text", lit(""))
    spans_df = with_repeated_spans(
        docs.select("doc_id", "text", row_struct.alias(row_col)), length
    )
    if units is not None:
        spans_df = spans_df.withColumn("spans", _expand_spans_to_units(spans, units))
    deduped_text = when(
        col("text").isNotNull(),
        bytes_outside_spans(spans, whole_characters=True).cast("string"),
    )
    # Use a generator expression so that the new text is computed once for both the filter and the output.
    deduped_df = spans_df.select(
        row_col, spans, explode_outer(array(deduped_text)).alias("text")
    )
    should_keep = (size(spans) == 0) | col("text").rlike(
        rf"\A(?:\s*+\S++){{{least_words}}}"
    )
    return (
        deduped_df.filter(should_keep)
        .select(col(row_col).withField("text", col("text")).alias(row_col))
        .select(f"{row_col}.*")
    )
