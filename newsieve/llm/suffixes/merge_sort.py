"""Distributed LCP-aware merge sort of fixed-width strings (Bingmann, Sanders, Schimek 2020).

Each task sorts its strings into a run and stores it as front-coded pages, where a string is encoded as its LCP with the
previous string plus the remaining bytes. Splitters sampled from the pages' first strings range-partition all runs.
Spark shuffles the pages of each range to a single task, in the order its loser tree will consume them, so the task
buffers one page per run. If there are too many runs for that, they are first merged in groups.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    lead,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from newsieve.llm.columns import share
from newsieve.llm.suffixes.loser_tree import Run, common_prefix, merge_runs
from newsieve.scale.scratch import materialize, materialize_with_cleanup

PAGE_STRINGS = 512
FAN_IN = 512
RANGE_STRINGS = 250_000
# Caps the number of splitters and the sample size. Ranges are streamed, so they can safely exceed the target size.
_MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 32
_BATCH_STRINGS = 32_768


class Page(NamedTuple):
    """Front-coded strings of a ``run``, from ``first`` to ``last``. The first LCP is 0; ``tails`` is compressed."""

    run: int
    first: bytes
    last: bytes
    lcps: bytes
    tails: bytes

    @staticmethod
    def of(run: int, first: bytes, last: bytes, lcps: bytes, tails: bytes) -> Page:
        return Page(run, first, last, lcps, pa.compress(tails, "zstd", asbytes=True))

    def strings(self) -> Run:
        string, offset, width = b"", 0, len(self.first)
        tails = pa.decompress(
            self.tails, width * len(self.lcps) - sum(self.lcps), "zstd", asbytes=True
        )
        for lcp in self.lcps:
            string = string[:lcp] + tails[offset : (offset := offset + width - lcp)]
            yield lcp, string


PAGE_COLUMNS = "run long, first binary, last binary, lcps binary, tails binary"
_PAGE_SCHEMA = pa.schema(
    [("run", pa.int64()), *((name, pa.binary()) for name in Page._fields[1:])]
)


class SortedStrings(NamedTuple):
    """Sorted strings stored as rows of a byte matrix, with the LCP before each string and after the last."""

    strings: np.ndarray
    lcps: np.ndarray

    @staticmethod
    def of(strings: np.ndarray) -> SortedStrings:
        """Sort the rows of a byte matrix in place and compute their LCPs."""
        strings.view(f"S{strings.shape[1]}").sort(axis=0)
        differs = strings[1:] != strings[:-1]
        lcps = np.zeros(len(strings) + 1, np.uint8)
        first_diff = differs.argmax(axis=1)
        lcps[1:-1] = np.where(
            differs[np.arange(len(first_diff)), first_diff],
            first_diff,
            strings.shape[1],
        )
        return SortedStrings(strings, lcps)

    def pages(self, run: int, mask: np.ndarray) -> Iterator[Page]:
        """Yield the strings selected by ``mask`` as front-coded pages."""
        rows = np.flatnonzero(mask)
        for page_rows in (
            rows[start : start + PAGE_STRINGS]
            for start in range(0, len(rows), PAGE_STRINGS)
        ):
            strings = self.strings[page_rows]
            lcps = np.zeros(len(page_rows), np.uint8)
            lcps[1:] = np.minimum.reduceat(
                self.lcps[: page_rows[-1] + 1], page_rows[:-1] + 1
            )
            tails = strings[
                np.arange(strings.shape[1], dtype=np.uint8) >= lcps[:, None]
            ]
            yield Page.of(
                run,
                strings[0].tobytes(),
                strings[-1].tobytes(),
                lcps.tobytes(),
                tails.tobytes(),
            )


def pages_to_batch(pages: Iterable[Page]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([page._asdict() for page in pages], _PAGE_SCHEMA)


def _batch_to_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, *(batch[name].to_pylist() for name in Page._fields))


def _split_page(page: Page, splitters: list[bytes]) -> Iterator[tuple[int, Page]]:
    """Split a page into ``(range_id, page)`` pairs. Only the first string of each new page must be stored in full."""
    if (first_range_id := bisect_right(splitters, page.first)) == bisect_right(
        splitters, page.last
    ):
        yield first_range_id, page
        return
    for range_id, entries in groupby(
        page.strings(), key=lambda entry: bisect_right(splitters, entry[1])
    ):
        (_, first), *rest = entries
        lcps = bytes([0, *(lcp for lcp, _ in rest)])
        tails = b"".join([first, *(string[lcp:] for lcp, string in rest)])
        yield range_id, Page.of(
            page.run, first, rest[-1][1] if rest else first, lcps, tails
        )


def _demultiplex_runs(pages: Iterator[tuple[Page, bool, bool]]) -> list[Run]:
    """Split an interleaved stream of ``(page, is_first, is_last)`` into one iterator per run.

    The first page of every run must precede all other pages in the stream.
    """
    buffers: dict[int, deque] = defaultdict(deque)

    def read_run(run: int) -> Run:
        prev_string, done = None, False
        while not done:
            while not buffers[run]:
                next_page, _, is_last = next(pages)
                buffers[next_page.run].append((next_page, is_last))
            page, done = buffers[run].popleft()
            strings = page.strings()
            _, first = next(strings)
            yield common_prefix(prev_string, first) if prev_string else 0, first
            yield from strings
            prev_string = page.last

    for page, is_first, is_last in pages:
        buffers[page.run].append((page, is_last))
        if not is_first:
            break
    return [read_run(run) for run in buffers]


def _batches(
    merged: Run, width: int, key_width: int, bounds: tuple[bytes, bytes]
) -> Iterator[SortedStrings]:
    """Split a merged run into batches, keeping equal keys together. The outermost LCPs are taken against ``bounds``."""

    def build_batch(trailing_lcp: int) -> SortedStrings:
        matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)
        return SortedStrings(matrix, np.array([*lcps, trailing_lcp], np.uint8))

    def lcp_with_bound(bound: bytes, string: bytes) -> int:
        return common_prefix(bound, string[: len(bound)])

    _, first = next(merged)
    strings, lcps = [first], [lcp_with_bound(bounds[0], first)]
    for lcp, string in merged:
        if lcp < key_width and len(strings) >= _BATCH_STRINGS:
            yield build_batch(lcp)
            strings, lcps = [], []
        strings.append(string)
        lcps.append(lcp)
    yield build_batch(lcp_with_bound(bounds[1], strings[-1]))


@dataclass(frozen=True)
class SortSpec:
    """Specification for sorting strings of ``width`` bytes, whose first ``key_width`` bytes are the key.

    ``sift(strings, final)`` is called on every merged batch. It returns a mask of the strings to pass to the next merge
    level and the result rows produced so far, with schema ``returns``. When ``final`` is true, all strings with the
    same key are in one batch, and the batch's outermost LCPs are upper bounds on the LCPs with its neighbours in the
    global order.
    """

    width: int
    key_width: int
    sift: Callable[[SortedStrings, bool], tuple[np.ndarray, pa.Table]]
    returns: str

    @property
    def columns(self) -> str:
        """The output schema of each merge level, in which a row is either a page or a result."""
        return f"{PAGE_COLUMNS}, {self.returns}"

    def rows_of(
        self, strings: SortedStrings, run: int, final: bool = False
    ) -> pa.Table:
        keep_mask, results = self.sift(strings, final)
        pages = pa.table(pages_to_batch(() if final else strings.pages(run, keep_mask)))
        return pa.concat_tables([pages, results], promote_options="default")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + 128]
        for batch in batches
        for start in range(0, len(batch), 128)
    )


def _sample_splitters(pages: DataFrame, n_strings: int, key_width: int) -> list[bytes]:
    """Sample keys that partition the strings into balanced ranges. Pages are weighted by their string count."""
    n_ranges = min(
        _MAX_RANGES,
        max(
            n_strings // RANGE_STRINGS,
            pages.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    is_sampled = pmod(xxhash64("first"), lit(max(n_strings, 1))) < octet_length(
        "lcps"
    ) * (n_ranges * _SAMPLES_PER_RANGE)
    sample = sorted(
        first[:key_width]
        for first in pages.filter(is_sampled).select("first").toArrow()[0].to_pylist()
    )
    return sorted(
        {sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)}
        if sample
        else ()
    )


def _merge_level(
    spec: SortSpec, pages: DataFrame, splitters: list[bytes], n_groups: int
) -> DataFrame:
    """Merge each range's runs into ``n_groups`` runs, one per loser tree. With one group, this is the final merge."""
    fetch_splitters = share(pages.sparkSession, splitters)

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = fetch_splitters()
        for batch in _split_batches(batches):
            range_ids, subpages = zip(
                *(
                    pair
                    for page in _batch_to_pages(batch)
                    for pair in _split_page(page, bounds)
                )
            )
            yield pages_to_batch(subpages).append_column(
                "range", pa.array(range_ids, pa.int64())
            )

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            batch["tree"].to_pylist(),
            _batch_to_pages(batch),
            batch["opens"].to_pylist(),
            batch["closes"].to_pylist(),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = list(pairwise([b"", *fetch_splitters(), b""]))
        for tree_id, rows in groupby(
            chain.from_iterable(map(iter_rows, _split_batches(batches))),
            key=lambda row: row[0],
        ):
            range_id, group_id = divmod(tree_id, n_groups)
            merged = merge_runs(_demultiplex_runs(row[1:] for row in rows), spec.width)
            for strings in _batches(
                merged, spec.width, spec.key_width, bounds[range_id]
            ):
                yield from spec.rows_of(
                    strings, group_id, final=n_groups == 1
                ).to_batches()

    tree_id = col("range") * n_groups + pmod(xxhash64("run"), lit(n_groups))
    split_df = (
        pages.mapInArrow(split_by_range, f"{PAGE_COLUMNS}, range long")
        .withColumn("tree", tree_id)
        .drop("range")
    )
    run_window = Window.partitionBy("tree", "run").orderBy("first", "last")
    # The merge needs a page once it has emitted the last string of the previous page in the same run.
    prev_last = lag("last").over(run_window)
    is_last_page = lead("run").over(run_window).isNull()
    shuffled_df = split_df.repartition(2 * len(splitters) + 1, "tree").withColumns(
        {"due": prev_last, "closes": is_last_page}
    )
    sorted_df = shuffled_df.sortWithinPartitions(
        "tree", "due", "first", "last", "closes"
    )
    return (
        sorted_df.withColumn("opens", col("due").isNull())
        .drop("due")
        .mapInArrow(merge_partition, spec.columns)
    )


def merge_sorted_runs(spec: SortSpec, runs: DataFrame) -> DataFrame:
    """Merge runs built by :meth:`SortSpec.rows_of` and return all result rows. Each run must have a unique id."""

    def compute() -> DataFrame:
        levels, splitters = [materialize(runs)], None
        while True:
            pages = levels[-1].filter(col("run").isNotNull()).select(*Page._fields)
            n_runs, n_strings = pages.agg(
                count_distinct("run"), F.sum(octet_length("lcps"))
            ).first()
            splitters = splitters or _sample_splitters(
                pages, n_strings or 0, spec.key_width
            )
            merged_df = _merge_level(
                spec, pages, splitters, n_groups := max(1, -(-n_runs // FAN_IN))
            )
            if n_groups == 1:
                return (
                    reduce(DataFrame.union, levels, merged_df)
                    .filter(col("run").isNull())
                    .drop(*Page._fields)
                )
            levels.append(materialize(merged_df))

    return materialize_with_cleanup(runs.sparkSession, compute)
