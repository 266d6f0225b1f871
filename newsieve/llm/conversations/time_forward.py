"""Time-forward processing (Chiang et al. 1995): subtree totals in one pass over a forest that does not fit in memory.

Spark externally sorts each partition's nodes, deepest first. Each node pushes its totals onto a priority queue, keyed
by its parent's sort key, so the children's totals are at the head of the queue when the parent is processed.
"""

from __future__ import annotations

import heapq
import os
import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, islice
from operator import add
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

DEFAULT_QUEUE_CAPACITY = 200_000
_ENTRIES_PER_READ = 1024
_MAX_RUNS = 64


def _spill_to_disk(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Write all entries to an anonymous temporary file in the executor's spill directory, then stream them back."""
    entries, num_pages = iter(entries), 0
    with TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    ) as file:
        while page := list(islice(entries, _ENTRIES_PER_READ)):
            pickle.dump(page, file)
            num_pages += 1
        file.seek(0)
        for _ in range(num_pages):
            yield from pickle.load(file)


class ExternalPriorityQueue:
    """A priority queue that keeps at most ``capacity`` tuples in a heap and spills the rest to sorted runs on disk.

    The runs are scoped to one task attempt, so losing an executor loses no data that another task needs.
    """

    def __init__(self, capacity: int):
        self._capacity, self._numbers = capacity, count()
        self._fresh: list[tuple] = []
        self._heads: list[tuple[tuple, int, Iterator[tuple]]] = []

    @property
    def runs(self) -> int:
        return len(self._heads)

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            runs, self._fresh = [sorted(self._fresh)], []
            if self.runs >= _MAX_RUNS:
                runs, self._heads = [
                    *runs,
                    *(chain([head], rest) for head, _, rest in self._heads),
                ], []
            self._follow(_spill_to_disk(heapq.merge(*runs)))

    def pop_below(self, limit: tuple) -> Iterator[tuple]:
        """Remove and yield, in order, the entries that are less than ``limit``."""
        while True:
            in_memory_min = self._fresh[0] if self._fresh else limit
            if self._heads and self._heads[0][0] < min(in_memory_min, limit):
                head, _, rest = heapq.heappop(self._heads)
                self._follow(rest)
                yield head
            elif in_memory_min < limit:
                yield heapq.heappop(self._fresh)
            else:
                return

    def _follow(self, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._heads, (head, next(self._numbers), run))


def sweep(
    forest: DataFrame,
    amounts: Sequence[str],
    queue_entries: int = DEFAULT_QUEUE_CAPACITY,
) -> DataFrame:
    """Replace each node's long-typed ``amounts`` with their subtree sums, and add its child count as ``senders``.

    Each row has a ``node`` and its ``depth``, plus its parent's ``to_node`` and smaller ``to_depth``, which are null
    for a root. Every tree must be contained in a single partition.
    """

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queue = ExternalPriorityQueue(queue_entries)
        input_names = ("depth", "node", "to_depth", "to_node", *amounts)
        for batch in filter(len, batches):
            results, input_columns = [], (
                batch[name].to_pylist() for name in input_names
            )
            for depth, node, parent_depth, parent, *totals in zip(*input_columns):
                num_children = 0
                for *_, child_totals in queue.pop_below((-depth, node, 1)):
                    totals = list(map(add, totals, child_totals))
                    num_children = num_children + 1
                if parent is not None:
                    queue.push((-parent_depth, parent, 0, totals))
                results.append((*totals, num_children))
            sums = {
                name: pa.array(column, pa.int64())
                for name, column in zip([*amounts, "senders"], zip(*results))
            }
            yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | sums)

    schema = StructType(list(forest.schema)).add("senders", "long")
    return forest.sortWithinPartitions(desc("depth"), "node").mapInArrow(
        aggregate_subtrees, schema
    )
